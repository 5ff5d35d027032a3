firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) AS rn
                   FROM assessment_results) WHERE rn = 1
)
SELECT result_id, school_id, window_id, completed_at, loaded_at,
       CAST((epoch_us(loaded_at) - epoch_us(completed_at)) // 3600000000 AS BIGINT) AS delay_hours
FROM firsts WHERE epoch_us(loaded_at) - epoch_us(completed_at) > 14 * 86400000000
