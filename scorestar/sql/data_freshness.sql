t AS (SELECT max(loaded_at) AS newest FROM assessment_results)
SELECT school_id, max(loaded_at) AS last_loaded_at, max(completed_at) AS last_completed_at,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) > epoch_us(t.newest) - 7 * 86400000000) AS BIGINT)
           AS n_last_7_days
FROM assessment_results, t
GROUP BY school_id
