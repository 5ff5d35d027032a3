final AS (SELECT 1)
SELECT subject_id, window_label,
       CAST(50 * floor(CAST(round(scaled_score * 10) AS BIGINT) / 500) AS DOUBLE) AS bucket_start,
       CAST(count(*) AS BIGINT) AS n
FROM detail WHERE scaled_score IS NOT NULL GROUP BY ALL
