rows_once AS (SELECT DISTINCT * FROM assessment_results),
lags AS (
    SELECT window_id,
           (epoch_us(loaded_at) - epoch_us(completed_at)) // 86400000000 AS lag_days
    FROM rows_once
)
SELECT window_id,
       CASE WHEN lag_days <= 1 THEN '0-1' WHEN lag_days <= 7 THEN '2-7'
            WHEN lag_days <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS n
FROM lags GROUP BY ALL
