final AS (SELECT 1)
SELECT result_id, percentile_rank,
       CASE WHEN percentile_rank IS NULL THEN NULL
            WHEN percentile_rank >= 40 THEN 'At/Above Benchmark'
            WHEN percentile_rank >= 25 THEN 'On Watch'
            WHEN percentile_rank >= 10 THEN 'Intervention'
            ELSE 'Urgent Intervention' END AS band
FROM assessment_results
