rows_once AS (
    SELECT DISTINCT result_id, loaded_at, percentile_rank, benchmark_category
    FROM assessment_results WHERE percentile_rank IS NOT NULL AND benchmark_category IS NOT NULL
),
expected AS (
    SELECT *, CASE WHEN percentile_rank >= 40 THEN 'At/Above Benchmark'
                   WHEN percentile_rank >= 25 THEN 'On Watch'
                   WHEN percentile_rank >= 10 THEN 'Intervention'
                   ELSE 'Urgent Intervention' END AS expected_category
    FROM rows_once
)
SELECT result_id, loaded_at, percentile_rank, benchmark_category, expected_category
FROM expected
WHERE lower(trim(benchmark_category, ' ')) <> lower(expected_category)
