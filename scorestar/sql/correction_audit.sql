rows_once AS (SELECT DISTINCT * FROM assessment_results),
ranked AS (
    SELECT result_id, scaled_score, benchmark_category,
           row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) AS first_rank,
           row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS last_rank,
           count(DISTINCT loaded_at) OVER (PARTITION BY result_id) AS n
    FROM rows_once
)
SELECT a.result_id, CAST(a.n AS BIGINT) AS n_versions, a.scaled_score AS first_score,
       b.scaled_score AS current_score,
       CAST(round(CAST(b.scaled_score AS DECIMAL(38, 9)) - CAST(a.scaled_score AS DECIMAL(38, 9)), 1) AS DOUBLE)
           AS score_change,
       a.benchmark_category AS first_category, b.benchmark_category AS current_category,
       a.benchmark_category <> b.benchmark_category AS category_changed
FROM ranked a JOIN ranked b ON a.result_id = b.result_id
WHERE a.first_rank = 1 AND b.last_rank = 1 AND a.n >= 2
