latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn
                   FROM assessment_results) WHERE rn = 1
)
SELECT school_id, subject_id, window_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE benchmark_category = 'At/Above Benchmark') AS BIGINT) AS n_proficient,
       CAST(count(*) FILTER (WHERE benchmark_category IN ('Intervention', 'Urgent Intervention')) AS BIGINT)
           AS n_at_risk
FROM latest WHERE school_year = '2024-2025' GROUP BY ALL
