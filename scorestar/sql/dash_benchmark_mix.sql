final AS (SELECT 1)
SELECT district_name, subject_id, window_label, window_sort, benchmark_category, CAST(count(*) AS BIGINT) AS n
FROM detail WHERE window_id IN ('W1', 'W2', 'W3') GROUP BY ALL
