latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn
                   FROM assessment_results) WHERE rn = 1
),
roster AS (SELECT student_id, max(school_id) AS school_id FROM students GROUP BY student_id)
SELECT l.result_id, l.student_id, r.school_id, l.subject_id, l.window_id,
       CAST(w.window_sort AS INTEGER) AS window_sort, l.school_year, l.scaled_score, l.percentile_rank,
       l.benchmark_category, l.benchmark_category = 'At/Above Benchmark' AS is_proficient,
       l.benchmark_category IN ('Intervention', 'Urgent Intervention') AS is_at_risk, l.loaded_at
FROM latest l LEFT JOIN roster r ON l.student_id = r.student_id
LEFT JOIN benchmark_windows w ON l.window_id = w.window_id
