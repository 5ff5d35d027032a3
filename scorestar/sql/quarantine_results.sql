known AS (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL),
checks AS (
    SELECT r.result_id, r.loaded_at,
           list_filter([
               CASE WHEN r.student_id IS NULL OR k.student_id IS NULL THEN 'unknown_student' END,
               CASE WHEN r.subject_id IS NULL OR r.subject_id NOT IN (SELECT subject_id FROM subjects) THEN 'unknown_subject' END,
               CASE WHEN r.window_id IS NULL OR r.window_id NOT IN (SELECT window_id FROM benchmark_windows) THEN 'unknown_window' END,
               CASE WHEN r.school_year IS DISTINCT FROM '2024-2025' THEN 'wrong_year' END,
               CASE WHEN r.scaled_score IS NULL OR r.scaled_score < 0 OR r.scaled_score > 1500 THEN 'bad_score' END,
               CASE WHEN r.percentile_rank IS NULL OR r.percentile_rank < 1 OR r.percentile_rank > 99 THEN 'bad_percentile' END,
               CASE WHEN r.benchmark_category IS NULL OR r.benchmark_category NOT IN
                    ('At/Above Benchmark', 'On Watch', 'Intervention', 'Urgent Intervention') THEN 'bad_category' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM assessment_results r LEFT JOIN known k ON r.student_id = k.student_id
)
SELECT result_id, loaded_at, reasons, len(reasons) = 0 AS is_valid FROM checks
