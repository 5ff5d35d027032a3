final AS (SELECT 1)
SELECT result_id, student_id, subject_id, window_id, school_year, scaled_score, percentile_rank,
       benchmark_category, school_id, completed_at, loaded_at, session_note
FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn
      FROM assessment_results)
WHERE rn = 1
