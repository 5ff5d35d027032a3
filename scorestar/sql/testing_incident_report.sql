current_results AS (
    SELECT * FROM assessment_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1
), remarks AS (
    SELECT *, lower(trim(regexp_replace(session_note, '\s+', ' ', 'g'))) AS remark
    FROM current_results WHERE regexp_matches(session_note, '\S')
)
SELECT remark, count(*) AS n_results, count(DISTINCT school_id) AS n_schools,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM current_results a
           WHERE a.student_id = r.student_id AND a.subject_id = r.subject_id AND a.window_id = r.window_id
             AND a.school_year = r.school_year AND a.completed_at > r.completed_at)) AS n_retaken
FROM remarks r GROUP BY remark
