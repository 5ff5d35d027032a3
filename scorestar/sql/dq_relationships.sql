violations AS (
    SELECT 'assessment_results' AS table_name, 'student_id' AS column_name, student_id AS value
    FROM assessment_results c
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
    UNION ALL
    SELECT 'fct_assessment_results', 'student_id', student_id FROM fct
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM dim_student WHERE student_id IS NOT NULL)
    UNION ALL
    SELECT 'fct_assessment_results', 'school_id', school_id FROM fct
    WHERE school_id IS NOT NULL AND school_id NOT IN (SELECT school_id FROM dim_school WHERE school_id IS NOT NULL)
    UNION ALL
    SELECT 'fct_assessment_results', 'subject_id', subject_id FROM fct
    WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM dim_subject WHERE subject_id IS NOT NULL)
    UNION ALL
    SELECT 'fct_assessment_results', 'window_id', window_id FROM fct
    WHERE window_id IS NOT NULL AND window_id NOT IN (SELECT window_id FROM dim_window WHERE window_id IS NOT NULL)
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS n FROM violations GROUP BY ALL
