keys AS (
    SELECT 'students' AS table_name, 'student_id' AS column_name, student_id AS value FROM students
    UNION ALL SELECT 'schools', 'school_id', school_id FROM schools
    UNION ALL SELECT 'assessment_results', 'result_id', result_id FROM assessment_results
    UNION ALL SELECT 'stg_students', 'student_id', student_id FROM stg_students
    UNION ALL SELECT 'stg_schools', 'school_id', school_id FROM stg_schools
    UNION ALL SELECT 'stg_assessments', 'result_id', result_id FROM stg_assessments
    UNION ALL SELECT 'dim_student', 'student_id', student_id FROM dim_student
    UNION ALL SELECT 'dim_school', 'school_id', school_id FROM dim_school
    UNION ALL SELECT 'dim_subject', 'subject_id', subject_id FROM dim_subject
    UNION ALL SELECT 'dim_window', 'window_id', window_id FROM dim_window
    UNION ALL SELECT 'fct_assessment_results', 'result_id', result_id FROM fct
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS n
FROM keys WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
