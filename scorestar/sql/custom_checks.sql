found(table_name, column_name, check_type, failures) AS (
    SELECT 'fct_assessment_results', 'student_id,subject_id,window_id', 'unique', count(*) FROM (
        SELECT 1 FROM fct WHERE student_id IS NOT NULL AND subject_id IS NOT NULL AND window_id IS NOT NULL
        GROUP BY student_id, subject_id, window_id HAVING count(*) > 1)
    UNION ALL SELECT 'fct_assessment_results', 'percentile_rank', 'accepted_range', count(*) FROM fct
        WHERE percentile_rank NOT BETWEEN 1 AND 99
    UNION ALL SELECT 'stg_students', 'gender', 'accepted_values', count(*) FROM stg_students
        WHERE gender NOT IN ('F', 'M', 'X')
    UNION ALL SELECT 'dim_school', 'district_name', 'not_null', count(*) FROM dim_school WHERE district_name IS NULL
    UNION ALL SELECT 'stg_students', 'school_id', 'relationships', count(*) FROM stg_students s
        WHERE school_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_school d WHERE d.school_id = s.school_id)
)
SELECT *, failures = 0 AS passed FROM found
