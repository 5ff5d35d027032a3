final AS (SELECT 1)
SELECT 'students' AS table_name, 'student_id' AS column_name,
       CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows FROM students
UNION ALL SELECT 'schools', 'school_id', count(*) FILTER (WHERE school_id IS NULL) FROM schools
UNION ALL SELECT 'assessment_results', 'result_id', count(*) FILTER (WHERE result_id IS NULL) FROM assessment_results
UNION ALL SELECT 'assessment_results', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM assessment_results
UNION ALL SELECT 'stg_students', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM stg_students
UNION ALL SELECT 'stg_students', 'grade_level', count(*) FILTER (WHERE grade_level IS NULL) FROM stg_students
UNION ALL SELECT 'stg_schools', 'school_id', count(*) FILTER (WHERE school_id IS NULL) FROM stg_schools
UNION ALL SELECT 'stg_assessments', 'result_id', count(*) FILTER (WHERE result_id IS NULL) FROM stg_assessments
UNION ALL SELECT 'stg_assessments', 'percentile_rank', count(*) FILTER (WHERE percentile_rank IS NULL) FROM stg_assessments
UNION ALL SELECT 'stg_assessments', 'scaled_score', count(*) FILTER (WHERE scaled_score IS NULL) FROM stg_assessments
UNION ALL SELECT 'dim_student', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM dim_student
UNION ALL SELECT 'dim_student', 'grade_label', count(*) FILTER (WHERE grade_label IS NULL) FROM dim_student
UNION ALL SELECT 'dim_school', 'school_id', count(*) FILTER (WHERE school_id IS NULL) FROM dim_school
UNION ALL SELECT 'dim_subject', 'subject_id', count(*) FILTER (WHERE subject_id IS NULL) FROM dim_subject
UNION ALL SELECT 'dim_window', 'window_id', count(*) FILTER (WHERE window_id IS NULL) FROM dim_window
UNION ALL SELECT 'fct_assessment_results', 'result_id', count(*) FILTER (WHERE result_id IS NULL) FROM fct
UNION ALL SELECT 'fct_assessment_results', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM fct
UNION ALL SELECT 'fct_assessment_results', 'scaled_score', count(*) FILTER (WHERE scaled_score IS NULL) FROM fct
