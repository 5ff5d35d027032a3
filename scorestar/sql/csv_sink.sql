final AS (SELECT 1)
SELECT 'dim_student' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM dim_student
UNION ALL SELECT 'dim_school', count(*) FROM dim_school
UNION ALL SELECT 'dim_subject', count(*) FROM dim_subject
UNION ALL SELECT 'dim_window', count(*) FROM dim_window
UNION ALL SELECT 'fct_assessment_results', count(*) FROM fct
UNION ALL SELECT 'rpt_proficiency_trends', count(*) FROM (
    SELECT DISTINCT district_name, school_id, school_name, grade_label, subject_id, window_label, window_sort
    FROM detail)
UNION ALL SELECT 'rpt_student_growth', count(*) FROM growth
UNION ALL SELECT 'rpt_at_risk_cohorts', count(*) FROM at_risk
