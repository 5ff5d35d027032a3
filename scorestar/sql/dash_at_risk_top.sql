final AS (SELECT 1)
SELECT student_id, student_name, grade_label, district_name, school_name, subject_id,
       CAST(round(CAST(spring_score AS DECIMAL(38, 9)), 1) AS DOUBLE) AS spring_score, spring_pr,
       benchmark_category,
       CAST(round(CAST(scaled_growth AS DECIMAL(38, 9)), 1) AS DOUBLE) AS scaled_growth, growth_flag,
       is_ell, has_iep, is_frl, priority_score
FROM at_risk
ORDER BY priority_score DESC, student_id, subject_id, spring_score, scaled_growth NULLS LAST
LIMIT 40
