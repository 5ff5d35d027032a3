final AS (SELECT 1)
SELECT student_id, student_name, grade_label, district_name, school_name, subject_id, fall_score,
       spring_score, scaled_growth, percentile_change, fall_band, spring_band, growth_flag
FROM growth
