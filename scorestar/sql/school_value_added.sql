pairs AS (
    SELECT d.school_id, s.school_name, d.grade_label, p.subject_id,
           p.early.scaled_score AS fall, p.late.scaled_score AS spring
    FROM year_pairs p JOIN dim_student d USING (student_id) JOIN dim_school s ON d.school_id = s.school_id
    WHERE p.early.scaled_score BETWEEN 0 AND 1500 AND p.late.scaled_score BETWEEN 0 AND 1500
), lines AS (
    SELECT grade_label, subject_id, avg(fall) AS mid_fall, avg(spring) AS mid_spring,
           CASE WHEN min(fall) = max(fall) THEN 0 ELSE regr_slope(spring, fall) END AS slope
    FROM pairs GROUP BY ALL
), schools_means AS (
    SELECT p.school_id, p.subject_id, min(school_name) AS school_name, count(*) AS n, avg(spring) AS mean_spring_score,
           avg(mid_spring + slope * (fall - mid_fall)) AS expected_spring_score
    FROM pairs p JOIN lines l ON p.subject_id = l.subject_id AND p.grade_label IS NOT DISTINCT FROM l.grade_label
    GROUP BY p.school_id, p.subject_id
)
SELECT *, CAST(round(CAST(mean_spring_score - expected_spring_score AS DECIMAL(38, 9)), 1) AS DOUBLE) AS value_added
FROM schools_means
