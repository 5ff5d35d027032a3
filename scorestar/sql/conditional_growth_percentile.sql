g AS (SELECT * FROM growth WHERE spring_score IS NOT NULL),
ranked AS (
    SELECT student_id, subject_id, grade_label, fall_band, spring_score,
           rank() OVER (PARTITION BY grade_label, subject_id, fall_band ORDER BY spring_score) - 1 AS lower_n,
           count(*) OVER (PARTITION BY grade_label, subject_id, fall_band, spring_score) AS equal_n,
           count(*) OVER (PARTITION BY grade_label, subject_id, fall_band) AS n
    FROM g
)
SELECT student_id, subject_id, grade_label, fall_band, spring_score,
       CAST(greatest(1, least(99, (200 * lower_n + 100 * equal_n + n) // (2 * n))) AS INTEGER)
           AS growth_percentile
FROM ranked
