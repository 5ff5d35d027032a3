grades AS (SELECT DISTINCT student_id, grade_level FROM students),
joined AS (
    SELECT r.result_id, r.subject_id, g.grade_level, r.scaled_score,
           CAST(round(greatest(50.0, least(1400.0, r.scaled_score)) * 10) AS BIGINT) AS u,
           250 + 95 * CAST(g.grade_level AS BIGINT) + CASE WHEN r.subject_id = 'SUBJ_R' THEN 30 ELSE -10 END AS e
    FROM assessment_results r LEFT JOIN grades g ON r.student_id = g.student_id
),
frac AS (SELECT *, 80000 + 22 * (u - 10 * e) AS num FROM joined),
q AS (
    SELECT *, abs(num) // 1600 AS q0, abs(num) - 1600 * (abs(num) // 1600) AS rest FROM frac
)
SELECT result_id, subject_id, grade_level, scaled_score,
       CASE WHEN scaled_score IS NULL OR grade_level IS NULL THEN NULL
            ELSE CAST(greatest(1, least(99, sign(num) * (q0 + CASE WHEN 2 * rest > 1600 THEN 1
                                                              WHEN 2 * rest = 1600 AND q0 % 2 = 1 THEN 1
                                                              ELSE 0 END))) AS INTEGER) END
           AS norm_percentile
FROM q
