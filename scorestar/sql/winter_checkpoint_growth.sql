winter AS (
    SELECT student_id, subject_id, scaled_score AS winter_score, percentile_rank AS winter_pr
    FROM fct WHERE window_id = 'W2' AND student_id IS NOT NULL
)
SELECT f.student_id, f.subject_id, f.fall_score, w.winter_score,
       CAST(round(CAST(w.winter_score AS DECIMAL(38, 9)) - CAST(f.fall_score AS DECIMAL(38, 9)), 1) AS DOUBLE)
           AS winter_growth,
       w.winter_pr - f.fall_pr AS percentile_change
FROM (SELECT student_id, subject_id, scaled_score AS fall_score, percentile_rank AS fall_pr
      FROM fct WHERE window_id = 'W1') f JOIN winter w ON f.student_id = w.student_id AND f.subject_id = w.subject_id
