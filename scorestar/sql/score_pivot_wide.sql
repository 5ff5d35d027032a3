latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn
                   FROM assessment_results) WHERE rn = 1
),
pop AS (SELECT * FROM latest WHERE school_year = '2024-2025' AND student_id IS NOT NULL),
lastw AS (
    SELECT student_id, subject_id, window_id, scaled_score,
           row_number() OVER (PARTITION BY student_id, subject_id, window_id
                              ORDER BY completed_at DESC, result_id DESC) AS rk
    FROM pop WHERE window_id IN ('W1', 'W2', 'W3')
),
units AS (SELECT DISTINCT student_id, subject_id FROM pop)
SELECT u.student_id, u.subject_id,
       (SELECT scaled_score FROM lastw l WHERE l.student_id = u.student_id AND l.subject_id = u.subject_id
          AND l.window_id = 'W1' AND rk = 1) AS w1_score,
       (SELECT scaled_score FROM lastw l WHERE l.student_id = u.student_id AND l.subject_id = u.subject_id
          AND l.window_id = 'W2' AND rk = 1) AS w2_score,
       (SELECT scaled_score FROM lastw l WHERE l.student_id = u.student_id AND l.subject_id = u.subject_id
          AND l.window_id = 'W3' AND rk = 1) AS w3_score
FROM units u
