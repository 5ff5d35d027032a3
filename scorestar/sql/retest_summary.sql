latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn
                   FROM assessment_results) WHERE rn = 1
),
attempts AS (
    SELECT student_id, subject_id, window_id, scaled_score,
           row_number() OVER w AS first_rank,
           row_number() OVER (PARTITION BY student_id, subject_id, window_id
                              ORDER BY completed_at DESC, result_id DESC) AS last_rank,
           count(*) OVER (PARTITION BY student_id, subject_id, window_id) AS n
    FROM latest
    WHERE school_year = '2024-2025' AND student_id IS NOT NULL
    WINDOW w AS (PARTITION BY student_id, subject_id, window_id ORDER BY completed_at, result_id)
)
SELECT a.student_id, a.subject_id, a.window_id, CAST(a.n AS BIGINT) AS n_attempts,
       a.scaled_score AS first_score, b.scaled_score AS last_score,
       CAST(round(CAST(b.scaled_score AS DECIMAL(38, 9)) - CAST(a.scaled_score AS DECIMAL(38, 9)), 1) AS DOUBLE)
           AS score_change
FROM attempts a JOIN attempts b
  ON a.student_id = b.student_id AND a.subject_id = b.subject_id AND a.window_id = b.window_id
WHERE a.first_rank = 1 AND b.last_rank = 1 AND a.n >= 2
