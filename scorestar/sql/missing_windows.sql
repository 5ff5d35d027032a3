slots AS (
    SELECT s.student_id, j.subject_id, w.window_id
    FROM (SELECT DISTINCT student_id FROM dim_student WHERE student_id IS NOT NULL) s,
         subjects j, benchmark_windows w
)
SELECT student_id, subject_id, window_id FROM slots
EXCEPT
SELECT student_id, subject_id, window_id FROM fct
