enrolled AS (
    SELECT DISTINCT school_id, student_id FROM dim_student
    WHERE school_id IS NOT NULL AND student_id IS NOT NULL
),
tested AS (SELECT DISTINCT student_id, window_id FROM fct WHERE student_id IS NOT NULL),
grid AS (
    SELECT s.school_id, w.window_id
    FROM (SELECT DISTINCT school_id FROM dim_school WHERE school_id IS NOT NULL) s, benchmark_windows w
),
counts AS (
    SELECT g.school_id, g.window_id,
           (SELECT count(*) FROM enrolled e WHERE e.school_id = g.school_id) AS ne,
           (SELECT count(*) FROM enrolled e JOIN tested t ON e.student_id = t.student_id
             WHERE e.school_id = g.school_id AND t.window_id = g.window_id) AS nt
    FROM grid g
)
SELECT school_id, window_id, CAST(ne AS BIGINT) AS n_enrolled, CAST(nt AS BIGINT) AS n_tested,
       CASE WHEN ne > 0 THEN CAST((2000 * nt + ne) // (2 * ne) AS DOUBLE) / 10 END AS pct_tested
FROM counts
