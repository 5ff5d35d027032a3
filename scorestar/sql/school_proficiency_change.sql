agg AS (
    SELECT school_id, school_name, subject_id,
           count(*) FILTER (WHERE window_id = 'W1') AS n_fall,
           count(*) FILTER (WHERE window_id = 'W3') AS n_spring,
           count(*) FILTER (WHERE window_id = 'W1' AND is_proficient) AS pf,
           count(*) FILTER (WHERE window_id = 'W3' AND is_proficient) AS ps
    FROM detail WHERE window_id IN ('W1', 'W3') GROUP BY ALL
),
t AS (
    SELECT *, CASE WHEN n_fall > 0 THEN CAST((2000 * pf + n_fall) // (2 * n_fall) AS BIGINT) END AS tf,
              CASE WHEN n_spring > 0 THEN CAST((2000 * ps + n_spring) // (2 * n_spring) AS BIGINT) END AS ts
    FROM agg
)
SELECT school_id, school_name, subject_id, CAST(n_fall AS BIGINT) AS n_fall,
       CAST(n_spring AS BIGINT) AS n_spring, CAST(tf AS DOUBLE) / 10 AS pct_fall,
       CAST(ts AS DOUBLE) / 10 AS pct_spring, CAST(ts - tf AS DOUBLE) / 10 AS change_points
FROM t
