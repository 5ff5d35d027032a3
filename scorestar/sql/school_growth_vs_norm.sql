school AS (
    SELECT district_name, school_name, grade_label, subject_id, count(*) AS n,
           sum(CAST(round(scaled_growth * 10) AS BIGINT)) AS s, count(scaled_growth) AS ns
    FROM growth GROUP BY ALL
),
norm AS (
    SELECT grade_label, subject_id, sum(CAST(round(scaled_growth * 10) AS BIGINT)) AS s,
           count(scaled_growth) AS ns
    FROM growth GROUP BY ALL
),
t AS (
    SELECT sc.district_name, sc.school_name, sc.grade_label, sc.subject_id, sc.n,
           CASE WHEN sc.ns > 0 THEN CAST(sign(sc.s) * ((2 * abs(sc.s) + sc.ns) // (2 * sc.ns)) AS BIGINT) END AS st,
           CASE WHEN nm.ns > 0 THEN CAST(sign(nm.s) * ((2 * abs(nm.s) + nm.ns) // (2 * nm.ns)) AS BIGINT) END AS nt
    FROM school sc LEFT JOIN norm nm
      ON sc.grade_label IS NOT DISTINCT FROM nm.grade_label AND sc.subject_id IS NOT DISTINCT FROM nm.subject_id
)
SELECT district_name, school_name, grade_label, subject_id, CAST(n AS BIGINT) AS n,
       CAST(st AS DOUBLE) / 10 AS school_avg_growth, CAST(nt AS DOUBLE) / 10 AS norm_avg_growth,
       CAST(st - nt AS DOUBLE) / 10 AS points_vs_norm
FROM t
