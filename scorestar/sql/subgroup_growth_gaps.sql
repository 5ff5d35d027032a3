gf AS (
    SELECT district_name, subject_id, is_ell, has_iep, is_frl, points AS g
    FROM year_pairs JOIN enrolment USING (student_id)
),
flags AS (
    SELECT district_name, subject_id, 'ell' AS subgroup, is_ell AS f, g FROM gf
    UNION ALL SELECT district_name, subject_id, 'iep', has_iep, g FROM gf
    UNION ALL SELECT district_name, subject_id, 'frl', is_frl, g FROM gf
),
agg AS (
    SELECT district_name, subject_id, subgroup,
           count(*) FILTER (WHERE f) AS n_with, count(*) FILTER (WHERE NOT f) AS n_without,
           sum(CAST(round(g * 10) AS BIGINT)) FILTER (WHERE f) AS sw,
           count(g) FILTER (WHERE f) AS nw,
           sum(CAST(round(g * 10) AS BIGINT)) FILTER (WHERE NOT f) AS swo,
           count(g) FILTER (WHERE NOT f) AS nwo
    FROM flags GROUP BY ALL
),
t AS (
    SELECT *, CASE WHEN nw > 0 THEN CAST(sign(sw) * ((2 * abs(sw) + nw) // (2 * nw)) AS BIGINT) END AS tw,
              CASE WHEN nwo > 0 THEN CAST(sign(swo) * ((2 * abs(swo) + nwo) // (2 * nwo)) AS BIGINT) END AS two
    FROM agg
)
SELECT district_name, subject_id, subgroup, CAST(n_with AS BIGINT) AS n_with,
       CAST(n_without AS BIGINT) AS n_without, CAST(tw AS DOUBLE) / 10 AS avg_growth_with,
       CAST(two AS DOUBLE) / 10 AS avg_growth_without, CAST(tw - two AS DOUBLE) / 10 AS gap_points
FROM t
