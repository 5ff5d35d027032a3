flags AS (
    SELECT district_name, subject_id, window_label, 'ell' AS subgroup, is_ell AS f, is_proficient FROM detail
    UNION ALL SELECT district_name, subject_id, window_label, 'iep', has_iep, is_proficient FROM detail
    UNION ALL SELECT district_name, subject_id, window_label, 'frl', is_frl, is_proficient FROM detail
),
agg AS (
    SELECT district_name, subject_id, window_label, subgroup,
           count(*) FILTER (WHERE f) AS n_with, count(*) FILTER (WHERE NOT f) AS n_without,
           count(*) FILTER (WHERE f AND is_proficient) AS pw,
           count(*) FILTER (WHERE NOT f AND is_proficient) AS pwo
    FROM flags GROUP BY ALL
),
pcts AS (
    SELECT *, CASE WHEN n_with > 0 THEN CAST((2000 * pw + n_with) // (2 * n_with) AS BIGINT) END AS tw,
              CASE WHEN n_without > 0 THEN CAST((2000 * pwo + n_without) // (2 * n_without) AS BIGINT) END AS two
    FROM agg
)
SELECT district_name, subject_id, window_label, subgroup, CAST(n_with AS BIGINT) AS n_with,
       CAST(n_without AS BIGINT) AS n_without, CAST(tw AS DOUBLE) / 10 AS pct_with,
       CAST(two AS DOUBLE) / 10 AS pct_without, CAST(tw - two AS DOUBLE) / 10 AS gap_points
FROM pcts
