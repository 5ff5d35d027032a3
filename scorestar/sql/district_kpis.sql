sp AS (
    SELECT district_name, subject_id, count(*) AS n_spring,
           count(*) FILTER (WHERE is_proficient) AS prof, count(*) FILTER (WHERE is_at_risk) AS risk
    FROM detail WHERE window_id = 'W3' GROUP BY ALL
),
gr AS (
    SELECT district_name, subject_id, count(*) AS n_growth,
           sum(CAST(round(scaled_growth * 10) AS BIGINT)) AS s, count(scaled_growth) AS ns,
           count(*) FILTER (WHERE growth_flag = 'Strong Growth') AS strong
    FROM growth GROUP BY ALL
),
keys AS (SELECT district_name, subject_id FROM sp UNION SELECT district_name, subject_id FROM gr)
SELECT k.district_name, k.subject_id, CAST(coalesce(sp.n_spring, 0) AS BIGINT) AS n_spring,
       CASE WHEN sp.n_spring > 0 THEN CAST((2000 * sp.prof + sp.n_spring) // (2 * sp.n_spring) AS DOUBLE) / 10 END
           AS pct_proficient_spring,
       CASE WHEN sp.n_spring > 0 THEN CAST((2000 * sp.risk + sp.n_spring) // (2 * sp.n_spring) AS DOUBLE) / 10 END
           AS pct_at_risk_spring,
       CAST(coalesce(gr.n_growth, 0) AS BIGINT) AS n_growth,
       CASE WHEN gr.ns > 0 THEN CAST(sign(gr.s) * ((2 * abs(gr.s) + gr.ns) // (2 * gr.ns)) AS DOUBLE) / 10 END
           AS avg_growth,
       CASE WHEN gr.n_growth > 0 THEN CAST((2000 * gr.strong + gr.n_growth) // (2 * gr.n_growth) AS DOUBLE) / 10 END
           AS pct_strong_growth
FROM keys k
LEFT JOIN sp ON k.district_name IS NOT DISTINCT FROM sp.district_name AND k.subject_id IS NOT DISTINCT FROM sp.subject_id
LEFT JOIN gr ON k.district_name IS NOT DISTINCT FROM gr.district_name AND k.subject_id IS NOT DISTINCT FROM gr.subject_id
