sp AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE is_proficient) AS prof,
           count(*) FILTER (WHERE is_at_risk) AS risk
    FROM fct WHERE window_id = 'W3'
),
gr AS (
    SELECT count(*) AS n, sum(CAST(round(scaled_growth * 10) AS BIGINT)) AS s,
           count(scaled_growth) AS ns, count(*) FILTER (WHERE growth_flag = 'Strong Growth') AS strong
    FROM growth
)
SELECT CASE WHEN sp.n > 0 THEN CAST((2000 * sp.prof + sp.n) // (2 * sp.n) AS DOUBLE) / 10 END AS pct_proficient_spring,
       CASE WHEN sp.n > 0 THEN CAST((2000 * sp.risk + sp.n) // (2 * sp.n) AS DOUBLE) / 10 END AS pct_at_risk_spring,
       CASE WHEN gr.ns > 0 THEN CAST(sign(gr.s) * ((2 * abs(gr.s) + gr.ns) // (2 * gr.ns)) AS DOUBLE) / 10 END AS avg_growth,
       CASE WHEN gr.n > 0 THEN CAST((2000 * gr.strong + gr.n) // (2 * gr.n) AS DOUBLE) / 10 END AS pct_strong_growth
FROM sp, gr
