agg AS (
    SELECT grade_label, subject_id, count(*) AS n,
           sum(CAST(round(scaled_growth * 10) AS BIGINT)) AS s, count(scaled_growth) AS ns,
           count(*) FILTER (WHERE growth_flag = 'Strong Growth') AS strong,
           count(*) FILTER (WHERE growth_flag = 'Declining') AS declining
    FROM growth GROUP BY ALL
)
SELECT grade_label, subject_id, CAST(n AS BIGINT) AS n,
       CASE WHEN ns > 0 THEN CAST(sign(s) * ((2 * abs(s) + ns) // (2 * ns)) AS DOUBLE) / 10 END AS avg_growth,
       CAST((2000 * strong + n) // (2 * n) AS DOUBLE) / 10 AS pct_strong_growth,
       CAST((2000 * declining + n) // (2 * n) AS DOUBLE) / 10 AS pct_declining
FROM agg
