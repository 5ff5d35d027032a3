trend_cells AS (
    SELECT district_name, school_id, school_name, grade_label, subject_id, window_label, window_sort,
           count(*) AS n,
           sum(CAST(round(scaled_score * 10) AS BIGINT)) AS s, count(scaled_score) AS ns,
           count(*) FILTER (WHERE is_proficient) AS prof,
           count(*) FILTER (WHERE is_at_risk) AS risk
    FROM detail GROUP BY ALL
),
trend_rows AS (
    SELECT district_name, subject_id, window_label, window_sort,
           CAST(sign(s) * ((2 * abs(s) + ns) // (2 * ns)) AS BIGINT) AS score_t,
           CAST((2000 * prof + n) // (2 * n) AS BIGINT) AS prof_t,
           CAST((2000 * risk + n) // (2 * n) AS BIGINT) AS risk_t
    FROM trend_cells
),
agg AS (
    SELECT district_name, subject_id, window_label, window_sort,
           sum(prof_t) AS p, count(prof_t) AS np, sum(score_t) AS sc, count(score_t) AS nsc,
           sum(risk_t) AS r, count(risk_t) AS nr
    FROM trend_rows GROUP BY ALL
)
SELECT district_name, subject_id, window_label, window_sort,
       CAST(sign(p) * ((2 * abs(p) + np) // (2 * np)) AS DOUBLE) / 10 AS pct_proficient,
       CAST(sign(sc) * ((2 * abs(sc) + nsc) // (2 * nsc)) AS DOUBLE) / 10 AS avg_scaled_score,
       CAST(sign(r) * ((2 * abs(r) + nr) // (2 * nr)) AS DOUBLE) / 10 AS pct_at_risk
FROM agg
