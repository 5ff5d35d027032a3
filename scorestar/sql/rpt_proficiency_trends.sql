cells AS (
    SELECT district_name, school_id, school_name, grade_label, subject_id, window_label, window_sort,
           count(*) AS n,
           sum(CAST(round(scaled_score * 10) AS BIGINT)) AS s, count(scaled_score) AS ns,
           sum(percentile_rank) AS p, count(percentile_rank) AS np,
           count(*) FILTER (WHERE is_proficient) AS prof,
           count(*) FILTER (WHERE is_at_risk) AS risk
    FROM detail
    GROUP BY ALL
)
SELECT district_name, school_id, school_name, grade_label, subject_id, window_label, window_sort,
       CAST(n AS BIGINT) AS n_assessments,
       CAST(sign(s) * ((2 * abs(s) + ns) // (2 * ns)) AS DOUBLE) / 10 AS avg_scaled_score,
       CAST(sign(p) * ((20 * abs(p) + np) // (2 * np)) AS DOUBLE) / 10 AS avg_percentile,
       CAST((2000 * prof + n) // (2 * n) AS DOUBLE) / 10 AS pct_proficient,
       CAST((2000 * risk + n) // (2 * n) AS DOUBLE) / 10 AS pct_at_risk
FROM cells
