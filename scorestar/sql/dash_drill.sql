cells AS (
    SELECT district_name, school_name, grade_label, subject_id, count(*) AS n,
           count(*) FILTER (WHERE is_proficient) AS prof, count(*) FILTER (WHERE is_at_risk) AS risk,
           sum(CAST(round(scaled_score * 10) AS BIGINT)) AS s, count(scaled_score) AS ns
    FROM detail WHERE window_id = 'W3'
    GROUP BY ALL
)
SELECT district_name, school_name, grade_label, subject_id, CAST(n AS BIGINT) AS n,
       CAST((2000 * prof + n) // (2 * n) AS DOUBLE) / 10 AS pct_proficient,
       CAST((2000 * risk + n) // (2 * n) AS DOUBLE) / 10 AS pct_at_risk,
       CAST(sign(s) * ((2 * abs(s) + 10 * ns) // (20 * ns)) AS DOUBLE) AS avg_scaled
FROM cells
