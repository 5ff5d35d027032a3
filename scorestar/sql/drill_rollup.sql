spring_rows AS (SELECT * FROM detail WHERE window_id = 'W3'),
levels AS (
    SELECT 'district' AS level, district_name, NULL AS school_name, NULL AS grade_label, subject_id,
           count(*) AS n, count(*) FILTER (WHERE is_proficient) AS prof,
           count(*) FILTER (WHERE is_at_risk) AS risk,
           sum(CAST(round(scaled_score * 10) AS BIGINT)) AS s, count(scaled_score) AS ns
    FROM spring_rows GROUP BY district_name, subject_id
    UNION ALL
    SELECT 'school', district_name, school_name, NULL, subject_id, count(*),
           count(*) FILTER (WHERE is_proficient), count(*) FILTER (WHERE is_at_risk),
           sum(CAST(round(scaled_score * 10) AS BIGINT)), count(scaled_score)
    FROM spring_rows GROUP BY district_name, school_name, subject_id
    UNION ALL
    SELECT 'grade', district_name, school_name, grade_label, subject_id, count(*),
           count(*) FILTER (WHERE is_proficient), count(*) FILTER (WHERE is_at_risk),
           sum(CAST(round(scaled_score * 10) AS BIGINT)), count(scaled_score)
    FROM spring_rows GROUP BY district_name, school_name, grade_label, subject_id
)
SELECT level, district_name, school_name, grade_label, subject_id, CAST(n AS BIGINT) AS n,
       CAST((2000 * prof + n) // (2 * n) AS DOUBLE) / 10 AS pct_proficient,
       CAST((2000 * risk + n) // (2 * n) AS DOUBLE) / 10 AS pct_at_risk,
       CAST(sign(s) * ((2 * abs(s) + 10 * ns) // (20 * ns)) AS DOUBLE) AS avg_scaled
FROM levels
