g AS (SELECT * FROM growth WHERE spring_score IS NOT NULL),
ranked AS (
    SELECT district_name, school_name, subject_id, grade_label,
           rank() OVER (PARTITION BY grade_label, subject_id, fall_band ORDER BY spring_score) - 1 AS lower_n,
           count(*) OVER (PARTITION BY grade_label, subject_id, fall_band, spring_score) AS equal_n,
           count(*) OVER (PARTITION BY grade_label, subject_id, fall_band) AS n
    FROM g
),
gp AS (
    SELECT district_name, school_name, grade_label, subject_id,
           CAST(greatest(1, least(99, (200 * lower_n + 100 * equal_n + n) // (2 * n))) AS INTEGER) AS p
    FROM ranked
)
SELECT district_name, school_name, grade_label, subject_id, CAST(count(*) AS BIGINT) AS n,
       CAST(quantile_cont(p, 0.5) AS DOUBLE) AS median_growth_percentile
FROM gp GROUP BY ALL
