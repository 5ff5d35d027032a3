cube_rows AS (
    SELECT CAST(grouping(district_name, subject_id, window_label) AS INTEGER) AS grouping_level,
           district_name, subject_id, window_label, count(*) AS n,
           count(*) FILTER (WHERE is_proficient) AS p
    FROM detail GROUP BY CUBE (district_name, subject_id, window_label)
)
SELECT grouping_level, district_name, subject_id, window_label, CAST(n AS BIGINT) AS n,
       CAST((2000 * p + n) // (2 * n) AS DOUBLE) / 10 AS pct_proficient
FROM cube_rows
