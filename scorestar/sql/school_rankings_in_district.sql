per_school AS (
    SELECT school_id, district_name, school_name, count(*) AS n,
           count(*) FILTER (WHERE is_proficient) AS p
    FROM detail WHERE window_id = 'W3' GROUP BY ALL
)
SELECT district_name, school_id, school_name, CAST(n AS BIGINT) AS n,
       CAST((2000 * p + n) // (2 * n) AS DOUBLE) / 10 AS pct_proficient,
       CAST(rank() OVER (PARTITION BY district_name ORDER BY CAST(p AS DOUBLE) / n DESC) AS INTEGER)
           AS district_rank
FROM per_school
