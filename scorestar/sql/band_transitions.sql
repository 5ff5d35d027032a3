counts AS (SELECT subject_id, fall_band, spring_band, count(*) AS n FROM growth GROUP BY ALL),
tot AS (SELECT *, sum(n) OVER (PARTITION BY subject_id, fall_band) AS t FROM counts)
SELECT subject_id, fall_band, spring_band, CAST(n AS BIGINT) AS n,
       CAST((2000 * n + t) // (2 * t) AS DOUBLE) / 10 AS pct_of_fall
FROM tot
