final AS (SELECT 1)
SELECT district_name, subject_id, growth_flag, CAST(count(*) AS BIGINT) AS n
FROM growth GROUP BY ALL
