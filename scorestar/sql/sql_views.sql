final AS (SELECT 1)
SELECT 'stg_assessments' AS view_name, CAST(count(*) AS BIGINT) AS n_rows FROM stg_assessments
UNION ALL SELECT 'stg_schools', count(*) FROM stg_schools
UNION ALL SELECT 'stg_students', count(*) FROM stg_students
