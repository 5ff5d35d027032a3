violations AS (
    SELECT 'stg_students' AS table_name, 'grade_level' AS column_name, CAST(grade_level AS VARCHAR) AS value
    FROM stg_students WHERE grade_level IS NOT NULL AND grade_level NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8)
    UNION ALL
    SELECT 'stg_schools', 'school_level', school_level FROM stg_schools
    WHERE school_level IS NOT NULL AND school_level NOT IN ('Elementary', 'Middle')
    UNION ALL
    SELECT 'stg_assessments', 'benchmark_category', benchmark_category FROM stg_assessments
    WHERE benchmark_category IS NOT NULL
      AND benchmark_category NOT IN ('At/Above Benchmark', 'On Watch', 'Intervention', 'Urgent Intervention')
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS n FROM violations GROUP BY ALL
