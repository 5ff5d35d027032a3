final AS (SELECT 1)
SELECT '2024-2025' AS school_year,
       (SELECT CAST(count(DISTINCT student_id) AS BIGINT) FROM dim_student) AS n_students,
       (SELECT CAST(count(DISTINCT school_id) AS BIGINT) FROM dim_school) AS n_schools,
       (SELECT CAST(count(DISTINCT district_name) AS BIGINT) FROM dim_school) AS n_districts,
       (SELECT CAST(count(*) AS BIGINT) FROM fct) AS n_assessments,
       (SELECT map_from_entries(list((subject_id, subject_name))) FROM subjects) AS subjects
