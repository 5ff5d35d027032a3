ranked AS (
    SELECT district_name, school_name, subject_id, student_id, student_name, scaled_growth,
           row_number() OVER (PARTITION BY district_name, school_name, subject_id
                              ORDER BY scaled_growth DESC, student_id) AS rk
    FROM growth WHERE scaled_growth IS NOT NULL
)
SELECT district_name, school_name, subject_id, CAST(rk AS INTEGER) AS rank, student_id, student_name,
       scaled_growth
FROM ranked WHERE rk <= 5
