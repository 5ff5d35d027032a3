ranked AS (
    SELECT district_name, school_name, student_id, subject_id, priority_score,
           row_number() OVER (PARTITION BY district_name, school_name
                              ORDER BY priority_score DESC, student_id, subject_id) AS rk
    FROM at_risk
)
SELECT district_name, school_name, CAST(rk AS INTEGER) AS rank, student_id, subject_id, priority_score
FROM ranked WHERE rk <= 10
