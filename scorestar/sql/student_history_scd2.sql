ch AS (
    SELECT student_id, effective_at, school_id, grade_level, ell_flag AS is_ell, iep_flag AS has_iep,
           frl_flag AS is_frl, change_reason,
           row_number() OVER (PARTITION BY student_id, effective_at
                              ORDER BY recorded_at DESC, school_id DESC, change_reason DESC) AS rk
    FROM (SELECT DISTINCT * FROM enrollment_changes)
),
eff AS (SELECT * FROM ch WHERE rk = 1),
marked AS (
    SELECT *, lag(effective_at) OVER w IS NULL
              OR lag(school_id) OVER w IS DISTINCT FROM school_id
              OR lag(grade_level) OVER w IS DISTINCT FROM grade_level
              OR lag(is_ell) OVER w IS DISTINCT FROM is_ell
              OR lag(has_iep) OVER w IS DISTINCT FROM has_iep
              OR lag(is_frl) OVER w IS DISTINCT FROM is_frl AS opens
    FROM eff WINDOW w AS (PARTITION BY student_id ORDER BY effective_at)
),
versions AS (SELECT * FROM marked WHERE opens)
SELECT student_id, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY student_id ORDER BY effective_at) AS valid_to,
       school_id, grade_level, is_ell, has_iep, is_frl, change_reason,
       lead(effective_at) OVER (PARTITION BY student_id ORDER BY effective_at) IS NULL AS is_current
FROM versions
