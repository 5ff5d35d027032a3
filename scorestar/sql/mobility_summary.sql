ch AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, effective_at
                                 ORDER BY recorded_at DESC, school_id DESC, change_reason DESC) AS rk
    FROM (SELECT DISTINCT * FROM enrollment_changes)
),
eff AS (SELECT * FROM ch WHERE rk = 1),
marked AS (
    SELECT *, lag(effective_at) OVER w IS NULL
              OR lag(school_id) OVER w IS DISTINCT FROM school_id
              OR lag(grade_level) OVER w IS DISTINCT FROM grade_level
              OR lag(ell_flag) OVER w IS DISTINCT FROM ell_flag
              OR lag(iep_flag) OVER w IS DISTINCT FROM iep_flag
              OR lag(frl_flag) OVER w IS DISTINCT FROM frl_flag AS opens
    FROM eff WINDOW w AS (PARTITION BY student_id ORDER BY effective_at)
),
versions AS (
    SELECT student_id, school_id,
           lag(school_id) OVER (PARTITION BY student_id ORDER BY effective_at) AS prev_school
    FROM marked WHERE opens
),
moves AS (SELECT prev_school, school_id FROM versions
          WHERE prev_school IS NOT NULL AND school_id IS NOT NULL AND prev_school <> school_id),
ends AS (SELECT prev_school AS school_id, 0 AS i, 1 AS o FROM moves
         UNION ALL SELECT school_id, 1, 0 FROM moves)
SELECT school_id, CAST(sum(i) AS BIGINT) AS transfers_in, CAST(sum(o) AS BIGINT) AS transfers_out
FROM ends GROUP BY school_id
