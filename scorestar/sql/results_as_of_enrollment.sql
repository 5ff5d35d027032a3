latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn
                   FROM assessment_results) WHERE rn = 1 AND student_id IS NOT NULL
),
ch AS (
    SELECT student_id, effective_at, school_id, grade_level, ell_flag, iep_flag, frl_flag,
           row_number() OVER (PARTITION BY student_id, effective_at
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
    SELECT student_id, effective_at AS valid_from,
           lead(effective_at) OVER (PARTITION BY student_id ORDER BY effective_at) AS valid_to,
           school_id, grade_level, (ell_flag OR iep_flag OR frl_flag) AS need
    FROM marked WHERE opens
)
SELECT r.result_id, r.student_id, r.completed_at, r.school_id AS tested_school_id,
       v.school_id AS enrolled_school_id, v.grade_level, v.need AS has_support_need,
       r.school_id = v.school_id AS school_matches
FROM latest r LEFT JOIN versions v
  ON r.student_id = v.student_id AND v.valid_from <= r.completed_at
 AND (v.valid_to IS NULL OR r.completed_at < v.valid_to)
