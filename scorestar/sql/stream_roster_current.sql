final AS (SELECT 1)
SELECT student_id, school_id, grade_level, ell_flag, iep_flag, frl_flag, change_reason, effective_at
FROM (SELECT *, row_number() OVER (PARTITION BY student_id
                                   ORDER BY effective_at DESC, recorded_at DESC, school_id DESC,
                                            grade_level DESC, ell_flag DESC, iep_flag DESC,
                                            frl_flag DESC, change_reason DESC) AS rn
      FROM enrollment_changes)
WHERE rn = 1
