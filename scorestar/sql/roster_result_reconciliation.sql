roster AS (
    SELECT DISTINCT school_id, student_id FROM dim_student
    WHERE school_id IS NOT NULL AND student_id IS NOT NULL
),
tested AS (
    SELECT DISTINCT school_id, student_id FROM assessment_results
    WHERE school_year = '2024-2025' AND school_id IS NOT NULL AND student_id IS NOT NULL
),
schools_seen AS (SELECT school_id FROM roster UNION SELECT school_id FROM tested)
SELECT s.school_id,
       (SELECT CAST(count(*) AS BIGINT) FROM roster r WHERE r.school_id = s.school_id) AS n_roster,
       (SELECT CAST(count(*) AS BIGINT) FROM tested t WHERE t.school_id = s.school_id) AS n_tested,
       (SELECT CAST(count(*) AS BIGINT) FROM tested t WHERE t.school_id = s.school_id
           AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.school_id = t.school_id AND r.student_id = t.student_id))
           AS n_tested_not_on_roster,
       (SELECT CAST(count(*) AS BIGINT) FROM roster r WHERE r.school_id = s.school_id
           AND NOT EXISTS (SELECT 1 FROM tested t WHERE t.school_id = r.school_id AND t.student_id = r.student_id)
           AND EXISTS (SELECT 1 FROM tested t WHERE t.student_id = r.student_id))
           AS n_roster_tested_elsewhere
FROM schools_seen s
