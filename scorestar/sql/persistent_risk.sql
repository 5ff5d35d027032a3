risky AS (
    SELECT * FROM fct
    WHERE is_at_risk AND student_id IS NOT NULL AND window_id IN ('W1', 'W2', 'W3')
)
SELECT student_id, subject_id, CAST(min(percentile_rank) AS INTEGER) AS min_percentile
FROM risky GROUP BY student_id, subject_id
HAVING count(DISTINCT window_id) = 3
