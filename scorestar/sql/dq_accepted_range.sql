final AS (SELECT 1)
SELECT result_id, scaled_score FROM fct
WHERE scaled_score IS NOT NULL AND (scaled_score < 0 OR scaled_score > 1500)
