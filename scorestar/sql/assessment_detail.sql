final AS (SELECT 1)
SELECT * FROM detail
