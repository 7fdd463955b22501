SELECT CAST(CASE WHEN Casualty_Severity = 3 THEN 0 WHEN Casualty_Severity IS NOT NULL THEN 1 END AS INTEGER) AS label,
       CAST(count(*) AS BIGINT) AS row_count
FROM casualties GROUP BY 1
