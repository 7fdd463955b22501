SELECT 'casualties' AS table_name, Accident_Index, CAST(count(*) AS BIGINT) AS row_count
FROM casualties WHERE Accident_Index NOT IN (SELECT Accident_Index FROM accidents WHERE Accident_Index IS NOT NULL)
GROUP BY Accident_Index
UNION ALL
SELECT 'vehicles' AS table_name, Accident_Index, CAST(count(*) AS BIGINT) AS row_count
FROM vehicles WHERE Accident_Index NOT IN (SELECT Accident_Index FROM accidents WHERE Accident_Index IS NOT NULL)
GROUP BY Accident_Index
