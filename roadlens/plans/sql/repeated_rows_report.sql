SELECT 'accidents' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM accidents) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM accidents)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM accidents) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM accidents)) AS extra_copies,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT Accident_Index FROM accidents GROUP BY Accident_Index HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'casualties' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM casualties) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM casualties)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM casualties) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM casualties)) AS extra_copies,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT Accident_Index, Casualty_Reference FROM casualties GROUP BY Accident_Index, Casualty_Reference HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'vehicles' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM vehicles) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM vehicles)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM vehicles) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM vehicles)) AS extra_copies,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT Accident_Index, Vehicle_Reference FROM vehicles GROUP BY Accident_Index, Vehicle_Reference HAVING count(*) > 1)) AS repeated_keys
