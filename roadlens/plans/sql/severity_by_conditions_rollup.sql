WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents)
SELECT CAST(3 - GROUPING(Weather_Conditions) - GROUPING(Road_Surface_Conditions) - GROUPING(Light_Conditions) AS INTEGER) AS level,
       Weather_Conditions, Road_Surface_Conditions, Light_Conditions,
       CAST(count(*) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE Accident_Severity IN (1, 2)) AS BIGINT) AS fatal_or_serious
FROM acc
GROUP BY ROLLUP (Weather_Conditions, Road_Surface_Conditions, Light_Conditions)
