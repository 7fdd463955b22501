WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents)
SELECT CAST(floor(Location_Easting_OSGR / 1000.0) AS BIGINT) AS square_e,
       CAST(floor(Location_Northing_OSGR / 1000.0) AS BIGINT) AS square_n,
       CAST(count(*) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE Accident_Severity IN (1, 2)) AS BIGINT) AS fatal_or_serious
FROM acc
WHERE Location_Easting_OSGR IS NOT NULL AND Location_Northing_OSGR IS NOT NULL
GROUP BY ALL
