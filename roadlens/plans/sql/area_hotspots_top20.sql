WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents),
per_area AS (
  SELECT acc.LSOA_of_Accident_Location AS area,
         CAST(count(*) FILTER (WHERE cas.Casualty_Severity IN (1, 2)) AS BIGINT) AS fatal_or_serious,
         CAST(count(*) AS BIGINT) AS casualties
  FROM casualties cas JOIN acc ON cas.Accident_Index = acc.Accident_Index
  WHERE acc.LSOA_of_Accident_Location IS NOT NULL
  GROUP BY acc.LSOA_of_Accident_Location
)
SELECT CAST(row_number() OVER (ORDER BY fatal_or_serious DESC, area) AS INTEGER) AS rank, area, fatal_or_serious, casualties
FROM per_area
ORDER BY fatal_or_serious DESC, area
LIMIT 20
