WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents)
SELECT acc.Speed_limit, acc.Urban_or_Rural_Area,
       CAST(count(*) AS BIGINT) AS casualties,
       CAST(count(*) FILTER (WHERE cas.Casualty_Severity IN (1, 2)) AS BIGINT) AS fatal_or_serious,
       count(*) FILTER (WHERE cas.Casualty_Severity IN (1, 2)) / count(*)::DOUBLE AS rate
FROM casualties cas JOIN acc ON cas.Accident_Index = acc.Accident_Index
WHERE cas.Casualty_Severity IS NOT NULL
GROUP BY acc.Speed_limit, acc.Urban_or_Rural_Area
