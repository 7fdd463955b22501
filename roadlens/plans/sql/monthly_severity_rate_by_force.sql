WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents),
dated AS (SELECT Accident_Index, Police_Force, strftime(CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END, '%Y-%m') AS month FROM acc)
SELECT dated.Police_Force, dated.month,
       CAST(count(*) AS BIGINT) AS casualties,
       CAST(count(*) FILTER (WHERE cas.Casualty_Severity IN (1, 2)) AS BIGINT) AS fatal_or_serious,
       count(*) FILTER (WHERE cas.Casualty_Severity IN (1, 2)) / count(*)::DOUBLE AS rate
FROM casualties cas JOIN dated ON cas.Accident_Index = dated.Accident_Index
WHERE cas.Casualty_Severity IS NOT NULL AND dated.month IS NOT NULL
GROUP BY dated.Police_Force, dated.month
