WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents),
dated AS (SELECT Accident_Index, strftime(CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END, '%Y-%m') AS month FROM acc)
SELECT dated.month, cas.Casualty_Severity, CAST(count(*) AS BIGINT) AS casualties
FROM casualties cas JOIN dated ON cas.Accident_Index = dated.Accident_Index
WHERE dated.month IS NOT NULL
GROUP BY dated.month, cas.Casualty_Severity
