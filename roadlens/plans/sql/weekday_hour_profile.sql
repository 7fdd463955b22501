WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents)
SELECT Day_of_Week, CASE WHEN regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(Time, 1, 2) AS INTEGER) END AS hour,
       CAST(count(*) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE Accident_Severity IN (1, 2)) AS BIGINT) AS fatal_or_serious
FROM acc
GROUP BY ALL
