WITH a AS (
  SELECT DISTINCT Accident_Index, Location_Easting_OSGR::BIGINT AS x, Location_Northing_OSGR::BIGINT AS y,
         coalesce(Accident_Severity IN (1, 2), false) AS severe,
         CASE WHEN regexp_full_match("Date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime("Date", '%d/%m/%Y') AS DATE) END AS day
  FROM accidents
), placed AS (SELECT * FROM a WHERE x IS NOT NULL AND y IS NOT NULL AND day IS NOT NULL)
SELECT p.Accident_Index, count(q.day) AS earlier_accidents, count(*) FILTER (WHERE q.severe) AS earlier_fatal_or_serious,
       CAST(min(p.day - q.day) AS INTEGER) AS days_since_last
FROM placed p LEFT JOIN placed q
  ON q.day BETWEEN p.day - 365 AND p.day - 1 AND (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= 250000
GROUP BY p.Accident_Index, p.x, p.y, p.day, p.severe
