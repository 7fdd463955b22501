SELECT 'casualties' AS table_name, ch.Accident_Index, min(k.Accident_Index) AS matched_key, CAST(ch.n AS BIGINT) AS row_count
FROM (SELECT Accident_Index, count(*) AS n FROM casualties
      WHERE Accident_Index NOT IN (SELECT Accident_Index FROM accidents WHERE Accident_Index IS NOT NULL)
      GROUP BY Accident_Index) ch
JOIN (SELECT DISTINCT Accident_Index FROM accidents) k ON upper(regexp_replace(ch.Accident_Index, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(k.Accident_Index, '^\s+|\s+$', '', 'g'))
GROUP BY ch.Accident_Index, ch.n
UNION ALL
SELECT 'vehicles' AS table_name, ch.Accident_Index, min(k.Accident_Index) AS matched_key, CAST(ch.n AS BIGINT) AS row_count
FROM (SELECT Accident_Index, count(*) AS n FROM vehicles
      WHERE Accident_Index NOT IN (SELECT Accident_Index FROM accidents WHERE Accident_Index IS NOT NULL)
      GROUP BY Accident_Index) ch
JOIN (SELECT DISTINCT Accident_Index FROM accidents) k ON upper(regexp_replace(ch.Accident_Index, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(k.Accident_Index, '^\s+|\s+$', '', 'g'))
GROUP BY ch.Accident_Index, ch.n
