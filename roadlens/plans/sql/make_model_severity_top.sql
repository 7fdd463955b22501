WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents),
named AS (SELECT Accident_Index, upper(regexp_replace(regexp_replace(Vehicle_Make_Model, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS name FROM vehicles),
per_name AS (
  SELECT named.name, CAST(count(*) AS BIGINT) AS vehicles,
         CAST(count(*) FILTER (WHERE acc.Accident_Severity IN (1, 2)) AS BIGINT) AS in_fatal_or_serious
  FROM named LEFT JOIN acc ON named.Accident_Index = acc.Accident_Index
  WHERE named.name IS NOT NULL AND named.name <> ''
  GROUP BY named.name
)
SELECT CAST(row_number() OVER (ORDER BY vehicles DESC, name) AS INTEGER) AS rank, name, vehicles, in_fatal_or_serious
FROM per_name
ORDER BY vehicles DESC, name
LIMIT 25
