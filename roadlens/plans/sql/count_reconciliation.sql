WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents),
av AS (SELECT Accident_Index, count(DISTINCT Vehicle_Reference) AS n FROM vehicles GROUP BY Accident_Index),
ac AS (SELECT Accident_Index, count(DISTINCT Casualty_Reference) AS n FROM casualties GROUP BY Accident_Index),
r AS (
  SELECT acc.Accident_Index,
         acc.Number_of_Vehicles AS declared_vehicles, CAST(coalesce(av.n, 0) AS BIGINT) AS actual_vehicles,
         acc.Number_of_Casualties AS declared_casualties, CAST(coalesce(ac.n, 0) AS BIGINT) AS actual_casualties
  FROM acc LEFT JOIN av ON acc.Accident_Index = av.Accident_Index LEFT JOIN ac ON acc.Accident_Index = ac.Accident_Index
)
SELECT * FROM r
WHERE declared_vehicles IS NULL OR declared_casualties IS NULL
   OR declared_vehicles <> actual_vehicles OR declared_casualties <> actual_casualties
