WITH k AS (SELECT DISTINCT Accident_Index FROM accidents),
f AS (
  SELECT k.Accident_Index,
         EXISTS (SELECT 1 FROM casualties c WHERE c.Accident_Index = k.Accident_Index) AS has_casualties,
         EXISTS (SELECT 1 FROM vehicles v WHERE v.Accident_Index = k.Accident_Index) AS has_vehicles
  FROM k
)
SELECT * FROM f WHERE NOT has_casualties OR NOT has_vehicles
