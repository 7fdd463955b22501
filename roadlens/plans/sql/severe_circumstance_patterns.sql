WITH a AS (
  SELECT DISTINCT Accident_Index, Accident_Severity,
         nullif(First_Road_Class, -1) AS First_Road_Class,
         nullif(Road_Type, -1) AS Road_Type,
         nullif(Speed_limit, -1) AS Speed_limit,
         nullif(Junction_Detail, -1) AS Junction_Detail,
         nullif(Light_Conditions, -1) AS Light_Conditions,
         nullif(Weather_Conditions, -1) AS Weather_Conditions,
         nullif(Road_Surface_Conditions, -1) AS Road_Surface_Conditions,
         nullif(Urban_or_Rural_Area, -1) AS Urban_or_Rural_Area
  FROM accidents
), f AS (
  SELECT First_Road_Class, Road_Type, Speed_limit, Junction_Detail, Light_Conditions, Weather_Conditions, Road_Surface_Conditions, Urban_or_Rural_Area,
         count(*) AS n, count(*) FILTER (WHERE Accident_Severity IN (1, 2)) AS h
  FROM a GROUP BY CUBE (First_Road_Class, Road_Type, Speed_limit, Junction_Detail, Light_Conditions, Weather_Conditions, Road_Surface_Conditions, Urban_or_Rural_Area)
  HAVING count(*) * 100 >= (SELECT count(*) FROM a)
    AND (grouping(First_Road_Class) = 1 OR First_Road_Class IS NOT NULL)
    AND (grouping(Road_Type) = 1 OR Road_Type IS NOT NULL)
    AND (grouping(Speed_limit) = 1 OR Speed_limit IS NOT NULL)
    AND (grouping(Junction_Detail) = 1 OR Junction_Detail IS NOT NULL)
    AND (grouping(Light_Conditions) = 1 OR Light_Conditions IS NOT NULL)
    AND (grouping(Weather_Conditions) = 1 OR Weather_Conditions IS NOT NULL)
    AND (grouping(Road_Surface_Conditions) = 1 OR Road_Surface_Conditions IS NOT NULL)
    AND (grouping(Urban_or_Rural_Area) = 1 OR Urban_or_Rural_Area IS NOT NULL)
), g AS (
  SELECT *, (First_Road_Class IS NOT NULL)::INT + (Road_Type IS NOT NULL)::INT + (Speed_limit IS NOT NULL)::INT + (Junction_Detail IS NOT NULL)::INT + (Light_Conditions IS NOT NULL)::INT + (Weather_Conditions IS NOT NULL)::INT + (Road_Surface_Conditions IS NOT NULL)::INT + (Urban_or_Rural_Area IS NOT NULL)::INT AS size,
         concat_ws(',', 'First_Road_Class=' || First_Road_Class,
         'Road_Type=' || Road_Type,
         'Speed_limit=' || Speed_limit,
         'Junction_Detail=' || Junction_Detail,
         'Light_Conditions=' || Light_Conditions,
         'Weather_Conditions=' || Weather_Conditions,
         'Road_Surface_Conditions=' || Road_Surface_Conditions,
         'Urban_or_Rural_Area=' || Urban_or_Rural_Area) AS pattern
  FROM f
)
SELECT pattern, size, n AS accidents, h AS fatal_or_serious, h / n AS rate,
       (h / n) / (SELECT h / n FROM g WHERE size = 0) AS lift
FROM g p
WHERE size > 0 AND NOT EXISTS (
  SELECT 1 FROM g q
  WHERE q.size < p.size AND q.h * p.n >= p.h * q.n
      AND (q.First_Road_Class IS NULL OR q.First_Road_Class = p.First_Road_Class)
      AND (q.Road_Type IS NULL OR q.Road_Type = p.Road_Type)
      AND (q.Speed_limit IS NULL OR q.Speed_limit = p.Speed_limit)
      AND (q.Junction_Detail IS NULL OR q.Junction_Detail = p.Junction_Detail)
      AND (q.Light_Conditions IS NULL OR q.Light_Conditions = p.Light_Conditions)
      AND (q.Weather_Conditions IS NULL OR q.Weather_Conditions = p.Weather_Conditions)
      AND (q.Road_Surface_Conditions IS NULL OR q.Road_Surface_Conditions = p.Road_Surface_Conditions)
      AND (q.Urban_or_Rural_Area IS NULL OR q.Urban_or_Rural_Area = p.Urban_or_Rural_Area)
)
