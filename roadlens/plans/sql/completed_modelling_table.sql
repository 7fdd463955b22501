WITH a AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents),
force_medians AS (SELECT Police_Force, quantile_disc(Location_Easting_OSGR, 0.5) FILTER (WHERE Location_Easting_OSGR IS NOT NULL) AS Location_Easting_OSGR, quantile_disc(Longitude, 0.5) FILTER (WHERE Longitude IS NOT NULL AND NOT isnan(Longitude)) AS Longitude FROM a WHERE Police_Force IS NOT NULL GROUP BY Police_Force),
medians AS (SELECT quantile_disc(Location_Easting_OSGR, 0.5) FILTER (WHERE Location_Easting_OSGR IS NOT NULL) AS Location_Easting_OSGR, quantile_disc(Longitude, 0.5) FILTER (WHERE Longitude IS NOT NULL AND NOT isnan(Longitude)) AS Longitude FROM a),
accident AS (
  SELECT Accident_Index, coalesce(a.Location_Easting_OSGR, f.Location_Easting_OSGR, m.Location_Easting_OSGR) AS Location_Easting_OSGR,
         coalesce(CASE WHEN NOT isnan(a.Longitude) THEN a.Longitude END, f.Longitude, m.Longitude) AS Longitude,
         coalesce(Speed_limit, -1) AS Speed_limit,
         (a.Location_Easting_OSGR IS NULL)::INT + (a.Location_Northing_OSGR IS NULL)::INT + (a.Longitude IS NULL OR isnan(a.Longitude))::INT + (a.Latitude IS NULL OR isnan(a.Latitude))::INT
         + (a.Police_Force IS NULL)::INT + (a.Accident_Severity IS NULL)::INT + (a.Number_of_Vehicles IS NULL)::INT + (a.Number_of_Casualties IS NULL)::INT
         + (a.Day_of_Week IS NULL)::INT + (a.Local_Authority_District IS NULL)::INT + (a.First_Road_Class IS NULL)::INT + (a.First_Road_Number IS NULL)::INT
         + (a.Road_Type IS NULL)::INT + (a.Speed_limit IS NULL)::INT + (a.Junction_Detail IS NULL)::INT + (a.Junction_Control IS NULL)::INT
         + (a.Second_Road_Class IS NULL)::INT + (a.Second_Road_Number IS NULL)::INT + (a.Pedestrian_Crossing_Human_Control IS NULL)::INT + (a.Pedestrian_Crossing_Physical_Facilities IS NULL)::INT
         + (a.Light_Conditions IS NULL)::INT + (a.Weather_Conditions IS NULL)::INT + (a.Road_Surface_Conditions IS NULL)::INT + (a.Special_Conditions_at_Site IS NULL)::INT
         + (a.Carriageway_Hazards IS NULL)::INT + (a.Urban_or_Rural_Area IS NULL)::INT + (a.Did_Police_Officer_Attend_Scene_of_Accident IS NULL)::INT AS filled
  FROM a LEFT JOIN force_medians f ON a.Police_Force = f.Police_Force CROSS JOIN medians m
), casualty AS (
  SELECT Accident_Index, coalesce(Casualty_Reference, -1) AS Casualty_Reference,
         CASE WHEN Casualty_Severity = 3 THEN 0 ELSE 1 END AS label,
         (Casualty_Reference IS NULL)::INT + (Casualty_Class IS NULL)::INT + (Sex_of_Casualty IS NULL)::INT + (Age_of_Casualty IS NULL)::INT
         + (Age_Band_of_Casualty IS NULL)::INT + (Pedestrian_Location IS NULL)::INT + (Pedestrian_Movement IS NULL)::INT + (Car_Passenger IS NULL)::INT
         + (Bus_or_Coach_Passenger IS NULL)::INT + (Pedestrian_Road_Maintenance_Worker IS NULL)::INT + (Casualty_Type IS NULL)::INT + (Casualty_Home_Area_Type IS NULL)::INT AS filled
  FROM (SELECT DISTINCT ON (Accident_Index, Casualty_Reference) * FROM casualties) WHERE Casualty_Severity IS NOT NULL
), vehicle AS (
  SELECT Accident_Index, Vehicle_Reference, coalesce(Age_of_Driver, -1) AS Age_of_Driver,
         (Vehicle_Type IS NULL)::INT + (Towing_and_Articulation IS NULL)::INT + (Vehicle_Manoeuvre IS NULL)::INT + (Vehicle_Location_Restricted_Lane IS NULL)::INT
         + (Junction_Location IS NULL)::INT + (Skidding_and_Overturning IS NULL)::INT + (Hit_Object_in_Carriageway IS NULL)::INT + (Vehicle_Leaving_Carriageway IS NULL)::INT
         + (Hit_Object_off_Carriageway IS NULL)::INT + (First_Point_of_Impact IS NULL)::INT + (Was_Vehicle_Left_Hand_Drive IS NULL)::INT + (Journey_Purpose_of_Driver IS NULL)::INT
         + (Sex_of_Driver IS NULL)::INT + (Age_of_Driver IS NULL)::INT + (Age_Band_of_Driver IS NULL)::INT + (Engine_Capacity_CC IS NULL)::INT
         + (Propulsion_Code IS NULL)::INT + (Age_of_Vehicle IS NULL)::INT + (Driver_IMD_Decile IS NULL)::INT + (Driver_Home_Area_Type IS NULL)::INT AS filled
  FROM (SELECT DISTINCT ON (Accident_Index, Vehicle_Reference) * FROM vehicles)
)
SELECT a.Accident_Index, c.Casualty_Reference, v.Vehicle_Reference AS Vehicle_Reference_vehicles, c.label,
       a.filled + c.filled + v.filled AS filled, a.Location_Easting_OSGR, a.Longitude, a.Speed_limit, v.Age_of_Driver
FROM accident a JOIN casualty c ON a.Accident_Index = c.Accident_Index JOIN vehicle v ON a.Accident_Index = v.Accident_Index
