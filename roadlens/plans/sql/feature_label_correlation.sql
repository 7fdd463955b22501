WITH a AS (SELECT * FROM accidents WHERE "Accident_Index" IS NOT NULL AND "Location_Easting_OSGR" IS NOT NULL AND "Location_Northing_OSGR" IS NOT NULL AND "Longitude" IS NOT NULL AND NOT isnan("Longitude") AND "Latitude" IS NOT NULL AND NOT isnan("Latitude") AND "Police_Force" IS NOT NULL AND "Accident_Severity" IS NOT NULL AND "Number_of_Vehicles" IS NOT NULL AND "Number_of_Casualties" IS NOT NULL AND "Date" IS NOT NULL AND "Day_of_Week" IS NOT NULL AND "Time" IS NOT NULL AND "Local_Authority_District" IS NOT NULL AND "Local_Authority_Highway" IS NOT NULL AND "First_Road_Class" IS NOT NULL AND "First_Road_Number" IS NOT NULL AND "Road_Type" IS NOT NULL AND "Speed_limit" IS NOT NULL AND "Junction_Detail" IS NOT NULL AND "Junction_Control" IS NOT NULL AND "Second_Road_Class" IS NOT NULL AND "Second_Road_Number" IS NOT NULL AND "Pedestrian_Crossing_Human_Control" IS NOT NULL AND "Pedestrian_Crossing_Physical_Facilities" IS NOT NULL AND "Light_Conditions" IS NOT NULL AND "Weather_Conditions" IS NOT NULL AND "Road_Surface_Conditions" IS NOT NULL AND "Special_Conditions_at_Site" IS NOT NULL AND "Carriageway_Hazards" IS NOT NULL AND "Urban_or_Rural_Area" IS NOT NULL AND "Did_Police_Officer_Attend_Scene_of_Accident" IS NOT NULL AND "LSOA_of_Accident_Location" IS NOT NULL),
c AS (SELECT * FROM casualties WHERE "Accident_Index" IS NOT NULL AND "Vehicle_Reference" IS NOT NULL AND "Casualty_Reference" IS NOT NULL AND "Casualty_Class" IS NOT NULL AND "Sex_of_Casualty" IS NOT NULL AND "Age_of_Casualty" IS NOT NULL AND "Age_Band_of_Casualty" IS NOT NULL AND "Casualty_Severity" IS NOT NULL AND "Pedestrian_Location" IS NOT NULL AND "Pedestrian_Movement" IS NOT NULL AND "Car_Passenger" IS NOT NULL AND "Bus_or_Coach_Passenger" IS NOT NULL AND "Pedestrian_Road_Maintenance_Worker" IS NOT NULL AND "Casualty_Type" IS NOT NULL AND "Casualty_Home_Area_Type" IS NOT NULL),
v AS (SELECT * FROM vehicles WHERE "Accident_Index" IS NOT NULL AND "Vehicle_Reference" IS NOT NULL AND "Vehicle_Type" IS NOT NULL AND "Towing_and_Articulation" IS NOT NULL AND "Vehicle_Manoeuvre" IS NOT NULL AND "Vehicle_Location_Restricted_Lane" IS NOT NULL AND "Junction_Location" IS NOT NULL AND "Skidding_and_Overturning" IS NOT NULL AND "Hit_Object_in_Carriageway" IS NOT NULL AND "Vehicle_Leaving_Carriageway" IS NOT NULL AND "Hit_Object_off_Carriageway" IS NOT NULL AND "First_Point_of_Impact" IS NOT NULL AND "Was_Vehicle_Left_Hand_Drive" IS NOT NULL AND "Journey_Purpose_of_Driver" IS NOT NULL AND "Sex_of_Driver" IS NOT NULL AND "Age_of_Driver" IS NOT NULL AND "Age_Band_of_Driver" IS NOT NULL AND "Engine_Capacity_CC" IS NOT NULL AND "Propulsion_Code" IS NOT NULL AND "Age_of_Vehicle" IS NOT NULL AND "Driver_IMD_Decile" IS NOT NULL AND "Driver_Home_Area_Type" IS NOT NULL AND "Vehicle_Make_Model" IS NOT NULL),
m AS (
  SELECT a.*,
         c.* EXCLUDE (Accident_Index, Vehicle_Reference), c.Vehicle_Reference AS Vehicle_Reference_casualties,
         v.* EXCLUDE (Accident_Index, Vehicle_Reference), v.Vehicle_Reference AS Vehicle_Reference_vehicles,
         CAST(CASE WHEN c.Casualty_Severity = 3 THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM a JOIN c ON a.Accident_Index = c.Accident_Index JOIN v ON a.Accident_Index = v.Accident_Index
)
SELECT 'Location_Easting_OSGR' AS feature, 0 AS position, CASE WHEN var_pop(CAST("Location_Easting_OSGR" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Location_Easting_OSGR" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Location_Northing_OSGR' AS feature, 1 AS position, CASE WHEN var_pop(CAST("Location_Northing_OSGR" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Location_Northing_OSGR" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Longitude' AS feature, 2 AS position, CASE WHEN var_pop(CAST("Longitude" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Longitude" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Latitude' AS feature, 3 AS position, CASE WHEN var_pop(CAST("Latitude" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Latitude" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Police_Force' AS feature, 4 AS position, CASE WHEN var_pop(CAST("Police_Force" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Police_Force" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Number_of_Vehicles' AS feature, 5 AS position, CASE WHEN var_pop(CAST("Number_of_Vehicles" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Number_of_Vehicles" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Number_of_Casualties' AS feature, 6 AS position, CASE WHEN var_pop(CAST("Number_of_Casualties" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Number_of_Casualties" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Day_of_Week' AS feature, 7 AS position, CASE WHEN var_pop(CAST("Day_of_Week" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Day_of_Week" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Local_Authority_District' AS feature, 8 AS position, CASE WHEN var_pop(CAST("Local_Authority_District" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Local_Authority_District" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'First_Road_Class' AS feature, 9 AS position, CASE WHEN var_pop(CAST("First_Road_Class" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("First_Road_Class" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'First_Road_Number' AS feature, 10 AS position, CASE WHEN var_pop(CAST("First_Road_Number" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("First_Road_Number" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Road_Type' AS feature, 11 AS position, CASE WHEN var_pop(CAST("Road_Type" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Road_Type" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Speed_limit' AS feature, 12 AS position, CASE WHEN var_pop(CAST("Speed_limit" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Speed_limit" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Junction_Detail' AS feature, 13 AS position, CASE WHEN var_pop(CAST("Junction_Detail" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Junction_Detail" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Junction_Control' AS feature, 14 AS position, CASE WHEN var_pop(CAST("Junction_Control" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Junction_Control" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Second_Road_Class' AS feature, 15 AS position, CASE WHEN var_pop(CAST("Second_Road_Class" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Second_Road_Class" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Second_Road_Number' AS feature, 16 AS position, CASE WHEN var_pop(CAST("Second_Road_Number" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Second_Road_Number" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Pedestrian_Crossing_Human_Control' AS feature, 17 AS position, CASE WHEN var_pop(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Pedestrian_Crossing_Physical_Facilities' AS feature, 18 AS position, CASE WHEN var_pop(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Light_Conditions' AS feature, 19 AS position, CASE WHEN var_pop(CAST("Light_Conditions" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Light_Conditions" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Weather_Conditions' AS feature, 20 AS position, CASE WHEN var_pop(CAST("Weather_Conditions" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Weather_Conditions" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Road_Surface_Conditions' AS feature, 21 AS position, CASE WHEN var_pop(CAST("Road_Surface_Conditions" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Road_Surface_Conditions" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Special_Conditions_at_Site' AS feature, 22 AS position, CASE WHEN var_pop(CAST("Special_Conditions_at_Site" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Special_Conditions_at_Site" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Carriageway_Hazards' AS feature, 23 AS position, CASE WHEN var_pop(CAST("Carriageway_Hazards" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Carriageway_Hazards" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Urban_or_Rural_Area' AS feature, 24 AS position, CASE WHEN var_pop(CAST("Urban_or_Rural_Area" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Urban_or_Rural_Area" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Did_Police_Officer_Attend_Scene_of_Accident' AS feature, 25 AS position, CASE WHEN var_pop(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Casualty_Reference' AS feature, 26 AS position, CASE WHEN var_pop(CAST("Casualty_Reference" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Casualty_Reference" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Casualty_Class' AS feature, 27 AS position, CASE WHEN var_pop(CAST("Casualty_Class" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Casualty_Class" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Sex_of_Casualty' AS feature, 28 AS position, CASE WHEN var_pop(CAST("Sex_of_Casualty" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Sex_of_Casualty" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Age_of_Casualty' AS feature, 29 AS position, CASE WHEN var_pop(CAST("Age_of_Casualty" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Age_of_Casualty" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Age_Band_of_Casualty' AS feature, 30 AS position, CASE WHEN var_pop(CAST("Age_Band_of_Casualty" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Age_Band_of_Casualty" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Accident_Severity' AS feature, 31 AS position, CASE WHEN var_pop(CAST("Accident_Severity" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Accident_Severity" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Pedestrian_Location' AS feature, 32 AS position, CASE WHEN var_pop(CAST("Pedestrian_Location" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Pedestrian_Location" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Pedestrian_Movement' AS feature, 33 AS position, CASE WHEN var_pop(CAST("Pedestrian_Movement" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Pedestrian_Movement" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Car_Passenger' AS feature, 34 AS position, CASE WHEN var_pop(CAST("Car_Passenger" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Car_Passenger" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Bus_or_Coach_Passenger' AS feature, 35 AS position, CASE WHEN var_pop(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Bus_or_Coach_Passenger" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Pedestrian_Road_Maintenance_Worker' AS feature, 36 AS position, CASE WHEN var_pop(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Casualty_Type' AS feature, 37 AS position, CASE WHEN var_pop(CAST("Casualty_Type" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Casualty_Type" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Casualty_Home_Area_Type' AS feature, 38 AS position, CASE WHEN var_pop(CAST("Casualty_Home_Area_Type" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Casualty_Home_Area_Type" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Vehicle_Type' AS feature, 39 AS position, CASE WHEN var_pop(CAST("Vehicle_Type" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Vehicle_Type" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Towing_and_Articulation' AS feature, 40 AS position, CASE WHEN var_pop(CAST("Towing_and_Articulation" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Towing_and_Articulation" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Vehicle_Manoeuvre' AS feature, 41 AS position, CASE WHEN var_pop(CAST("Vehicle_Manoeuvre" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Vehicle_Manoeuvre" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Vehicle_Location_Restricted_Lane' AS feature, 42 AS position, CASE WHEN var_pop(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Junction_Location' AS feature, 43 AS position, CASE WHEN var_pop(CAST("Junction_Location" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Junction_Location" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Skidding_and_Overturning' AS feature, 44 AS position, CASE WHEN var_pop(CAST("Skidding_and_Overturning" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Skidding_and_Overturning" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Hit_Object_in_Carriageway' AS feature, 45 AS position, CASE WHEN var_pop(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Hit_Object_in_Carriageway" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Vehicle_Leaving_Carriageway' AS feature, 46 AS position, CASE WHEN var_pop(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Hit_Object_off_Carriageway' AS feature, 47 AS position, CASE WHEN var_pop(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Hit_Object_off_Carriageway" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'First_Point_of_Impact' AS feature, 48 AS position, CASE WHEN var_pop(CAST("First_Point_of_Impact" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("First_Point_of_Impact" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Was_Vehicle_Left_Hand_Drive' AS feature, 49 AS position, CASE WHEN var_pop(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Journey_Purpose_of_Driver' AS feature, 50 AS position, CASE WHEN var_pop(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Journey_Purpose_of_Driver" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Sex_of_Driver' AS feature, 51 AS position, CASE WHEN var_pop(CAST("Sex_of_Driver" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Sex_of_Driver" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Age_of_Driver' AS feature, 52 AS position, CASE WHEN var_pop(CAST("Age_of_Driver" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Age_of_Driver" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Age_Band_of_Driver' AS feature, 53 AS position, CASE WHEN var_pop(CAST("Age_Band_of_Driver" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Age_Band_of_Driver" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Engine_Capacity_CC' AS feature, 54 AS position, CASE WHEN var_pop(CAST("Engine_Capacity_CC" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Engine_Capacity_CC" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Propulsion_Code' AS feature, 55 AS position, CASE WHEN var_pop(CAST("Propulsion_Code" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Propulsion_Code" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Age_of_Vehicle' AS feature, 56 AS position, CASE WHEN var_pop(CAST("Age_of_Vehicle" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Age_of_Vehicle" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Driver_IMD_Decile' AS feature, 57 AS position, CASE WHEN var_pop(CAST("Driver_IMD_Decile" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Driver_IMD_Decile" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
UNION ALL
SELECT 'Driver_Home_Area_Type' AS feature, 58 AS position, CASE WHEN var_pop(CAST("Driver_Home_Area_Type" AS DOUBLE)) > 0 AND var_pop(CAST(label AS DOUBLE)) > 0 THEN greatest(least(corr(CAST("Driver_Home_Area_Type" AS DOUBLE), CAST(label AS DOUBLE)), 1.0), -1.0) END AS correlation FROM m
