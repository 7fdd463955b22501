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
SELECT 'Location_Easting_OSGR' AS feature, 0 AS position, CAST(count(CAST("Location_Easting_OSGR" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Location_Easting_OSGR" AS DOUBLE)) AS mean, stddev_samp(CAST("Location_Easting_OSGR" AS DOUBLE)) AS stddev, min(CAST("Location_Easting_OSGR" AS DOUBLE)) AS min, max(CAST("Location_Easting_OSGR" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Location_Easting_OSGR" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Location_Northing_OSGR' AS feature, 1 AS position, CAST(count(CAST("Location_Northing_OSGR" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Location_Northing_OSGR" AS DOUBLE)) AS mean, stddev_samp(CAST("Location_Northing_OSGR" AS DOUBLE)) AS stddev, min(CAST("Location_Northing_OSGR" AS DOUBLE)) AS min, max(CAST("Location_Northing_OSGR" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Location_Northing_OSGR" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Longitude' AS feature, 2 AS position, CAST(count(CAST("Longitude" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Longitude" AS DOUBLE)) AS mean, stddev_samp(CAST("Longitude" AS DOUBLE)) AS stddev, min(CAST("Longitude" AS DOUBLE)) AS min, max(CAST("Longitude" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Longitude" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Latitude' AS feature, 3 AS position, CAST(count(CAST("Latitude" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Latitude" AS DOUBLE)) AS mean, stddev_samp(CAST("Latitude" AS DOUBLE)) AS stddev, min(CAST("Latitude" AS DOUBLE)) AS min, max(CAST("Latitude" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Latitude" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Police_Force' AS feature, 4 AS position, CAST(count(CAST("Police_Force" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Police_Force" AS DOUBLE)) AS mean, stddev_samp(CAST("Police_Force" AS DOUBLE)) AS stddev, min(CAST("Police_Force" AS DOUBLE)) AS min, max(CAST("Police_Force" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Police_Force" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Number_of_Vehicles' AS feature, 5 AS position, CAST(count(CAST("Number_of_Vehicles" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Number_of_Vehicles" AS DOUBLE)) AS mean, stddev_samp(CAST("Number_of_Vehicles" AS DOUBLE)) AS stddev, min(CAST("Number_of_Vehicles" AS DOUBLE)) AS min, max(CAST("Number_of_Vehicles" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Number_of_Vehicles" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Number_of_Casualties' AS feature, 6 AS position, CAST(count(CAST("Number_of_Casualties" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Number_of_Casualties" AS DOUBLE)) AS mean, stddev_samp(CAST("Number_of_Casualties" AS DOUBLE)) AS stddev, min(CAST("Number_of_Casualties" AS DOUBLE)) AS min, max(CAST("Number_of_Casualties" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Number_of_Casualties" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Day_of_Week' AS feature, 7 AS position, CAST(count(CAST("Day_of_Week" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Day_of_Week" AS DOUBLE)) AS mean, stddev_samp(CAST("Day_of_Week" AS DOUBLE)) AS stddev, min(CAST("Day_of_Week" AS DOUBLE)) AS min, max(CAST("Day_of_Week" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Day_of_Week" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Local_Authority_District' AS feature, 8 AS position, CAST(count(CAST("Local_Authority_District" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Local_Authority_District" AS DOUBLE)) AS mean, stddev_samp(CAST("Local_Authority_District" AS DOUBLE)) AS stddev, min(CAST("Local_Authority_District" AS DOUBLE)) AS min, max(CAST("Local_Authority_District" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Local_Authority_District" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'First_Road_Class' AS feature, 9 AS position, CAST(count(CAST("First_Road_Class" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("First_Road_Class" AS DOUBLE)) AS mean, stddev_samp(CAST("First_Road_Class" AS DOUBLE)) AS stddev, min(CAST("First_Road_Class" AS DOUBLE)) AS min, max(CAST("First_Road_Class" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("First_Road_Class" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'First_Road_Number' AS feature, 10 AS position, CAST(count(CAST("First_Road_Number" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("First_Road_Number" AS DOUBLE)) AS mean, stddev_samp(CAST("First_Road_Number" AS DOUBLE)) AS stddev, min(CAST("First_Road_Number" AS DOUBLE)) AS min, max(CAST("First_Road_Number" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("First_Road_Number" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Road_Type' AS feature, 11 AS position, CAST(count(CAST("Road_Type" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Road_Type" AS DOUBLE)) AS mean, stddev_samp(CAST("Road_Type" AS DOUBLE)) AS stddev, min(CAST("Road_Type" AS DOUBLE)) AS min, max(CAST("Road_Type" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Road_Type" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Speed_limit' AS feature, 12 AS position, CAST(count(CAST("Speed_limit" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Speed_limit" AS DOUBLE)) AS mean, stddev_samp(CAST("Speed_limit" AS DOUBLE)) AS stddev, min(CAST("Speed_limit" AS DOUBLE)) AS min, max(CAST("Speed_limit" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Speed_limit" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Junction_Detail' AS feature, 13 AS position, CAST(count(CAST("Junction_Detail" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Junction_Detail" AS DOUBLE)) AS mean, stddev_samp(CAST("Junction_Detail" AS DOUBLE)) AS stddev, min(CAST("Junction_Detail" AS DOUBLE)) AS min, max(CAST("Junction_Detail" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Junction_Detail" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Junction_Control' AS feature, 14 AS position, CAST(count(CAST("Junction_Control" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Junction_Control" AS DOUBLE)) AS mean, stddev_samp(CAST("Junction_Control" AS DOUBLE)) AS stddev, min(CAST("Junction_Control" AS DOUBLE)) AS min, max(CAST("Junction_Control" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Junction_Control" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Second_Road_Class' AS feature, 15 AS position, CAST(count(CAST("Second_Road_Class" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Second_Road_Class" AS DOUBLE)) AS mean, stddev_samp(CAST("Second_Road_Class" AS DOUBLE)) AS stddev, min(CAST("Second_Road_Class" AS DOUBLE)) AS min, max(CAST("Second_Road_Class" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Second_Road_Class" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Second_Road_Number' AS feature, 16 AS position, CAST(count(CAST("Second_Road_Number" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Second_Road_Number" AS DOUBLE)) AS mean, stddev_samp(CAST("Second_Road_Number" AS DOUBLE)) AS stddev, min(CAST("Second_Road_Number" AS DOUBLE)) AS min, max(CAST("Second_Road_Number" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Second_Road_Number" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Pedestrian_Crossing_Human_Control' AS feature, 17 AS position, CAST(count(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS mean, stddev_samp(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS stddev, min(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS min, max(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Pedestrian_Crossing_Physical_Facilities' AS feature, 18 AS position, CAST(count(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS mean, stddev_samp(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS stddev, min(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS min, max(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Light_Conditions' AS feature, 19 AS position, CAST(count(CAST("Light_Conditions" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Light_Conditions" AS DOUBLE)) AS mean, stddev_samp(CAST("Light_Conditions" AS DOUBLE)) AS stddev, min(CAST("Light_Conditions" AS DOUBLE)) AS min, max(CAST("Light_Conditions" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Light_Conditions" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Weather_Conditions' AS feature, 20 AS position, CAST(count(CAST("Weather_Conditions" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Weather_Conditions" AS DOUBLE)) AS mean, stddev_samp(CAST("Weather_Conditions" AS DOUBLE)) AS stddev, min(CAST("Weather_Conditions" AS DOUBLE)) AS min, max(CAST("Weather_Conditions" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Weather_Conditions" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Road_Surface_Conditions' AS feature, 21 AS position, CAST(count(CAST("Road_Surface_Conditions" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Road_Surface_Conditions" AS DOUBLE)) AS mean, stddev_samp(CAST("Road_Surface_Conditions" AS DOUBLE)) AS stddev, min(CAST("Road_Surface_Conditions" AS DOUBLE)) AS min, max(CAST("Road_Surface_Conditions" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Road_Surface_Conditions" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Special_Conditions_at_Site' AS feature, 22 AS position, CAST(count(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS mean, stddev_samp(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS stddev, min(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS min, max(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Special_Conditions_at_Site" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Carriageway_Hazards' AS feature, 23 AS position, CAST(count(CAST("Carriageway_Hazards" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Carriageway_Hazards" AS DOUBLE)) AS mean, stddev_samp(CAST("Carriageway_Hazards" AS DOUBLE)) AS stddev, min(CAST("Carriageway_Hazards" AS DOUBLE)) AS min, max(CAST("Carriageway_Hazards" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Carriageway_Hazards" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Urban_or_Rural_Area' AS feature, 24 AS position, CAST(count(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS mean, stddev_samp(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS stddev, min(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS min, max(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Urban_or_Rural_Area" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Did_Police_Officer_Attend_Scene_of_Accident' AS feature, 25 AS position, CAST(count(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS mean, stddev_samp(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS stddev, min(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS min, max(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Casualty_Reference' AS feature, 26 AS position, CAST(count(CAST("Casualty_Reference" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Casualty_Reference" AS DOUBLE)) AS mean, stddev_samp(CAST("Casualty_Reference" AS DOUBLE)) AS stddev, min(CAST("Casualty_Reference" AS DOUBLE)) AS min, max(CAST("Casualty_Reference" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Casualty_Reference" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Casualty_Class' AS feature, 27 AS position, CAST(count(CAST("Casualty_Class" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Casualty_Class" AS DOUBLE)) AS mean, stddev_samp(CAST("Casualty_Class" AS DOUBLE)) AS stddev, min(CAST("Casualty_Class" AS DOUBLE)) AS min, max(CAST("Casualty_Class" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Casualty_Class" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Sex_of_Casualty' AS feature, 28 AS position, CAST(count(CAST("Sex_of_Casualty" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Sex_of_Casualty" AS DOUBLE)) AS mean, stddev_samp(CAST("Sex_of_Casualty" AS DOUBLE)) AS stddev, min(CAST("Sex_of_Casualty" AS DOUBLE)) AS min, max(CAST("Sex_of_Casualty" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Sex_of_Casualty" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Age_of_Casualty' AS feature, 29 AS position, CAST(count(CAST("Age_of_Casualty" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Age_of_Casualty" AS DOUBLE)) AS mean, stddev_samp(CAST("Age_of_Casualty" AS DOUBLE)) AS stddev, min(CAST("Age_of_Casualty" AS DOUBLE)) AS min, max(CAST("Age_of_Casualty" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Age_of_Casualty" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Age_Band_of_Casualty' AS feature, 30 AS position, CAST(count(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS mean, stddev_samp(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS stddev, min(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS min, max(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Age_Band_of_Casualty" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Accident_Severity' AS feature, 31 AS position, CAST(count(CAST("Accident_Severity" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Accident_Severity" AS DOUBLE)) AS mean, stddev_samp(CAST("Accident_Severity" AS DOUBLE)) AS stddev, min(CAST("Accident_Severity" AS DOUBLE)) AS min, max(CAST("Accident_Severity" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Accident_Severity" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Pedestrian_Location' AS feature, 32 AS position, CAST(count(CAST("Pedestrian_Location" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Pedestrian_Location" AS DOUBLE)) AS mean, stddev_samp(CAST("Pedestrian_Location" AS DOUBLE)) AS stddev, min(CAST("Pedestrian_Location" AS DOUBLE)) AS min, max(CAST("Pedestrian_Location" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Pedestrian_Location" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Pedestrian_Movement' AS feature, 33 AS position, CAST(count(CAST("Pedestrian_Movement" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Pedestrian_Movement" AS DOUBLE)) AS mean, stddev_samp(CAST("Pedestrian_Movement" AS DOUBLE)) AS stddev, min(CAST("Pedestrian_Movement" AS DOUBLE)) AS min, max(CAST("Pedestrian_Movement" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Pedestrian_Movement" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Car_Passenger' AS feature, 34 AS position, CAST(count(CAST("Car_Passenger" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Car_Passenger" AS DOUBLE)) AS mean, stddev_samp(CAST("Car_Passenger" AS DOUBLE)) AS stddev, min(CAST("Car_Passenger" AS DOUBLE)) AS min, max(CAST("Car_Passenger" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Car_Passenger" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Bus_or_Coach_Passenger' AS feature, 35 AS position, CAST(count(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS mean, stddev_samp(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS stddev, min(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS min, max(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Bus_or_Coach_Passenger" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Pedestrian_Road_Maintenance_Worker' AS feature, 36 AS position, CAST(count(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS mean, stddev_samp(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS stddev, min(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS min, max(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Casualty_Type' AS feature, 37 AS position, CAST(count(CAST("Casualty_Type" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Casualty_Type" AS DOUBLE)) AS mean, stddev_samp(CAST("Casualty_Type" AS DOUBLE)) AS stddev, min(CAST("Casualty_Type" AS DOUBLE)) AS min, max(CAST("Casualty_Type" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Casualty_Type" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Casualty_Home_Area_Type' AS feature, 38 AS position, CAST(count(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS mean, stddev_samp(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS stddev, min(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS min, max(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Casualty_Home_Area_Type" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Vehicle_Type' AS feature, 39 AS position, CAST(count(CAST("Vehicle_Type" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Vehicle_Type" AS DOUBLE)) AS mean, stddev_samp(CAST("Vehicle_Type" AS DOUBLE)) AS stddev, min(CAST("Vehicle_Type" AS DOUBLE)) AS min, max(CAST("Vehicle_Type" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Vehicle_Type" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Towing_and_Articulation' AS feature, 40 AS position, CAST(count(CAST("Towing_and_Articulation" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Towing_and_Articulation" AS DOUBLE)) AS mean, stddev_samp(CAST("Towing_and_Articulation" AS DOUBLE)) AS stddev, min(CAST("Towing_and_Articulation" AS DOUBLE)) AS min, max(CAST("Towing_and_Articulation" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Towing_and_Articulation" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Vehicle_Manoeuvre' AS feature, 41 AS position, CAST(count(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS mean, stddev_samp(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS stddev, min(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS min, max(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Vehicle_Manoeuvre" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Vehicle_Location_Restricted_Lane' AS feature, 42 AS position, CAST(count(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS mean, stddev_samp(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS stddev, min(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS min, max(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Junction_Location' AS feature, 43 AS position, CAST(count(CAST("Junction_Location" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Junction_Location" AS DOUBLE)) AS mean, stddev_samp(CAST("Junction_Location" AS DOUBLE)) AS stddev, min(CAST("Junction_Location" AS DOUBLE)) AS min, max(CAST("Junction_Location" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Junction_Location" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Skidding_and_Overturning' AS feature, 44 AS position, CAST(count(CAST("Skidding_and_Overturning" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Skidding_and_Overturning" AS DOUBLE)) AS mean, stddev_samp(CAST("Skidding_and_Overturning" AS DOUBLE)) AS stddev, min(CAST("Skidding_and_Overturning" AS DOUBLE)) AS min, max(CAST("Skidding_and_Overturning" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Skidding_and_Overturning" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Hit_Object_in_Carriageway' AS feature, 45 AS position, CAST(count(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS mean, stddev_samp(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS stddev, min(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS min, max(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Hit_Object_in_Carriageway" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Vehicle_Leaving_Carriageway' AS feature, 46 AS position, CAST(count(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS mean, stddev_samp(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS stddev, min(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS min, max(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Vehicle_Leaving_Carriageway" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Hit_Object_off_Carriageway' AS feature, 47 AS position, CAST(count(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS mean, stddev_samp(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS stddev, min(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS min, max(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Hit_Object_off_Carriageway" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'First_Point_of_Impact' AS feature, 48 AS position, CAST(count(CAST("First_Point_of_Impact" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("First_Point_of_Impact" AS DOUBLE)) AS mean, stddev_samp(CAST("First_Point_of_Impact" AS DOUBLE)) AS stddev, min(CAST("First_Point_of_Impact" AS DOUBLE)) AS min, max(CAST("First_Point_of_Impact" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("First_Point_of_Impact" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Was_Vehicle_Left_Hand_Drive' AS feature, 49 AS position, CAST(count(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS mean, stddev_samp(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS stddev, min(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS min, max(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Journey_Purpose_of_Driver' AS feature, 50 AS position, CAST(count(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS mean, stddev_samp(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS stddev, min(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS min, max(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Journey_Purpose_of_Driver" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Sex_of_Driver' AS feature, 51 AS position, CAST(count(CAST("Sex_of_Driver" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Sex_of_Driver" AS DOUBLE)) AS mean, stddev_samp(CAST("Sex_of_Driver" AS DOUBLE)) AS stddev, min(CAST("Sex_of_Driver" AS DOUBLE)) AS min, max(CAST("Sex_of_Driver" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Sex_of_Driver" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Age_of_Driver' AS feature, 52 AS position, CAST(count(CAST("Age_of_Driver" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Age_of_Driver" AS DOUBLE)) AS mean, stddev_samp(CAST("Age_of_Driver" AS DOUBLE)) AS stddev, min(CAST("Age_of_Driver" AS DOUBLE)) AS min, max(CAST("Age_of_Driver" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Age_of_Driver" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Age_Band_of_Driver' AS feature, 53 AS position, CAST(count(CAST("Age_Band_of_Driver" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Age_Band_of_Driver" AS DOUBLE)) AS mean, stddev_samp(CAST("Age_Band_of_Driver" AS DOUBLE)) AS stddev, min(CAST("Age_Band_of_Driver" AS DOUBLE)) AS min, max(CAST("Age_Band_of_Driver" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Age_Band_of_Driver" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Engine_Capacity_CC' AS feature, 54 AS position, CAST(count(CAST("Engine_Capacity_CC" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Engine_Capacity_CC" AS DOUBLE)) AS mean, stddev_samp(CAST("Engine_Capacity_CC" AS DOUBLE)) AS stddev, min(CAST("Engine_Capacity_CC" AS DOUBLE)) AS min, max(CAST("Engine_Capacity_CC" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Engine_Capacity_CC" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Propulsion_Code' AS feature, 55 AS position, CAST(count(CAST("Propulsion_Code" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Propulsion_Code" AS DOUBLE)) AS mean, stddev_samp(CAST("Propulsion_Code" AS DOUBLE)) AS stddev, min(CAST("Propulsion_Code" AS DOUBLE)) AS min, max(CAST("Propulsion_Code" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Propulsion_Code" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Age_of_Vehicle' AS feature, 56 AS position, CAST(count(CAST("Age_of_Vehicle" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Age_of_Vehicle" AS DOUBLE)) AS mean, stddev_samp(CAST("Age_of_Vehicle" AS DOUBLE)) AS stddev, min(CAST("Age_of_Vehicle" AS DOUBLE)) AS min, max(CAST("Age_of_Vehicle" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Age_of_Vehicle" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Driver_IMD_Decile' AS feature, 57 AS position, CAST(count(CAST("Driver_IMD_Decile" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Driver_IMD_Decile" AS DOUBLE)) AS mean, stddev_samp(CAST("Driver_IMD_Decile" AS DOUBLE)) AS stddev, min(CAST("Driver_IMD_Decile" AS DOUBLE)) AS min, max(CAST("Driver_IMD_Decile" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Driver_IMD_Decile" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
UNION ALL
SELECT 'Driver_Home_Area_Type' AS feature, 58 AS position, CAST(count(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS BIGINT) AS count, avg(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS mean, stddev_samp(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS stddev, min(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS min, max(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS max, CAST(count(*) FILTER (WHERE CAST("Driver_Home_Area_Type" AS DOUBLE) = -1) AS BIGINT) AS minus_one FROM m
