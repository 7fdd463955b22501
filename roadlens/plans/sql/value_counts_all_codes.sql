WITH x_accidents AS (SELECT CAST("Police_Force" AS BIGINT) AS "Police_Force", CAST("Accident_Severity" AS BIGINT) AS "Accident_Severity", CAST("Number_of_Vehicles" AS BIGINT) AS "Number_of_Vehicles", CAST("Number_of_Casualties" AS BIGINT) AS "Number_of_Casualties", CAST("Day_of_Week" AS BIGINT) AS "Day_of_Week", CAST("First_Road_Class" AS BIGINT) AS "First_Road_Class", CAST("Road_Type" AS BIGINT) AS "Road_Type", CAST("Speed_limit" AS BIGINT) AS "Speed_limit", CAST("Junction_Detail" AS BIGINT) AS "Junction_Detail", CAST("Junction_Control" AS BIGINT) AS "Junction_Control", CAST("Second_Road_Class" AS BIGINT) AS "Second_Road_Class", CAST("Pedestrian_Crossing_Human_Control" AS BIGINT) AS "Pedestrian_Crossing_Human_Control", CAST("Pedestrian_Crossing_Physical_Facilities" AS BIGINT) AS "Pedestrian_Crossing_Physical_Facilities", CAST("Light_Conditions" AS BIGINT) AS "Light_Conditions", CAST("Weather_Conditions" AS BIGINT) AS "Weather_Conditions", CAST("Road_Surface_Conditions" AS BIGINT) AS "Road_Surface_Conditions", CAST("Special_Conditions_at_Site" AS BIGINT) AS "Special_Conditions_at_Site", CAST("Carriageway_Hazards" AS BIGINT) AS "Carriageway_Hazards", CAST("Urban_or_Rural_Area" AS BIGINT) AS "Urban_or_Rural_Area", CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS BIGINT) AS "Did_Police_Officer_Attend_Scene_of_Accident" FROM accidents),
x_casualties AS (SELECT CAST("Casualty_Class" AS BIGINT) AS "Casualty_Class", CAST("Sex_of_Casualty" AS BIGINT) AS "Sex_of_Casualty", CAST("Age_Band_of_Casualty" AS BIGINT) AS "Age_Band_of_Casualty", CAST("Casualty_Severity" AS BIGINT) AS "Casualty_Severity", CAST("Pedestrian_Location" AS BIGINT) AS "Pedestrian_Location", CAST("Pedestrian_Movement" AS BIGINT) AS "Pedestrian_Movement", CAST("Car_Passenger" AS BIGINT) AS "Car_Passenger", CAST("Bus_or_Coach_Passenger" AS BIGINT) AS "Bus_or_Coach_Passenger", CAST("Pedestrian_Road_Maintenance_Worker" AS BIGINT) AS "Pedestrian_Road_Maintenance_Worker", CAST("Casualty_Type" AS BIGINT) AS "Casualty_Type", CAST("Casualty_Home_Area_Type" AS BIGINT) AS "Casualty_Home_Area_Type" FROM casualties),
x_vehicles AS (SELECT CAST("Vehicle_Type" AS BIGINT) AS "Vehicle_Type", CAST("Towing_and_Articulation" AS BIGINT) AS "Towing_and_Articulation", CAST("Vehicle_Manoeuvre" AS BIGINT) AS "Vehicle_Manoeuvre", CAST("Vehicle_Location_Restricted_Lane" AS BIGINT) AS "Vehicle_Location_Restricted_Lane", CAST("Junction_Location" AS BIGINT) AS "Junction_Location", CAST("Skidding_and_Overturning" AS BIGINT) AS "Skidding_and_Overturning", CAST("Hit_Object_in_Carriageway" AS BIGINT) AS "Hit_Object_in_Carriageway", CAST("Vehicle_Leaving_Carriageway" AS BIGINT) AS "Vehicle_Leaving_Carriageway", CAST("Hit_Object_off_Carriageway" AS BIGINT) AS "Hit_Object_off_Carriageway", CAST("First_Point_of_Impact" AS BIGINT) AS "First_Point_of_Impact", CAST("Was_Vehicle_Left_Hand_Drive" AS BIGINT) AS "Was_Vehicle_Left_Hand_Drive", CAST("Journey_Purpose_of_Driver" AS BIGINT) AS "Journey_Purpose_of_Driver", CAST("Sex_of_Driver" AS BIGINT) AS "Sex_of_Driver", CAST("Age_Band_of_Driver" AS BIGINT) AS "Age_Band_of_Driver", CAST("Propulsion_Code" AS BIGINT) AS "Propulsion_Code", CAST("Driver_IMD_Decile" AS BIGINT) AS "Driver_IMD_Decile", CAST("Driver_Home_Area_Type" AS BIGINT) AS "Driver_Home_Area_Type" FROM vehicles)
SELECT 'accidents' AS table_name, column_name, CAST(value AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM x_accidents UNPIVOT INCLUDE NULLS (value FOR column_name IN ("Police_Force", "Accident_Severity", "Number_of_Vehicles", "Number_of_Casualties", "Day_of_Week", "First_Road_Class", "Road_Type", "Speed_limit", "Junction_Detail", "Junction_Control", "Second_Road_Class", "Pedestrian_Crossing_Human_Control", "Pedestrian_Crossing_Physical_Facilities", "Light_Conditions", "Weather_Conditions", "Road_Surface_Conditions", "Special_Conditions_at_Site", "Carriageway_Hazards", "Urban_or_Rural_Area", "Did_Police_Officer_Attend_Scene_of_Accident"))
GROUP BY column_name, value
UNION ALL
SELECT 'casualties' AS table_name, column_name, CAST(value AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM x_casualties UNPIVOT INCLUDE NULLS (value FOR column_name IN ("Casualty_Class", "Sex_of_Casualty", "Age_Band_of_Casualty", "Casualty_Severity", "Pedestrian_Location", "Pedestrian_Movement", "Car_Passenger", "Bus_or_Coach_Passenger", "Pedestrian_Road_Maintenance_Worker", "Casualty_Type", "Casualty_Home_Area_Type"))
GROUP BY column_name, value
UNION ALL
SELECT 'vehicles' AS table_name, column_name, CAST(value AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM x_vehicles UNPIVOT INCLUDE NULLS (value FOR column_name IN ("Vehicle_Type", "Towing_and_Articulation", "Vehicle_Manoeuvre", "Vehicle_Location_Restricted_Lane", "Junction_Location", "Skidding_and_Overturning", "Hit_Object_in_Carriageway", "Vehicle_Leaving_Carriageway", "Hit_Object_off_Carriageway", "First_Point_of_Impact", "Was_Vehicle_Left_Hand_Drive", "Journey_Purpose_of_Driver", "Sex_of_Driver", "Age_Band_of_Driver", "Propulsion_Code", "Driver_IMD_Decile", "Driver_Home_Area_Type"))
GROUP BY column_name, value
