SELECT 'accidents' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT Accident_Index) AS BIGINT) AS distinct_keys, CAST(sum(CAST("Accident_Index" IS NULL AS BIGINT) + CAST("Location_Easting_OSGR" IS NULL AS BIGINT) + CAST("Location_Northing_OSGR" IS NULL AS BIGINT) + CAST("Longitude" IS NULL OR isnan("Longitude") AS BIGINT) + CAST("Latitude" IS NULL OR isnan("Latitude") AS BIGINT) + CAST("Police_Force" IS NULL AS BIGINT) + CAST("Accident_Severity" IS NULL AS BIGINT) + CAST("Number_of_Vehicles" IS NULL AS BIGINT) + CAST("Number_of_Casualties" IS NULL AS BIGINT) + CAST("Date" IS NULL AS BIGINT) + CAST("Day_of_Week" IS NULL AS BIGINT) + CAST("Time" IS NULL AS BIGINT) + CAST("Local_Authority_District" IS NULL AS BIGINT) + CAST("Local_Authority_Highway" IS NULL AS BIGINT) + CAST("First_Road_Class" IS NULL AS BIGINT) + CAST("First_Road_Number" IS NULL AS BIGINT) + CAST("Road_Type" IS NULL AS BIGINT) + CAST("Speed_limit" IS NULL AS BIGINT) + CAST("Junction_Detail" IS NULL AS BIGINT) + CAST("Junction_Control" IS NULL AS BIGINT) + CAST("Second_Road_Class" IS NULL AS BIGINT) + CAST("Second_Road_Number" IS NULL AS BIGINT) + CAST("Pedestrian_Crossing_Human_Control" IS NULL AS BIGINT) + CAST("Pedestrian_Crossing_Physical_Facilities" IS NULL AS BIGINT) + CAST("Light_Conditions" IS NULL AS BIGINT) + CAST("Weather_Conditions" IS NULL AS BIGINT) + CAST("Road_Surface_Conditions" IS NULL AS BIGINT) + CAST("Special_Conditions_at_Site" IS NULL AS BIGINT) + CAST("Carriageway_Hazards" IS NULL AS BIGINT) + CAST("Urban_or_Rural_Area" IS NULL AS BIGINT) + CAST("Did_Police_Officer_Attend_Scene_of_Accident" IS NULL AS BIGINT) + CAST("LSOA_of_Accident_Location" IS NULL AS BIGINT)) AS BIGINT) AS null_cells, CAST(sum(coalesce(length("Accident_Index"), 0) + coalesce(length("Date"), 0) + coalesce(length("Time"), 0) + coalesce(length("Local_Authority_Highway"), 0) + coalesce(length("LSOA_of_Accident_Location"), 0)) AS BIGINT) AS text_chars FROM accidents
UNION ALL
SELECT 'casualties' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT Accident_Index) AS BIGINT) AS distinct_keys, CAST(sum(CAST("Accident_Index" IS NULL AS BIGINT) + CAST("Vehicle_Reference" IS NULL AS BIGINT) + CAST("Casualty_Reference" IS NULL AS BIGINT) + CAST("Casualty_Class" IS NULL AS BIGINT) + CAST("Sex_of_Casualty" IS NULL AS BIGINT) + CAST("Age_of_Casualty" IS NULL AS BIGINT) + CAST("Age_Band_of_Casualty" IS NULL AS BIGINT) + CAST("Casualty_Severity" IS NULL AS BIGINT) + CAST("Pedestrian_Location" IS NULL AS BIGINT) + CAST("Pedestrian_Movement" IS NULL AS BIGINT) + CAST("Car_Passenger" IS NULL AS BIGINT) + CAST("Bus_or_Coach_Passenger" IS NULL AS BIGINT) + CAST("Pedestrian_Road_Maintenance_Worker" IS NULL AS BIGINT) + CAST("Casualty_Type" IS NULL AS BIGINT) + CAST("Casualty_Home_Area_Type" IS NULL AS BIGINT)) AS BIGINT) AS null_cells, CAST(sum(coalesce(length("Accident_Index"), 0)) AS BIGINT) AS text_chars FROM casualties
UNION ALL
SELECT 'vehicles' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT Accident_Index) AS BIGINT) AS distinct_keys, CAST(sum(CAST("Accident_Index" IS NULL AS BIGINT) + CAST("Vehicle_Reference" IS NULL AS BIGINT) + CAST("Vehicle_Type" IS NULL AS BIGINT) + CAST("Towing_and_Articulation" IS NULL AS BIGINT) + CAST("Vehicle_Manoeuvre" IS NULL AS BIGINT) + CAST("Vehicle_Location_Restricted_Lane" IS NULL AS BIGINT) + CAST("Junction_Location" IS NULL AS BIGINT) + CAST("Skidding_and_Overturning" IS NULL AS BIGINT) + CAST("Hit_Object_in_Carriageway" IS NULL AS BIGINT) + CAST("Vehicle_Leaving_Carriageway" IS NULL AS BIGINT) + CAST("Hit_Object_off_Carriageway" IS NULL AS BIGINT) + CAST("First_Point_of_Impact" IS NULL AS BIGINT) + CAST("Was_Vehicle_Left_Hand_Drive" IS NULL AS BIGINT) + CAST("Journey_Purpose_of_Driver" IS NULL AS BIGINT) + CAST("Sex_of_Driver" IS NULL AS BIGINT) + CAST("Age_of_Driver" IS NULL AS BIGINT) + CAST("Age_Band_of_Driver" IS NULL AS BIGINT) + CAST("Engine_Capacity_CC" IS NULL AS BIGINT) + CAST("Propulsion_Code" IS NULL AS BIGINT) + CAST("Age_of_Vehicle" IS NULL AS BIGINT) + CAST("Driver_IMD_Decile" IS NULL AS BIGINT) + CAST("Driver_Home_Area_Type" IS NULL AS BIGINT) + CAST("Vehicle_Make_Model" IS NULL AS BIGINT)) AS BIGINT) AS null_cells, CAST(sum(coalesce(length("Accident_Index"), 0) + coalesce(length("Vehicle_Make_Model"), 0)) AS BIGINT) AS text_chars FROM vehicles
