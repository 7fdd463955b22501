SELECT 'accidents' AS table_name, 'Accident_Index' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Accident_Index" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Accident_Index", '\s*')) AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Location_Easting_OSGR' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Location_Easting_OSGR" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Location_Easting_OSGR" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Location_Northing_OSGR' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Location_Northing_OSGR" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Location_Northing_OSGR" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Longitude' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Longitude" IS NULL OR isnan("Longitude")) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Latitude' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Latitude" IS NULL OR isnan("Latitude")) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Police_Force' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Police_Force" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Police_Force" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Accident_Severity' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Accident_Severity" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Accident_Severity" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Number_of_Vehicles' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Number_of_Vehicles" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Number_of_Vehicles" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Number_of_Casualties' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Number_of_Casualties" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Number_of_Casualties" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Date", '\s*')) AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Day_of_Week' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Day_of_Week" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Day_of_Week" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Time" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Time", '\s*')) AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Local_Authority_District' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Local_Authority_District" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Local_Authority_District" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Local_Authority_Highway' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Local_Authority_Highway" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Local_Authority_Highway", '\s*')) AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'First_Road_Class' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "First_Road_Class" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "First_Road_Class" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'First_Road_Number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "First_Road_Number" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "First_Road_Number" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Road_Type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Road_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Road_Type" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Speed_limit' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Speed_limit" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Speed_limit" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Junction_Detail' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Junction_Detail" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Junction_Detail" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Junction_Control' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Junction_Control" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Junction_Control" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Second_Road_Class' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Second_Road_Class" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Second_Road_Class" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Second_Road_Number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Second_Road_Number" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Second_Road_Number" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Pedestrian_Crossing_Human_Control' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Pedestrian_Crossing_Human_Control" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Pedestrian_Crossing_Human_Control" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Pedestrian_Crossing_Physical_Facilities' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Pedestrian_Crossing_Physical_Facilities" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Pedestrian_Crossing_Physical_Facilities" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Light_Conditions' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Light_Conditions" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Light_Conditions" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Weather_Conditions' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Weather_Conditions" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Weather_Conditions" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Road_Surface_Conditions' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Road_Surface_Conditions" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Road_Surface_Conditions" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Special_Conditions_at_Site' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Special_Conditions_at_Site" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Special_Conditions_at_Site" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Carriageway_Hazards' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Carriageway_Hazards" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Carriageway_Hazards" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Urban_or_Rural_Area' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Urban_or_Rural_Area" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Urban_or_Rural_Area" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'Did_Police_Officer_Attend_Scene_of_Accident' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Did_Police_Officer_Attend_Scene_of_Accident" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Did_Police_Officer_Attend_Scene_of_Accident" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'accidents' AS table_name, 'LSOA_of_Accident_Location' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "LSOA_of_Accident_Location" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("LSOA_of_Accident_Location", '\s*')) AS BIGINT) AS blank_count FROM accidents
UNION ALL
SELECT 'casualties' AS table_name, 'Accident_Index' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Accident_Index" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Accident_Index", '\s*')) AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Vehicle_Reference' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Reference" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Vehicle_Reference" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Casualty_Reference' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Casualty_Reference" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Casualty_Reference" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Casualty_Class' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Casualty_Class" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Casualty_Class" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Sex_of_Casualty' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Sex_of_Casualty" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Sex_of_Casualty" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Age_of_Casualty' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Age_of_Casualty" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Age_of_Casualty" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Age_Band_of_Casualty' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Age_Band_of_Casualty" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Age_Band_of_Casualty" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Casualty_Severity' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Casualty_Severity" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Casualty_Severity" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Pedestrian_Location' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Pedestrian_Location" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Pedestrian_Location" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Pedestrian_Movement' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Pedestrian_Movement" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Pedestrian_Movement" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Car_Passenger' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Car_Passenger" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Car_Passenger" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Bus_or_Coach_Passenger' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Bus_or_Coach_Passenger" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Bus_or_Coach_Passenger" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Pedestrian_Road_Maintenance_Worker' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Pedestrian_Road_Maintenance_Worker" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Pedestrian_Road_Maintenance_Worker" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Casualty_Type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Casualty_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Casualty_Type" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'casualties' AS table_name, 'Casualty_Home_Area_Type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Casualty_Home_Area_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Casualty_Home_Area_Type" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM casualties
UNION ALL
SELECT 'vehicles' AS table_name, 'Accident_Index' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Accident_Index" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Accident_Index", '\s*')) AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Vehicle_Reference' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Reference" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Vehicle_Reference" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Vehicle_Type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Vehicle_Type" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Towing_and_Articulation' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Towing_and_Articulation" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Towing_and_Articulation" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Vehicle_Manoeuvre' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Manoeuvre" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Vehicle_Manoeuvre" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Vehicle_Location_Restricted_Lane' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Location_Restricted_Lane" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Vehicle_Location_Restricted_Lane" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Junction_Location' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Junction_Location" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Junction_Location" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Skidding_and_Overturning' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Skidding_and_Overturning" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Skidding_and_Overturning" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Hit_Object_in_Carriageway' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Hit_Object_in_Carriageway" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Hit_Object_in_Carriageway" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Vehicle_Leaving_Carriageway' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Leaving_Carriageway" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Vehicle_Leaving_Carriageway" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Hit_Object_off_Carriageway' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Hit_Object_off_Carriageway" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Hit_Object_off_Carriageway" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'First_Point_of_Impact' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "First_Point_of_Impact" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "First_Point_of_Impact" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Was_Vehicle_Left_Hand_Drive' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Was_Vehicle_Left_Hand_Drive" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Was_Vehicle_Left_Hand_Drive" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Journey_Purpose_of_Driver' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Journey_Purpose_of_Driver" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Journey_Purpose_of_Driver" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Sex_of_Driver' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Sex_of_Driver" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Sex_of_Driver" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Age_of_Driver' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Age_of_Driver" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Age_of_Driver" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Age_Band_of_Driver' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Age_Band_of_Driver" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Age_Band_of_Driver" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Engine_Capacity_CC' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Engine_Capacity_CC" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Engine_Capacity_CC" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Propulsion_Code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Propulsion_Code" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Propulsion_Code" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Age_of_Vehicle' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Age_of_Vehicle" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Age_of_Vehicle" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Driver_IMD_Decile' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Driver_IMD_Decile" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Driver_IMD_Decile" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Driver_Home_Area_Type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Driver_Home_Area_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE "Driver_Home_Area_Type" = -1) AS BIGINT) AS minus_one_count, CAST(NULL AS BIGINT) AS blank_count FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'Vehicle_Make_Model' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "Vehicle_Make_Model" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS minus_one_count, CAST(count(*) FILTER (WHERE regexp_full_match("Vehicle_Make_Model", '\s*')) AS BIGINT) AS blank_count FROM vehicles
