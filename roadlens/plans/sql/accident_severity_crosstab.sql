WITH a AS (SELECT * FROM accidents WHERE "Accident_Index" IS NOT NULL AND "Location_Easting_OSGR" IS NOT NULL AND "Location_Northing_OSGR" IS NOT NULL AND "Longitude" IS NOT NULL AND NOT isnan("Longitude") AND "Latitude" IS NOT NULL AND NOT isnan("Latitude") AND "Police_Force" IS NOT NULL AND "Accident_Severity" IS NOT NULL AND "Number_of_Vehicles" IS NOT NULL AND "Number_of_Casualties" IS NOT NULL AND "Date" IS NOT NULL AND "Day_of_Week" IS NOT NULL AND "Time" IS NOT NULL AND "Local_Authority_District" IS NOT NULL AND "Local_Authority_Highway" IS NOT NULL AND "First_Road_Class" IS NOT NULL AND "First_Road_Number" IS NOT NULL AND "Road_Type" IS NOT NULL AND "Speed_limit" IS NOT NULL AND "Junction_Detail" IS NOT NULL AND "Junction_Control" IS NOT NULL AND "Second_Road_Class" IS NOT NULL AND "Second_Road_Number" IS NOT NULL AND "Pedestrian_Crossing_Human_Control" IS NOT NULL AND "Pedestrian_Crossing_Physical_Facilities" IS NOT NULL AND "Light_Conditions" IS NOT NULL AND "Weather_Conditions" IS NOT NULL AND "Road_Surface_Conditions" IS NOT NULL AND "Special_Conditions_at_Site" IS NOT NULL AND "Carriageway_Hazards" IS NOT NULL AND "Urban_or_Rural_Area" IS NOT NULL AND "Did_Police_Officer_Attend_Scene_of_Accident" IS NOT NULL AND "LSOA_of_Accident_Location" IS NOT NULL),
c AS (SELECT * FROM casualties WHERE "Accident_Index" IS NOT NULL AND "Vehicle_Reference" IS NOT NULL AND "Casualty_Reference" IS NOT NULL AND "Casualty_Class" IS NOT NULL AND "Sex_of_Casualty" IS NOT NULL AND "Age_of_Casualty" IS NOT NULL AND "Age_Band_of_Casualty" IS NOT NULL AND "Casualty_Severity" IS NOT NULL AND "Pedestrian_Location" IS NOT NULL AND "Pedestrian_Movement" IS NOT NULL AND "Car_Passenger" IS NOT NULL AND "Bus_or_Coach_Passenger" IS NOT NULL AND "Pedestrian_Road_Maintenance_Worker" IS NOT NULL AND "Casualty_Type" IS NOT NULL AND "Casualty_Home_Area_Type" IS NOT NULL),
v AS (SELECT * FROM vehicles WHERE "Accident_Index" IS NOT NULL AND "Vehicle_Reference" IS NOT NULL AND "Vehicle_Type" IS NOT NULL AND "Towing_and_Articulation" IS NOT NULL AND "Vehicle_Manoeuvre" IS NOT NULL AND "Vehicle_Location_Restricted_Lane" IS NOT NULL AND "Junction_Location" IS NOT NULL AND "Skidding_and_Overturning" IS NOT NULL AND "Hit_Object_in_Carriageway" IS NOT NULL AND "Vehicle_Leaving_Carriageway" IS NOT NULL AND "Hit_Object_off_Carriageway" IS NOT NULL AND "First_Point_of_Impact" IS NOT NULL AND "Was_Vehicle_Left_Hand_Drive" IS NOT NULL AND "Journey_Purpose_of_Driver" IS NOT NULL AND "Sex_of_Driver" IS NOT NULL AND "Age_of_Driver" IS NOT NULL AND "Age_Band_of_Driver" IS NOT NULL AND "Engine_Capacity_CC" IS NOT NULL AND "Propulsion_Code" IS NOT NULL AND "Age_of_Vehicle" IS NOT NULL AND "Driver_IMD_Decile" IS NOT NULL AND "Driver_Home_Area_Type" IS NOT NULL AND "Vehicle_Make_Model" IS NOT NULL)
SELECT a.Accident_Severity, c.Casualty_Severity, CAST(count(*) AS BIGINT) AS row_count
FROM a JOIN c ON a.Accident_Index = c.Accident_Index
GROUP BY a.Accident_Severity, c.Casualty_Severity
