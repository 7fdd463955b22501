SELECT table_name, Accident_Index, child_reference, null_columns, null_count FROM (
  SELECT 'accidents' AS table_name, Accident_Index, CAST(NULL AS INTEGER) AS child_reference,
         concat_ws(',',
         CASE WHEN "Accident_Index" IS NULL THEN 'Accident_Index' END,
         CASE WHEN "Location_Easting_OSGR" IS NULL THEN 'Location_Easting_OSGR' END,
         CASE WHEN "Location_Northing_OSGR" IS NULL THEN 'Location_Northing_OSGR' END,
         CASE WHEN "Longitude" IS NULL OR isnan("Longitude") THEN 'Longitude' END,
         CASE WHEN "Latitude" IS NULL OR isnan("Latitude") THEN 'Latitude' END,
         CASE WHEN "Police_Force" IS NULL THEN 'Police_Force' END,
         CASE WHEN "Accident_Severity" IS NULL THEN 'Accident_Severity' END,
         CASE WHEN "Number_of_Vehicles" IS NULL THEN 'Number_of_Vehicles' END,
         CASE WHEN "Number_of_Casualties" IS NULL THEN 'Number_of_Casualties' END,
         CASE WHEN "Date" IS NULL THEN 'Date' END,
         CASE WHEN "Day_of_Week" IS NULL THEN 'Day_of_Week' END,
         CASE WHEN "Time" IS NULL THEN 'Time' END,
         CASE WHEN "Local_Authority_District" IS NULL THEN 'Local_Authority_District' END,
         CASE WHEN "Local_Authority_Highway" IS NULL THEN 'Local_Authority_Highway' END,
         CASE WHEN "First_Road_Class" IS NULL THEN 'First_Road_Class' END,
         CASE WHEN "First_Road_Number" IS NULL THEN 'First_Road_Number' END,
         CASE WHEN "Road_Type" IS NULL THEN 'Road_Type' END,
         CASE WHEN "Speed_limit" IS NULL THEN 'Speed_limit' END,
         CASE WHEN "Junction_Detail" IS NULL THEN 'Junction_Detail' END,
         CASE WHEN "Junction_Control" IS NULL THEN 'Junction_Control' END,
         CASE WHEN "Second_Road_Class" IS NULL THEN 'Second_Road_Class' END,
         CASE WHEN "Second_Road_Number" IS NULL THEN 'Second_Road_Number' END,
         CASE WHEN "Pedestrian_Crossing_Human_Control" IS NULL THEN 'Pedestrian_Crossing_Human_Control' END,
         CASE WHEN "Pedestrian_Crossing_Physical_Facilities" IS NULL THEN 'Pedestrian_Crossing_Physical_Facilities' END,
         CASE WHEN "Light_Conditions" IS NULL THEN 'Light_Conditions' END,
         CASE WHEN "Weather_Conditions" IS NULL THEN 'Weather_Conditions' END,
         CASE WHEN "Road_Surface_Conditions" IS NULL THEN 'Road_Surface_Conditions' END,
         CASE WHEN "Special_Conditions_at_Site" IS NULL THEN 'Special_Conditions_at_Site' END,
         CASE WHEN "Carriageway_Hazards" IS NULL THEN 'Carriageway_Hazards' END,
         CASE WHEN "Urban_or_Rural_Area" IS NULL THEN 'Urban_or_Rural_Area' END,
         CASE WHEN "Did_Police_Officer_Attend_Scene_of_Accident" IS NULL THEN 'Did_Police_Officer_Attend_Scene_of_Accident' END,
         CASE WHEN "LSOA_of_Accident_Location" IS NULL THEN 'LSOA_of_Accident_Location' END) AS null_columns,
         CAST(CAST("Accident_Index" IS NULL AS INTEGER) + CAST("Location_Easting_OSGR" IS NULL AS INTEGER) + CAST("Location_Northing_OSGR" IS NULL AS INTEGER) + CAST("Longitude" IS NULL OR isnan("Longitude") AS INTEGER) + CAST("Latitude" IS NULL OR isnan("Latitude") AS INTEGER) + CAST("Police_Force" IS NULL AS INTEGER) + CAST("Accident_Severity" IS NULL AS INTEGER) + CAST("Number_of_Vehicles" IS NULL AS INTEGER) + CAST("Number_of_Casualties" IS NULL AS INTEGER) + CAST("Date" IS NULL AS INTEGER) + CAST("Day_of_Week" IS NULL AS INTEGER) + CAST("Time" IS NULL AS INTEGER) + CAST("Local_Authority_District" IS NULL AS INTEGER) + CAST("Local_Authority_Highway" IS NULL AS INTEGER) + CAST("First_Road_Class" IS NULL AS INTEGER) + CAST("First_Road_Number" IS NULL AS INTEGER) + CAST("Road_Type" IS NULL AS INTEGER) + CAST("Speed_limit" IS NULL AS INTEGER) + CAST("Junction_Detail" IS NULL AS INTEGER) + CAST("Junction_Control" IS NULL AS INTEGER) + CAST("Second_Road_Class" IS NULL AS INTEGER) + CAST("Second_Road_Number" IS NULL AS INTEGER) + CAST("Pedestrian_Crossing_Human_Control" IS NULL AS INTEGER) + CAST("Pedestrian_Crossing_Physical_Facilities" IS NULL AS INTEGER) + CAST("Light_Conditions" IS NULL AS INTEGER) + CAST("Weather_Conditions" IS NULL AS INTEGER) + CAST("Road_Surface_Conditions" IS NULL AS INTEGER) + CAST("Special_Conditions_at_Site" IS NULL AS INTEGER) + CAST("Carriageway_Hazards" IS NULL AS INTEGER) + CAST("Urban_or_Rural_Area" IS NULL AS INTEGER) + CAST("Did_Police_Officer_Attend_Scene_of_Accident" IS NULL AS INTEGER) + CAST("LSOA_of_Accident_Location" IS NULL AS INTEGER) AS INTEGER) AS null_count
  FROM accidents) WHERE null_count > 0
UNION ALL
SELECT table_name, Accident_Index, child_reference, null_columns, null_count FROM (
  SELECT 'casualties' AS table_name, Accident_Index, CAST(Casualty_Reference AS INTEGER) AS child_reference,
         concat_ws(',',
         CASE WHEN "Accident_Index" IS NULL THEN 'Accident_Index' END,
         CASE WHEN "Vehicle_Reference" IS NULL THEN 'Vehicle_Reference' END,
         CASE WHEN "Casualty_Reference" IS NULL THEN 'Casualty_Reference' END,
         CASE WHEN "Casualty_Class" IS NULL THEN 'Casualty_Class' END,
         CASE WHEN "Sex_of_Casualty" IS NULL THEN 'Sex_of_Casualty' END,
         CASE WHEN "Age_of_Casualty" IS NULL THEN 'Age_of_Casualty' END,
         CASE WHEN "Age_Band_of_Casualty" IS NULL THEN 'Age_Band_of_Casualty' END,
         CASE WHEN "Casualty_Severity" IS NULL THEN 'Casualty_Severity' END,
         CASE WHEN "Pedestrian_Location" IS NULL THEN 'Pedestrian_Location' END,
         CASE WHEN "Pedestrian_Movement" IS NULL THEN 'Pedestrian_Movement' END,
         CASE WHEN "Car_Passenger" IS NULL THEN 'Car_Passenger' END,
         CASE WHEN "Bus_or_Coach_Passenger" IS NULL THEN 'Bus_or_Coach_Passenger' END,
         CASE WHEN "Pedestrian_Road_Maintenance_Worker" IS NULL THEN 'Pedestrian_Road_Maintenance_Worker' END,
         CASE WHEN "Casualty_Type" IS NULL THEN 'Casualty_Type' END,
         CASE WHEN "Casualty_Home_Area_Type" IS NULL THEN 'Casualty_Home_Area_Type' END) AS null_columns,
         CAST(CAST("Accident_Index" IS NULL AS INTEGER) + CAST("Vehicle_Reference" IS NULL AS INTEGER) + CAST("Casualty_Reference" IS NULL AS INTEGER) + CAST("Casualty_Class" IS NULL AS INTEGER) + CAST("Sex_of_Casualty" IS NULL AS INTEGER) + CAST("Age_of_Casualty" IS NULL AS INTEGER) + CAST("Age_Band_of_Casualty" IS NULL AS INTEGER) + CAST("Casualty_Severity" IS NULL AS INTEGER) + CAST("Pedestrian_Location" IS NULL AS INTEGER) + CAST("Pedestrian_Movement" IS NULL AS INTEGER) + CAST("Car_Passenger" IS NULL AS INTEGER) + CAST("Bus_or_Coach_Passenger" IS NULL AS INTEGER) + CAST("Pedestrian_Road_Maintenance_Worker" IS NULL AS INTEGER) + CAST("Casualty_Type" IS NULL AS INTEGER) + CAST("Casualty_Home_Area_Type" IS NULL AS INTEGER) AS INTEGER) AS null_count
  FROM casualties) WHERE null_count > 0
UNION ALL
SELECT table_name, Accident_Index, child_reference, null_columns, null_count FROM (
  SELECT 'vehicles' AS table_name, Accident_Index, CAST(Vehicle_Reference AS INTEGER) AS child_reference,
         concat_ws(',',
         CASE WHEN "Accident_Index" IS NULL THEN 'Accident_Index' END,
         CASE WHEN "Vehicle_Reference" IS NULL THEN 'Vehicle_Reference' END,
         CASE WHEN "Vehicle_Type" IS NULL THEN 'Vehicle_Type' END,
         CASE WHEN "Towing_and_Articulation" IS NULL THEN 'Towing_and_Articulation' END,
         CASE WHEN "Vehicle_Manoeuvre" IS NULL THEN 'Vehicle_Manoeuvre' END,
         CASE WHEN "Vehicle_Location_Restricted_Lane" IS NULL THEN 'Vehicle_Location_Restricted_Lane' END,
         CASE WHEN "Junction_Location" IS NULL THEN 'Junction_Location' END,
         CASE WHEN "Skidding_and_Overturning" IS NULL THEN 'Skidding_and_Overturning' END,
         CASE WHEN "Hit_Object_in_Carriageway" IS NULL THEN 'Hit_Object_in_Carriageway' END,
         CASE WHEN "Vehicle_Leaving_Carriageway" IS NULL THEN 'Vehicle_Leaving_Carriageway' END,
         CASE WHEN "Hit_Object_off_Carriageway" IS NULL THEN 'Hit_Object_off_Carriageway' END,
         CASE WHEN "First_Point_of_Impact" IS NULL THEN 'First_Point_of_Impact' END,
         CASE WHEN "Was_Vehicle_Left_Hand_Drive" IS NULL THEN 'Was_Vehicle_Left_Hand_Drive' END,
         CASE WHEN "Journey_Purpose_of_Driver" IS NULL THEN 'Journey_Purpose_of_Driver' END,
         CASE WHEN "Sex_of_Driver" IS NULL THEN 'Sex_of_Driver' END,
         CASE WHEN "Age_of_Driver" IS NULL THEN 'Age_of_Driver' END,
         CASE WHEN "Age_Band_of_Driver" IS NULL THEN 'Age_Band_of_Driver' END,
         CASE WHEN "Engine_Capacity_CC" IS NULL THEN 'Engine_Capacity_CC' END,
         CASE WHEN "Propulsion_Code" IS NULL THEN 'Propulsion_Code' END,
         CASE WHEN "Age_of_Vehicle" IS NULL THEN 'Age_of_Vehicle' END,
         CASE WHEN "Driver_IMD_Decile" IS NULL THEN 'Driver_IMD_Decile' END,
         CASE WHEN "Driver_Home_Area_Type" IS NULL THEN 'Driver_Home_Area_Type' END,
         CASE WHEN "Vehicle_Make_Model" IS NULL THEN 'Vehicle_Make_Model' END) AS null_columns,
         CAST(CAST("Accident_Index" IS NULL AS INTEGER) + CAST("Vehicle_Reference" IS NULL AS INTEGER) + CAST("Vehicle_Type" IS NULL AS INTEGER) + CAST("Towing_and_Articulation" IS NULL AS INTEGER) + CAST("Vehicle_Manoeuvre" IS NULL AS INTEGER) + CAST("Vehicle_Location_Restricted_Lane" IS NULL AS INTEGER) + CAST("Junction_Location" IS NULL AS INTEGER) + CAST("Skidding_and_Overturning" IS NULL AS INTEGER) + CAST("Hit_Object_in_Carriageway" IS NULL AS INTEGER) + CAST("Vehicle_Leaving_Carriageway" IS NULL AS INTEGER) + CAST("Hit_Object_off_Carriageway" IS NULL AS INTEGER) + CAST("First_Point_of_Impact" IS NULL AS INTEGER) + CAST("Was_Vehicle_Left_Hand_Drive" IS NULL AS INTEGER) + CAST("Journey_Purpose_of_Driver" IS NULL AS INTEGER) + CAST("Sex_of_Driver" IS NULL AS INTEGER) + CAST("Age_of_Driver" IS NULL AS INTEGER) + CAST("Age_Band_of_Driver" IS NULL AS INTEGER) + CAST("Engine_Capacity_CC" IS NULL AS INTEGER) + CAST("Propulsion_Code" IS NULL AS INTEGER) + CAST("Age_of_Vehicle" IS NULL AS INTEGER) + CAST("Driver_IMD_Decile" IS NULL AS INTEGER) + CAST("Driver_Home_Area_Type" IS NULL AS INTEGER) + CAST("Vehicle_Make_Model" IS NULL AS INTEGER) AS INTEGER) AS null_count
  FROM vehicles) WHERE null_count > 0
