WITH a AS (SELECT * FROM accidents WHERE "Accident_Index" IS NOT NULL AND "Location_Easting_OSGR" IS NOT NULL AND "Location_Northing_OSGR" IS NOT NULL AND "Longitude" IS NOT NULL AND NOT isnan("Longitude") AND "Latitude" IS NOT NULL AND NOT isnan("Latitude") AND "Police_Force" IS NOT NULL AND "Accident_Severity" IS NOT NULL AND "Number_of_Vehicles" IS NOT NULL AND "Number_of_Casualties" IS NOT NULL AND "Date" IS NOT NULL AND "Day_of_Week" IS NOT NULL AND "Time" IS NOT NULL AND "Local_Authority_District" IS NOT NULL AND "Local_Authority_Highway" IS NOT NULL AND "First_Road_Class" IS NOT NULL AND "First_Road_Number" IS NOT NULL AND "Road_Type" IS NOT NULL AND "Speed_limit" IS NOT NULL AND "Junction_Detail" IS NOT NULL AND "Junction_Control" IS NOT NULL AND "Second_Road_Class" IS NOT NULL AND "Second_Road_Number" IS NOT NULL AND "Pedestrian_Crossing_Human_Control" IS NOT NULL AND "Pedestrian_Crossing_Physical_Facilities" IS NOT NULL AND "Light_Conditions" IS NOT NULL AND "Weather_Conditions" IS NOT NULL AND "Road_Surface_Conditions" IS NOT NULL AND "Special_Conditions_at_Site" IS NOT NULL AND "Carriageway_Hazards" IS NOT NULL AND "Urban_or_Rural_Area" IS NOT NULL AND "Did_Police_Officer_Attend_Scene_of_Accident" IS NOT NULL AND "LSOA_of_Accident_Location" IS NOT NULL),
c AS (SELECT * FROM casualties WHERE "Accident_Index" IS NOT NULL AND "Vehicle_Reference" IS NOT NULL AND "Casualty_Reference" IS NOT NULL AND "Casualty_Class" IS NOT NULL AND "Sex_of_Casualty" IS NOT NULL AND "Age_of_Casualty" IS NOT NULL AND "Age_Band_of_Casualty" IS NOT NULL AND "Casualty_Severity" IS NOT NULL AND "Pedestrian_Location" IS NOT NULL AND "Pedestrian_Movement" IS NOT NULL AND "Car_Passenger" IS NOT NULL AND "Bus_or_Coach_Passenger" IS NOT NULL AND "Pedestrian_Road_Maintenance_Worker" IS NOT NULL AND "Casualty_Type" IS NOT NULL AND "Casualty_Home_Area_Type" IS NOT NULL),
v AS (SELECT * FROM vehicles WHERE "Accident_Index" IS NOT NULL AND "Vehicle_Reference" IS NOT NULL AND "Vehicle_Type" IS NOT NULL AND "Towing_and_Articulation" IS NOT NULL AND "Vehicle_Manoeuvre" IS NOT NULL AND "Vehicle_Location_Restricted_Lane" IS NOT NULL AND "Junction_Location" IS NOT NULL AND "Skidding_and_Overturning" IS NOT NULL AND "Hit_Object_in_Carriageway" IS NOT NULL AND "Vehicle_Leaving_Carriageway" IS NOT NULL AND "Hit_Object_off_Carriageway" IS NOT NULL AND "First_Point_of_Impact" IS NOT NULL AND "Was_Vehicle_Left_Hand_Drive" IS NOT NULL AND "Journey_Purpose_of_Driver" IS NOT NULL AND "Sex_of_Driver" IS NOT NULL AND "Age_of_Driver" IS NOT NULL AND "Age_Band_of_Driver" IS NOT NULL AND "Engine_Capacity_CC" IS NOT NULL AND "Propulsion_Code" IS NOT NULL AND "Age_of_Vehicle" IS NOT NULL AND "Driver_IMD_Decile" IS NOT NULL AND "Driver_Home_Area_Type" IS NOT NULL AND "Vehicle_Make_Model" IS NOT NULL),
m AS (
  SELECT a.*,
         c.* EXCLUDE (Accident_Index, Vehicle_Reference), c.Vehicle_Reference AS Vehicle_Reference_casualties,
         v.* EXCLUDE (Accident_Index, Vehicle_Reference), v.Vehicle_Reference AS Vehicle_Reference_vehicles,
         CAST(CASE WHEN c.Casualty_Severity = 3 THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM a JOIN c ON a.Accident_Index = c.Accident_Index JOIN v ON a.Accident_Index = v.Accident_Index
),
s AS (
  SELECT *, CAST(('0x' || substr(md5('sample:42:' || Accident_Index || ':' || Casualty_Reference || ':' || Vehicle_Reference_vehicles), 1, 8)) AS BIGINT) / 4294967296.0 AS sample_u
  FROM m
),
kept AS (SELECT * FROM s WHERE (label = 1 AND sample_u < 0.9) OR (label = 0 AND sample_u < 0.1)),
p AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('split:42:' || Accident_Index), 1, 8)) AS BIGINT) / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS part
  FROM kept
),
t AS (SELECT * FROM p WHERE part = 'train'),
e AS (SELECT * FROM p WHERE part = 'test'),
st AS (SELECT avg(CAST("Location_Easting_OSGR" AS DOUBLE)) AS m0, stddev_samp(CAST("Location_Easting_OSGR" AS DOUBLE)) AS s0,
       avg(CAST("Location_Northing_OSGR" AS DOUBLE)) AS m1, stddev_samp(CAST("Location_Northing_OSGR" AS DOUBLE)) AS s1,
       avg(CAST("Longitude" AS DOUBLE)) AS m2, stddev_samp(CAST("Longitude" AS DOUBLE)) AS s2,
       avg(CAST("Latitude" AS DOUBLE)) AS m3, stddev_samp(CAST("Latitude" AS DOUBLE)) AS s3,
       avg(CAST("Police_Force" AS DOUBLE)) AS m4, stddev_samp(CAST("Police_Force" AS DOUBLE)) AS s4,
       avg(CAST("Number_of_Vehicles" AS DOUBLE)) AS m5, stddev_samp(CAST("Number_of_Vehicles" AS DOUBLE)) AS s5,
       avg(CAST("Number_of_Casualties" AS DOUBLE)) AS m6, stddev_samp(CAST("Number_of_Casualties" AS DOUBLE)) AS s6,
       avg(CAST("Day_of_Week" AS DOUBLE)) AS m7, stddev_samp(CAST("Day_of_Week" AS DOUBLE)) AS s7,
       avg(CAST("Local_Authority_District" AS DOUBLE)) AS m8, stddev_samp(CAST("Local_Authority_District" AS DOUBLE)) AS s8,
       avg(CAST("First_Road_Class" AS DOUBLE)) AS m9, stddev_samp(CAST("First_Road_Class" AS DOUBLE)) AS s9,
       avg(CAST("First_Road_Number" AS DOUBLE)) AS m10, stddev_samp(CAST("First_Road_Number" AS DOUBLE)) AS s10,
       avg(CAST("Road_Type" AS DOUBLE)) AS m11, stddev_samp(CAST("Road_Type" AS DOUBLE)) AS s11,
       avg(CAST("Speed_limit" AS DOUBLE)) AS m12, stddev_samp(CAST("Speed_limit" AS DOUBLE)) AS s12,
       avg(CAST("Junction_Detail" AS DOUBLE)) AS m13, stddev_samp(CAST("Junction_Detail" AS DOUBLE)) AS s13,
       avg(CAST("Junction_Control" AS DOUBLE)) AS m14, stddev_samp(CAST("Junction_Control" AS DOUBLE)) AS s14,
       avg(CAST("Second_Road_Class" AS DOUBLE)) AS m15, stddev_samp(CAST("Second_Road_Class" AS DOUBLE)) AS s15,
       avg(CAST("Second_Road_Number" AS DOUBLE)) AS m16, stddev_samp(CAST("Second_Road_Number" AS DOUBLE)) AS s16,
       avg(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS m17, stddev_samp(CAST("Pedestrian_Crossing_Human_Control" AS DOUBLE)) AS s17,
       avg(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS m18, stddev_samp(CAST("Pedestrian_Crossing_Physical_Facilities" AS DOUBLE)) AS s18,
       avg(CAST("Light_Conditions" AS DOUBLE)) AS m19, stddev_samp(CAST("Light_Conditions" AS DOUBLE)) AS s19,
       avg(CAST("Weather_Conditions" AS DOUBLE)) AS m20, stddev_samp(CAST("Weather_Conditions" AS DOUBLE)) AS s20,
       avg(CAST("Road_Surface_Conditions" AS DOUBLE)) AS m21, stddev_samp(CAST("Road_Surface_Conditions" AS DOUBLE)) AS s21,
       avg(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS m22, stddev_samp(CAST("Special_Conditions_at_Site" AS DOUBLE)) AS s22,
       avg(CAST("Carriageway_Hazards" AS DOUBLE)) AS m23, stddev_samp(CAST("Carriageway_Hazards" AS DOUBLE)) AS s23,
       avg(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS m24, stddev_samp(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS s24,
       avg(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS m25, stddev_samp(CAST("Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE)) AS s25,
       avg(CAST("Casualty_Reference" AS DOUBLE)) AS m26, stddev_samp(CAST("Casualty_Reference" AS DOUBLE)) AS s26,
       avg(CAST("Casualty_Class" AS DOUBLE)) AS m27, stddev_samp(CAST("Casualty_Class" AS DOUBLE)) AS s27,
       avg(CAST("Sex_of_Casualty" AS DOUBLE)) AS m28, stddev_samp(CAST("Sex_of_Casualty" AS DOUBLE)) AS s28,
       avg(CAST("Age_of_Casualty" AS DOUBLE)) AS m29, stddev_samp(CAST("Age_of_Casualty" AS DOUBLE)) AS s29,
       avg(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS m30, stddev_samp(CAST("Age_Band_of_Casualty" AS DOUBLE)) AS s30,
       avg(CAST("Accident_Severity" AS DOUBLE)) AS m31, stddev_samp(CAST("Accident_Severity" AS DOUBLE)) AS s31,
       avg(CAST("Pedestrian_Location" AS DOUBLE)) AS m32, stddev_samp(CAST("Pedestrian_Location" AS DOUBLE)) AS s32,
       avg(CAST("Pedestrian_Movement" AS DOUBLE)) AS m33, stddev_samp(CAST("Pedestrian_Movement" AS DOUBLE)) AS s33,
       avg(CAST("Car_Passenger" AS DOUBLE)) AS m34, stddev_samp(CAST("Car_Passenger" AS DOUBLE)) AS s34,
       avg(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS m35, stddev_samp(CAST("Bus_or_Coach_Passenger" AS DOUBLE)) AS s35,
       avg(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS m36, stddev_samp(CAST("Pedestrian_Road_Maintenance_Worker" AS DOUBLE)) AS s36,
       avg(CAST("Casualty_Type" AS DOUBLE)) AS m37, stddev_samp(CAST("Casualty_Type" AS DOUBLE)) AS s37,
       avg(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS m38, stddev_samp(CAST("Casualty_Home_Area_Type" AS DOUBLE)) AS s38,
       avg(CAST("Vehicle_Type" AS DOUBLE)) AS m39, stddev_samp(CAST("Vehicle_Type" AS DOUBLE)) AS s39,
       avg(CAST("Towing_and_Articulation" AS DOUBLE)) AS m40, stddev_samp(CAST("Towing_and_Articulation" AS DOUBLE)) AS s40,
       avg(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS m41, stddev_samp(CAST("Vehicle_Manoeuvre" AS DOUBLE)) AS s41,
       avg(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS m42, stddev_samp(CAST("Vehicle_Location_Restricted_Lane" AS DOUBLE)) AS s42,
       avg(CAST("Junction_Location" AS DOUBLE)) AS m43, stddev_samp(CAST("Junction_Location" AS DOUBLE)) AS s43,
       avg(CAST("Skidding_and_Overturning" AS DOUBLE)) AS m44, stddev_samp(CAST("Skidding_and_Overturning" AS DOUBLE)) AS s44,
       avg(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS m45, stddev_samp(CAST("Hit_Object_in_Carriageway" AS DOUBLE)) AS s45,
       avg(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS m46, stddev_samp(CAST("Vehicle_Leaving_Carriageway" AS DOUBLE)) AS s46,
       avg(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS m47, stddev_samp(CAST("Hit_Object_off_Carriageway" AS DOUBLE)) AS s47,
       avg(CAST("First_Point_of_Impact" AS DOUBLE)) AS m48, stddev_samp(CAST("First_Point_of_Impact" AS DOUBLE)) AS s48,
       avg(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS m49, stddev_samp(CAST("Was_Vehicle_Left_Hand_Drive" AS DOUBLE)) AS s49,
       avg(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS m50, stddev_samp(CAST("Journey_Purpose_of_Driver" AS DOUBLE)) AS s50,
       avg(CAST("Sex_of_Driver" AS DOUBLE)) AS m51, stddev_samp(CAST("Sex_of_Driver" AS DOUBLE)) AS s51,
       avg(CAST("Age_of_Driver" AS DOUBLE)) AS m52, stddev_samp(CAST("Age_of_Driver" AS DOUBLE)) AS s52,
       avg(CAST("Age_Band_of_Driver" AS DOUBLE)) AS m53, stddev_samp(CAST("Age_Band_of_Driver" AS DOUBLE)) AS s53,
       avg(CAST("Engine_Capacity_CC" AS DOUBLE)) AS m54, stddev_samp(CAST("Engine_Capacity_CC" AS DOUBLE)) AS s54,
       avg(CAST("Propulsion_Code" AS DOUBLE)) AS m55, stddev_samp(CAST("Propulsion_Code" AS DOUBLE)) AS s55,
       avg(CAST("Age_of_Vehicle" AS DOUBLE)) AS m56, stddev_samp(CAST("Age_of_Vehicle" AS DOUBLE)) AS s56,
       avg(CAST("Driver_IMD_Decile" AS DOUBLE)) AS m57, stddev_samp(CAST("Driver_IMD_Decile" AS DOUBLE)) AS s57,
       avg(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS m58, stddev_samp(CAST("Driver_Home_Area_Type" AS DOUBLE)) AS s58 FROM t)
SELECT e.Accident_Index, e.Casualty_Reference, e.Vehicle_Reference_vehicles, e.label, [CASE WHEN st.s0 IS NULL OR st.s0 = 0 THEN 0.0 ELSE (CAST(e."Location_Easting_OSGR" AS DOUBLE) - st.m0) / st.s0 END, CASE WHEN st.s1 IS NULL OR st.s1 = 0 THEN 0.0 ELSE (CAST(e."Location_Northing_OSGR" AS DOUBLE) - st.m1) / st.s1 END, CASE WHEN st.s2 IS NULL OR st.s2 = 0 THEN 0.0 ELSE (CAST(e."Longitude" AS DOUBLE) - st.m2) / st.s2 END, CASE WHEN st.s3 IS NULL OR st.s3 = 0 THEN 0.0 ELSE (CAST(e."Latitude" AS DOUBLE) - st.m3) / st.s3 END, CASE WHEN st.s4 IS NULL OR st.s4 = 0 THEN 0.0 ELSE (CAST(e."Police_Force" AS DOUBLE) - st.m4) / st.s4 END, CASE WHEN st.s5 IS NULL OR st.s5 = 0 THEN 0.0 ELSE (CAST(e."Number_of_Vehicles" AS DOUBLE) - st.m5) / st.s5 END, CASE WHEN st.s6 IS NULL OR st.s6 = 0 THEN 0.0 ELSE (CAST(e."Number_of_Casualties" AS DOUBLE) - st.m6) / st.s6 END, CASE WHEN st.s7 IS NULL OR st.s7 = 0 THEN 0.0 ELSE (CAST(e."Day_of_Week" AS DOUBLE) - st.m7) / st.s7 END, CASE WHEN st.s8 IS NULL OR st.s8 = 0 THEN 0.0 ELSE (CAST(e."Local_Authority_District" AS DOUBLE) - st.m8) / st.s8 END, CASE WHEN st.s9 IS NULL OR st.s9 = 0 THEN 0.0 ELSE (CAST(e."First_Road_Class" AS DOUBLE) - st.m9) / st.s9 END, CASE WHEN st.s10 IS NULL OR st.s10 = 0 THEN 0.0 ELSE (CAST(e."First_Road_Number" AS DOUBLE) - st.m10) / st.s10 END, CASE WHEN st.s11 IS NULL OR st.s11 = 0 THEN 0.0 ELSE (CAST(e."Road_Type" AS DOUBLE) - st.m11) / st.s11 END, CASE WHEN st.s12 IS NULL OR st.s12 = 0 THEN 0.0 ELSE (CAST(e."Speed_limit" AS DOUBLE) - st.m12) / st.s12 END, CASE WHEN st.s13 IS NULL OR st.s13 = 0 THEN 0.0 ELSE (CAST(e."Junction_Detail" AS DOUBLE) - st.m13) / st.s13 END, CASE WHEN st.s14 IS NULL OR st.s14 = 0 THEN 0.0 ELSE (CAST(e."Junction_Control" AS DOUBLE) - st.m14) / st.s14 END, CASE WHEN st.s15 IS NULL OR st.s15 = 0 THEN 0.0 ELSE (CAST(e."Second_Road_Class" AS DOUBLE) - st.m15) / st.s15 END, CASE WHEN st.s16 IS NULL OR st.s16 = 0 THEN 0.0 ELSE (CAST(e."Second_Road_Number" AS DOUBLE) - st.m16) / st.s16 END, CASE WHEN st.s17 IS NULL OR st.s17 = 0 THEN 0.0 ELSE (CAST(e."Pedestrian_Crossing_Human_Control" AS DOUBLE) - st.m17) / st.s17 END, CASE WHEN st.s18 IS NULL OR st.s18 = 0 THEN 0.0 ELSE (CAST(e."Pedestrian_Crossing_Physical_Facilities" AS DOUBLE) - st.m18) / st.s18 END, CASE WHEN st.s19 IS NULL OR st.s19 = 0 THEN 0.0 ELSE (CAST(e."Light_Conditions" AS DOUBLE) - st.m19) / st.s19 END, CASE WHEN st.s20 IS NULL OR st.s20 = 0 THEN 0.0 ELSE (CAST(e."Weather_Conditions" AS DOUBLE) - st.m20) / st.s20 END, CASE WHEN st.s21 IS NULL OR st.s21 = 0 THEN 0.0 ELSE (CAST(e."Road_Surface_Conditions" AS DOUBLE) - st.m21) / st.s21 END, CASE WHEN st.s22 IS NULL OR st.s22 = 0 THEN 0.0 ELSE (CAST(e."Special_Conditions_at_Site" AS DOUBLE) - st.m22) / st.s22 END, CASE WHEN st.s23 IS NULL OR st.s23 = 0 THEN 0.0 ELSE (CAST(e."Carriageway_Hazards" AS DOUBLE) - st.m23) / st.s23 END, CASE WHEN st.s24 IS NULL OR st.s24 = 0 THEN 0.0 ELSE (CAST(e."Urban_or_Rural_Area" AS DOUBLE) - st.m24) / st.s24 END, CASE WHEN st.s25 IS NULL OR st.s25 = 0 THEN 0.0 ELSE (CAST(e."Did_Police_Officer_Attend_Scene_of_Accident" AS DOUBLE) - st.m25) / st.s25 END, CASE WHEN st.s26 IS NULL OR st.s26 = 0 THEN 0.0 ELSE (CAST(e."Casualty_Reference" AS DOUBLE) - st.m26) / st.s26 END, CASE WHEN st.s27 IS NULL OR st.s27 = 0 THEN 0.0 ELSE (CAST(e."Casualty_Class" AS DOUBLE) - st.m27) / st.s27 END, CASE WHEN st.s28 IS NULL OR st.s28 = 0 THEN 0.0 ELSE (CAST(e."Sex_of_Casualty" AS DOUBLE) - st.m28) / st.s28 END, CASE WHEN st.s29 IS NULL OR st.s29 = 0 THEN 0.0 ELSE (CAST(e."Age_of_Casualty" AS DOUBLE) - st.m29) / st.s29 END, CASE WHEN st.s30 IS NULL OR st.s30 = 0 THEN 0.0 ELSE (CAST(e."Age_Band_of_Casualty" AS DOUBLE) - st.m30) / st.s30 END, CASE WHEN st.s31 IS NULL OR st.s31 = 0 THEN 0.0 ELSE (CAST(e."Accident_Severity" AS DOUBLE) - st.m31) / st.s31 END, CASE WHEN st.s32 IS NULL OR st.s32 = 0 THEN 0.0 ELSE (CAST(e."Pedestrian_Location" AS DOUBLE) - st.m32) / st.s32 END, CASE WHEN st.s33 IS NULL OR st.s33 = 0 THEN 0.0 ELSE (CAST(e."Pedestrian_Movement" AS DOUBLE) - st.m33) / st.s33 END, CASE WHEN st.s34 IS NULL OR st.s34 = 0 THEN 0.0 ELSE (CAST(e."Car_Passenger" AS DOUBLE) - st.m34) / st.s34 END, CASE WHEN st.s35 IS NULL OR st.s35 = 0 THEN 0.0 ELSE (CAST(e."Bus_or_Coach_Passenger" AS DOUBLE) - st.m35) / st.s35 END, CASE WHEN st.s36 IS NULL OR st.s36 = 0 THEN 0.0 ELSE (CAST(e."Pedestrian_Road_Maintenance_Worker" AS DOUBLE) - st.m36) / st.s36 END, CASE WHEN st.s37 IS NULL OR st.s37 = 0 THEN 0.0 ELSE (CAST(e."Casualty_Type" AS DOUBLE) - st.m37) / st.s37 END, CASE WHEN st.s38 IS NULL OR st.s38 = 0 THEN 0.0 ELSE (CAST(e."Casualty_Home_Area_Type" AS DOUBLE) - st.m38) / st.s38 END, CASE WHEN st.s39 IS NULL OR st.s39 = 0 THEN 0.0 ELSE (CAST(e."Vehicle_Type" AS DOUBLE) - st.m39) / st.s39 END, CASE WHEN st.s40 IS NULL OR st.s40 = 0 THEN 0.0 ELSE (CAST(e."Towing_and_Articulation" AS DOUBLE) - st.m40) / st.s40 END, CASE WHEN st.s41 IS NULL OR st.s41 = 0 THEN 0.0 ELSE (CAST(e."Vehicle_Manoeuvre" AS DOUBLE) - st.m41) / st.s41 END, CASE WHEN st.s42 IS NULL OR st.s42 = 0 THEN 0.0 ELSE (CAST(e."Vehicle_Location_Restricted_Lane" AS DOUBLE) - st.m42) / st.s42 END, CASE WHEN st.s43 IS NULL OR st.s43 = 0 THEN 0.0 ELSE (CAST(e."Junction_Location" AS DOUBLE) - st.m43) / st.s43 END, CASE WHEN st.s44 IS NULL OR st.s44 = 0 THEN 0.0 ELSE (CAST(e."Skidding_and_Overturning" AS DOUBLE) - st.m44) / st.s44 END, CASE WHEN st.s45 IS NULL OR st.s45 = 0 THEN 0.0 ELSE (CAST(e."Hit_Object_in_Carriageway" AS DOUBLE) - st.m45) / st.s45 END, CASE WHEN st.s46 IS NULL OR st.s46 = 0 THEN 0.0 ELSE (CAST(e."Vehicle_Leaving_Carriageway" AS DOUBLE) - st.m46) / st.s46 END, CASE WHEN st.s47 IS NULL OR st.s47 = 0 THEN 0.0 ELSE (CAST(e."Hit_Object_off_Carriageway" AS DOUBLE) - st.m47) / st.s47 END, CASE WHEN st.s48 IS NULL OR st.s48 = 0 THEN 0.0 ELSE (CAST(e."First_Point_of_Impact" AS DOUBLE) - st.m48) / st.s48 END, CASE WHEN st.s49 IS NULL OR st.s49 = 0 THEN 0.0 ELSE (CAST(e."Was_Vehicle_Left_Hand_Drive" AS DOUBLE) - st.m49) / st.s49 END, CASE WHEN st.s50 IS NULL OR st.s50 = 0 THEN 0.0 ELSE (CAST(e."Journey_Purpose_of_Driver" AS DOUBLE) - st.m50) / st.s50 END, CASE WHEN st.s51 IS NULL OR st.s51 = 0 THEN 0.0 ELSE (CAST(e."Sex_of_Driver" AS DOUBLE) - st.m51) / st.s51 END, CASE WHEN st.s52 IS NULL OR st.s52 = 0 THEN 0.0 ELSE (CAST(e."Age_of_Driver" AS DOUBLE) - st.m52) / st.s52 END, CASE WHEN st.s53 IS NULL OR st.s53 = 0 THEN 0.0 ELSE (CAST(e."Age_Band_of_Driver" AS DOUBLE) - st.m53) / st.s53 END, CASE WHEN st.s54 IS NULL OR st.s54 = 0 THEN 0.0 ELSE (CAST(e."Engine_Capacity_CC" AS DOUBLE) - st.m54) / st.s54 END, CASE WHEN st.s55 IS NULL OR st.s55 = 0 THEN 0.0 ELSE (CAST(e."Propulsion_Code" AS DOUBLE) - st.m55) / st.s55 END, CASE WHEN st.s56 IS NULL OR st.s56 = 0 THEN 0.0 ELSE (CAST(e."Age_of_Vehicle" AS DOUBLE) - st.m56) / st.s56 END, CASE WHEN st.s57 IS NULL OR st.s57 = 0 THEN 0.0 ELSE (CAST(e."Driver_IMD_Decile" AS DOUBLE) - st.m57) / st.s57 END, CASE WHEN st.s58 IS NULL OR st.s58 = 0 THEN 0.0 ELSE (CAST(e."Driver_Home_Area_Type" AS DOUBLE) - st.m58) / st.s58 END] AS scaled
FROM e, st
