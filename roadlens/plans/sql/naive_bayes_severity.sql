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
n AS (SELECT count(*) AS n FROM t),
cls AS (SELECT label, count(*) AS nc, sum(CAST("Number_of_Vehicles" AS DOUBLE)) AS s0, sum(CAST("Number_of_Casualties" AS DOUBLE)) AS s1, sum(CAST("Speed_limit" AS DOUBLE)) AS s2, sum(CAST("Light_Conditions" AS DOUBLE)) AS s3, sum(CAST("Urban_or_Rural_Area" AS DOUBLE)) AS s4, sum(CAST("Casualty_Class" AS DOUBLE)) AS s5, sum(CAST("Vehicle_Type" AS DOUBLE)) AS s6, sum(CAST("Day_of_Week" AS DOUBLE)) AS s7 FROM t GROUP BY label),
params AS (SELECT label, ln((nc + 1) / ((SELECT n FROM n) + 2.0)) AS prior, ln((s0 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w0, ln((s1 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w1, ln((s2 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w2, ln((s3 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w3, ln((s4 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w4, ln((s5 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w5, ln((s6 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w6, ln((s7 + 1) / ((s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7) + 8)) AS w7 FROM cls),
p0 AS (SELECT * FROM params WHERE label = 0),
p1 AS (SELECT * FROM params WHERE label = 1)
SELECT e.Accident_Index, e.Casualty_Reference, e.Vehicle_Reference_vehicles, e.label,
       CASE WHEN p1.prior + CAST(e."Number_of_Vehicles" AS DOUBLE) * p1.w0 + CAST(e."Number_of_Casualties" AS DOUBLE) * p1.w1 + CAST(e."Speed_limit" AS DOUBLE) * p1.w2 + CAST(e."Light_Conditions" AS DOUBLE) * p1.w3 + CAST(e."Urban_or_Rural_Area" AS DOUBLE) * p1.w4 + CAST(e."Casualty_Class" AS DOUBLE) * p1.w5 + CAST(e."Vehicle_Type" AS DOUBLE) * p1.w6 + CAST(e."Day_of_Week" AS DOUBLE) * p1.w7 > p0.prior + CAST(e."Number_of_Vehicles" AS DOUBLE) * p0.w0 + CAST(e."Number_of_Casualties" AS DOUBLE) * p0.w1 + CAST(e."Speed_limit" AS DOUBLE) * p0.w2 + CAST(e."Light_Conditions" AS DOUBLE) * p0.w3 + CAST(e."Urban_or_Rural_Area" AS DOUBLE) * p0.w4 + CAST(e."Casualty_Class" AS DOUBLE) * p0.w5 + CAST(e."Vehicle_Type" AS DOUBLE) * p0.w6 + CAST(e."Day_of_Week" AS DOUBLE) * p0.w7 THEN 1.0 ELSE 0.0 END AS prediction
FROM e, p0, p1
