"""Column names, explicit schemas and feature lists of the three road-accident tables.

Every operator in the library takes column names as parameters; the names here are the
defaults for the accident, casualty and vehicle report tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "Accident_Index"

ACCIDENTS = "accidents"
CASUALTIES = "casualties"
VEHICLES = "vehicles"
TABLES = (ACCIDENTS, CASUALTIES, VEHICLES)

# Explicit schemas of the three exports, in column order. Keys and area codes are text:
# a value such as 2015E10001 must never be read as a number.
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()

ACCIDENTS_COLUMNS = [
    ("Accident_Index", _S),
    ("Location_Easting_OSGR", _I),
    ("Location_Northing_OSGR", _I),
    ("Longitude", _D),
    ("Latitude", _D),
    ("Police_Force", _I),
    ("Accident_Severity", _I),
    ("Number_of_Vehicles", _I),
    ("Number_of_Casualties", _I),
    ("Date", _S),
    ("Day_of_Week", _I),
    ("Time", _S),
    ("Local_Authority_District", _I),
    ("Local_Authority_Highway", _S),
    ("First_Road_Class", _I),
    ("First_Road_Number", _I),
    ("Road_Type", _I),
    ("Speed_limit", _I),
    ("Junction_Detail", _I),
    ("Junction_Control", _I),
    ("Second_Road_Class", _I),
    ("Second_Road_Number", _I),
    ("Pedestrian_Crossing_Human_Control", _I),
    ("Pedestrian_Crossing_Physical_Facilities", _I),
    ("Light_Conditions", _I),
    ("Weather_Conditions", _I),
    ("Road_Surface_Conditions", _I),
    ("Special_Conditions_at_Site", _I),
    ("Carriageway_Hazards", _I),
    ("Urban_or_Rural_Area", _I),
    ("Did_Police_Officer_Attend_Scene_of_Accident", _I),
    ("LSOA_of_Accident_Location", _S),
]

CASUALTIES_COLUMNS = [
    ("Accident_Index", _S),
    ("Vehicle_Reference", _I),
    ("Casualty_Reference", _I),
    ("Casualty_Class", _I),
    ("Sex_of_Casualty", _I),
    ("Age_of_Casualty", _I),
    ("Age_Band_of_Casualty", _I),
    ("Casualty_Severity", _I),
    ("Pedestrian_Location", _I),
    ("Pedestrian_Movement", _I),
    ("Car_Passenger", _I),
    ("Bus_or_Coach_Passenger", _I),
    ("Pedestrian_Road_Maintenance_Worker", _I),
    ("Casualty_Type", _I),
    ("Casualty_Home_Area_Type", _I),
]

VEHICLES_COLUMNS = [
    ("Accident_Index", _S),
    ("Vehicle_Reference", _I),
    ("Vehicle_Type", _I),
    ("Towing_and_Articulation", _I),
    ("Vehicle_Manoeuvre", _I),
    ("Vehicle_Location_Restricted_Lane", _I),
    ("Junction_Location", _I),
    ("Skidding_and_Overturning", _I),
    ("Hit_Object_in_Carriageway", _I),
    ("Vehicle_Leaving_Carriageway", _I),
    ("Hit_Object_off_Carriageway", _I),
    ("First_Point_of_Impact", _I),
    ("Was_Vehicle_Left_Hand_Drive", _I),
    ("Journey_Purpose_of_Driver", _I),
    ("Sex_of_Driver", _I),
    ("Age_of_Driver", _I),
    ("Age_Band_of_Driver", _I),
    ("Engine_Capacity_CC", _I),
    ("Propulsion_Code", _I),
    ("Age_of_Vehicle", _I),
    ("Driver_IMD_Decile", _I),
    ("Driver_Home_Area_Type", _I),
    ("Vehicle_Make_Model", _S),
]


def _struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


SCHEMAS = {
    ACCIDENTS: _struct(ACCIDENTS_COLUMNS),
    CASUALTIES: _struct(CASUALTIES_COLUMNS),
    VEHICLES: _struct(VEHICLES_COLUMNS),
}

# Natural key of each table: the accident key, plus the child reference for children.
NATURAL_KEYS = {
    ACCIDENTS: (KEY,),
    CASUALTIES: (KEY, "Casualty_Reference"),
    VEHICLES: (KEY, "Vehicle_Reference"),
}

# The per-row reference reported for incomplete child rows.
CHILD_REFERENCE = {ACCIDENTS: None, CASUALTIES: "Casualty_Reference", VEHICLES: "Vehicle_Reference"}

# The 59 model features, in feature-vector order: positions 0-25 come from accidents,
# 26-38 from casualties (with Accident_Severity at 31), 39-58 from vehicles.
FEATURES = [
    "Location_Easting_OSGR", "Location_Northing_OSGR", "Longitude", "Latitude", "Police_Force",
    "Number_of_Vehicles", "Number_of_Casualties", "Day_of_Week", "Local_Authority_District",
    "First_Road_Class", "First_Road_Number", "Road_Type", "Speed_limit", "Junction_Detail",
    "Junction_Control", "Second_Road_Class", "Second_Road_Number", "Pedestrian_Crossing_Human_Control",
    "Pedestrian_Crossing_Physical_Facilities", "Light_Conditions", "Weather_Conditions",
    "Road_Surface_Conditions",
    "Special_Conditions_at_Site", "Carriageway_Hazards", "Urban_or_Rural_Area",
    "Did_Police_Officer_Attend_Scene_of_Accident",
    "Casualty_Reference", "Casualty_Class", "Sex_of_Casualty",
    "Age_of_Casualty", "Age_Band_of_Casualty", "Accident_Severity", "Pedestrian_Location",
    "Pedestrian_Movement",
    "Car_Passenger", "Bus_or_Coach_Passenger", "Pedestrian_Road_Maintenance_Worker", "Casualty_Type",
    "Casualty_Home_Area_Type",
    "Vehicle_Type", "Towing_and_Articulation", "Vehicle_Manoeuvre", "Vehicle_Location_Restricted_Lane",
    "Junction_Location",
    "Skidding_and_Overturning", "Hit_Object_in_Carriageway", "Vehicle_Leaving_Carriageway",
    "Hit_Object_off_Carriageway",
    "First_Point_of_Impact", "Was_Vehicle_Left_Hand_Drive", "Journey_Purpose_of_Driver", "Sex_of_Driver",
    "Age_of_Driver",
    "Age_Band_of_Driver", "Engine_Capacity_CC", "Propulsion_Code", "Age_of_Vehicle", "Driver_IMD_Decile",
    "Driver_Home_Area_Type",
]

# Eight count and code features that are never negative, for multinomial naive Bayes.
NON_NEGATIVE_FEATURES = [
    "Number_of_Vehicles", "Number_of_Casualties", "Speed_limit", "Light_Conditions",
    "Urban_or_Rural_Area", "Casualty_Class", "Vehicle_Type", "Day_of_Week",
]

# Integer columns that hold measurements, counts, references or large code lists rather
# than short category codes; every other integer column is a coded category.
NOT_CODED = {
    "Location_Easting_OSGR", "Location_Northing_OSGR", "First_Road_Number", "Second_Road_Number",
    "Local_Authority_District", "Age_of_Casualty", "Age_of_Driver", "Engine_Capacity_CC",
    "Age_of_Vehicle", "Casualty_Reference", "Vehicle_Reference",
}

# Columns of the wide modelling table that exist in both child tables and so carry a
# table suffix there.
LABEL = "label"
SEVERITY = "Casualty_Severity"
AREA_CODES = {"Local_Authority_Highway": "LAH_num", "LSOA_of_Accident_Location": "LoAL_num"}

# Identifying columns of a modelling-table row, reported next to predictions.
ROW_ID = [KEY, "Casualty_Reference", "Vehicle_Reference_vehicles"]


def coded_columns(table: str) -> list[str]:
    """Integer columns of a table that hold category codes."""
    columns = {ACCIDENTS: ACCIDENTS_COLUMNS, CASUALTIES: CASUALTIES_COLUMNS, VEHICLES: VEHICLES_COLUMNS}[table]
    return [name for name, dtype in columns if isinstance(dtype, T.IntegerType) and name not in NOT_CODED]
