"""Severity analytics: fatal-or-serious rates and counts by place, time, road and vehicle.

Pattern used throughout: accidents are taken once per key (their copies are identical),
child rows are pre-aggregated per accident key (and the value grouped on) before the
join, so a key holding a large share of the rows reaches the join as a few rows; the
final grouping is a small partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import fatal_or_serious, normalize_name, parse_dmy_date, parse_hhmm_hour, ratio
from roadlens.operators.cleaning import drop_incomplete, once_per_key
from roadlens.operators.ranking import top_k
from roadlens.schemas import ACCIDENTS, CASUALTIES, KEY, NATURAL_KEYS, SEVERITY, VEHICLES
from roadlens.sources import read_table, read_tables


def _accidents_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return once_per_key(read_table(spark, data_dir, ACCIDENTS).select(KEY, *columns), [KEY])


def _casualties_per_accident(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Casualty counts per accident key (and ``by``), non-null severities only."""
    cas = read_table(spark, data_dir, CASUALTIES).filter(F.col(SEVERITY).isNotNull())
    return cas.groupBy(KEY, *by).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(fatal_or_serious(SEVERITY)).alias("__fs")
    )


def _rate_by(joined: DataFrame, *by: str) -> DataFrame:
    return (
        joined.groupBy(*by)
        .agg(F.sum("__n").alias("casualties"), F.sum("__fs").alias("fatal_or_serious"))
        .withColumn("rate", ratio("fatal_or_serious", "casualties"))
    )


def severity_rate_by_police_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of casualties that are fatal or serious, per reporting police force."""
    acc = _accidents_once(spark, data_dir, "Police_Force")
    joined = _casualties_per_accident(spark, data_dir).join(acc, KEY)
    return _rate_by(joined, "Police_Force")


def severity_by_speed_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties and fatal-or-serious rate per (speed limit, urban or rural area)."""
    acc = _accidents_once(spark, data_dir, "Speed_limit", "Urban_or_Rural_Area")
    joined = _casualties_per_accident(spark, data_dir).join(acc, KEY)
    return _rate_by(joined, "Speed_limit", "Urban_or_Rural_Area")


def severity_by_conditions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and fatal-or-serious accidents by weather, surface and light, with subtotals.

    ``level`` is the number of grouped columns (3 = all three, 0 = grand total); a null
    code forms its own group and is told apart from a subtotal by the level.
    """
    cols = ["Weather_Conditions", "Road_Surface_Conditions", "Light_Conditions"]
    acc = _accidents_once(spark, data_dir, *cols, "Accident_Severity")
    rolled = acc.rollup(*cols).agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(fatal_or_serious("Accident_Severity")).alias("fatal_or_serious"),
    )
    level = (
        F.when(F.col("__gid") == 0, 3).when(F.col("__gid") == 1, 2).when(F.col("__gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), *cols, "accidents", "fatal_or_serious")


def monthly_casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties per calendar month of the accident date and per casualty severity.

    Casualties are counted per (accident key, severity) before the join, so an accident
    with a very large share of the casualties reaches the join as a few rows.
    """
    acc = once_per_key(read_table(spark, data_dir, ACCIDENTS).select(KEY, "Date"), [KEY]).select(
        KEY, F.date_format(parse_dmy_date("Date"), "yyyy-MM").alias("month")
    ).filter(F.col("month").isNotNull())
    cas = read_table(spark, data_dir, CASUALTIES).groupBy(KEY, SEVERITY).agg(F.count(F.lit(1)).alias("__n"))
    return cas.join(acc, KEY).groupBy("month", SEVERITY).agg(F.sum("__n").alias("casualties"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and fatal-or-serious accidents per (day of week, hour of day)."""
    acc = _accidents_once(spark, data_dir, "Day_of_Week", "Time", "Accident_Severity")
    return acc.groupBy("Day_of_Week", parse_hhmm_hour("Time").alias("hour")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(fatal_or_serious("Accident_Severity")).alias("fatal_or_serious"),
    )


def area_hotspots_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 small areas with the most fatal or serious casualties."""
    acc = _accidents_once(spark, data_dir, "LSOA_of_Accident_Location").filter(
        F.col("LSOA_of_Accident_Location").isNotNull()
    )
    cas = read_table(spark, data_dir, CASUALTIES).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(fatal_or_serious(SEVERITY)).alias("__fs")
    )
    per_area = cas.join(acc, KEY).groupBy(F.col("LSOA_of_Accident_Location").alias("area")).agg(
        F.sum("__fs").alias("fatal_or_serious"), F.sum("__n").alias("casualties")
    )
    ranked = top_k(per_area, 20, [F.col("fatal_or_serious").desc(), F.col("area")])
    return ranked.select("rank", "area", "fatal_or_serious", "casualties")


def grid_square_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and fatal-or-serious accidents per one-kilometre grid square."""
    acc = _accidents_once(
        spark, data_dir, "Location_Easting_OSGR", "Location_Northing_OSGR", "Accident_Severity"
    ).filter(F.col("Location_Easting_OSGR").isNotNull() & F.col("Location_Northing_OSGR").isNotNull())
    return acc.groupBy(
        F.floor(F.col("Location_Easting_OSGR") / 1000).cast("bigint").alias("square_e"),
        F.floor(F.col("Location_Northing_OSGR") / 1000).cast("bigint").alias("square_n"),
    ).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(fatal_or_serious("Accident_Severity")).alias("fatal_or_serious"),
    )


def make_model_severity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most involved make-models (spelling variants merged) and their severe share.

    Vehicles are counted per (accident key, name) before they are joined to their
    accident's severity, so an accident with a very large share of the vehicles reaches
    the join as a few rows; the per-name sums then have a map-side partial step, so the
    make-model that holds a large share of all vehicles is collapsed on each executor
    before the shuffle.
    """
    veh = read_table(spark, data_dir, VEHICLES).select(KEY, normalize_name("Vehicle_Make_Model").alias("name"))
    veh = veh.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    veh = veh.groupBy(KEY, "name").agg(F.count(F.lit(1)).alias("__n"))
    acc = _accidents_once(spark, data_dir, "Accident_Severity")
    severe = F.when(fatal_or_serious("Accident_Severity"), F.col("__n")).otherwise(F.lit(0))
    per_name = veh.join(acc, KEY, "left").groupBy("name").agg(
        F.sum("__n").alias("vehicles"), F.sum(severe).alias("in_fatal_or_serious")
    )
    ranked = top_k(per_name, 25, [F.col("vehicles").desc(), F.col("name")])
    return ranked.select("rank", "name", "vehicles", "in_fatal_or_serious")


def casualty_pairs(tables: dict[str, DataFrame]) -> DataFrame:
    """Each casualty joined to its own vehicle and its accident (cleaned tables).

    The result is one row per casualty and vehicle, so nothing is pre-aggregated; both
    joins take their inputs straight from a shuffle (the second re-partitions the pairs
    on the accident key alone), which lets adaptive skew-join splitting divide a hot key.
    """
    cas = tables[CASUALTIES]
    veh = tables[VEHICLES]
    acc = tables[ACCIDENTS]
    pairs = cas.join(veh, [KEY, "Vehicle_Reference"])
    return pairs.join(acc, KEY)


def casualty_vehicle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty to own vehicle and accident, so no casualty is over-weighted."""
    tables = {n: drop_incomplete(df) for n, df in read_tables(spark, data_dir).items()}
    pairs = casualty_pairs(tables)
    return pairs.select(
        KEY, "Casualty_Reference", "Vehicle_Reference", SEVERITY,
        F.when(F.col(SEVERITY) == 3, 0).otherwise(1).cast("int").alias("label"),
        "Vehicle_Type", "Age_of_Driver", "Speed_limit",
    )


def driver_age_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal-or-serious rate of injured drivers and riders by the driver's age band."""
    tables = {n: drop_incomplete(df) for n, df in read_tables(spark, data_dir).items()}
    drivers = casualty_pairs(tables).filter(F.col("Casualty_Class") == 1)
    return (
        drivers.groupBy("Age_Band_of_Driver")
        .agg(F.count(F.lit(1)).alias("casualties"), F.count_if(fatal_or_serious(SEVERITY)).alias("fatal_or_serious"))
        .withColumn("rate", ratio("fatal_or_serious", "casualties"))
    )


def accident_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined casualties per (accident severity, casualty severity): the label leak.

    Both cleaned tables are counted per (key, severity) before the join, so a key with a
    very large share of the rows reaches the join as a few rows; a pair of counts a and c
    stands for a x c joined rows. The final sum is a partial aggregate over at most a
    handful of severity pairs.
    """
    acc = drop_incomplete(read_table(spark, data_dir, ACCIDENTS)).groupBy(KEY, "Accident_Severity").agg(
        F.count(F.lit(1)).alias("__a")
    )
    cas = drop_incomplete(read_table(spark, data_dir, CASUALTIES)).groupBy(KEY, SEVERITY).agg(
        F.count(F.lit(1)).alias("__c")
    )
    return acc.join(cas, KEY).groupBy("Accident_Severity", SEVERITY).agg(
        F.sum(F.col("__a") * F.col("__c")).alias("row_count")
    )


def approx_distinct_areas_by_force(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct small areas per police force (about 1% error)."""
    acc = read_table(spark, data_dir, ACCIDENTS)
    return acc.groupBy("Police_Force").agg(
        F.approx_count_distinct("LSOA_of_Accident_Location", rsd=rsd).cast("bigint").alias("areas")
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_driver_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate driver-age deciles and quartiles per vehicle type (rank error 1/accuracy)."""
    veh = read_table(spark, data_dir, VEHICLES).filter(
        F.col("Age_of_Driver").isNotNull() & (F.col("Age_of_Driver") != -1)
    )
    per_type = veh.groupBy("Vehicle_Type").agg(
        F.percentile_approx("Age_of_Driver", QUANTILES, accuracy).alias("__ages"),
        F.count(F.lit(1)).alias("n_ages"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return per_type.select(
        "Vehicle_Type",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("__ages").alias("age"))).alias("__i", "__qa"),
        "n_ages",
    ).select("Vehicle_Type", F.col("__qa.q").alias("q"), F.col("__qa.age").cast("int").alias("age"), "n_ages")


def approx_heavy_make_models(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Make-models that each account for at least ``min_share`` of named vehicles.

    Names are counted with a partial aggregate (each executor ships one count per name
    it saw), so the shares are exact and well inside the stated error.
    """
    veh = read_table(spark, data_dir, VEHICLES).select(normalize_name("Vehicle_Make_Model").alias("name"))
    veh = veh.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    counts = veh.groupBy("name").agg(F.count(F.lit(1)).alias("__n"))
    total = veh.count()
    shares = counts.withColumn("share", F.col("__n") / F.lit(float(max(total, 1))))
    return shares.filter(F.col("share") >= min_share).select("name", "share")


def casualty_severity_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal-or-serious rate of casualties by the type of their own vehicle.

    Uses the casualty-to-own-vehicle join of the cleaned tables, each taken once per natural
    key, so a casualty counts once: neither vehicles of the accident nor repeated rows add to it.
    """
    tables = {
        n: once_per_key(drop_incomplete(df), NATURAL_KEYS[n]) for n, df in read_tables(spark, data_dir).items()
    }
    return (
        casualty_pairs(tables)
        .groupBy("Vehicle_Type")
        .agg(F.count(F.lit(1)).alias("casualties"), F.count_if(fatal_or_serious(SEVERITY)).alias("fatal_or_serious"))
        .withColumn("rate", ratio("fatal_or_serious", "casualties"))
    )


def monthly_severity_rate_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties and fatal-or-serious rate per (police force, month of the accident date).

    Casualties with a known severity are pre-aggregated per accident, joined to the
    accident (once per key, readable dates only) and summed per force and month.
    """
    acc = once_per_key(read_table(spark, data_dir, ACCIDENTS).select(KEY, "Police_Force", "Date"), [KEY]).select(
        KEY, "Police_Force", F.date_format(parse_dmy_date("Date"), "yyyy-MM").alias("month")
    ).filter(F.col("month").isNotNull())
    joined = _casualties_per_accident(spark, data_dir).join(acc, KEY)
    return _rate_by(joined, "Police_Force", "month")
