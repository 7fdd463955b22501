"""Combinations of coded values that go with a higher rate of some outcome than any of their parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.sources import stored


def rising_patterns(df: DataFrame, columns: Sequence[str], outcome: Column, min_percent: int) -> DataFrame:
    """Patterns that raise the rate of ``outcome`` above that of all rows and of every smaller pattern in them.

    A pattern gives a value to one or more of ``columns`` and covers the rows that have all of
    them; null is no value. Only patterns that cover at least ``min_percent`` of all rows count.
    Returns the columns (null where the pattern has no value), size, covered, hits and the
    totals all_covered and all_hits.

    Rows are counted per combination of values before any pattern is formed. A value too rare
    for a pattern of its own can't be in a larger one and is blanked, which leaves few
    combinations. At most 100 / ``min_percent`` patterns for each set of columns are common
    enough to be compared, however many rows there are.
    """
    counts = [F.sum("covered").alias("covered"), F.sum("hits").alias("hits")]
    hit = F.coalesce(outcome, F.lit(False)).cast("long")
    combined = df.select(*columns, F.lit(1).cast("long").alias("covered"), hit.alias("hits")).groupBy(*columns).agg(*counts)
    combined = stored(combined, "combinations")
    total, total_hits = combined.agg(*counts).first()
    common = F.col("covered") * 100 >= F.lit((total or 0) * min_percent)

    values = combined.select("covered", "hits", F.posexplode(F.array(*(F.col(c).cast("long") for c in columns))).alias("place", "value"))
    frequent: dict[int, list[int]] = {place: [] for place in range(len(columns))}
    for place, value in values.dropna(subset=["value"]).groupBy("place", "value").agg(*counts).filter(common).select("place", "value").collect():
        frequent[place].append(value)
    kept = [F.when(F.col(c).isin(frequent[k]), F.col(c)).alias(c) for k, c in enumerate(columns)]
    combined = combined.select(*kept, "covered", "hits").groupBy(*columns).agg(*counts)

    def chosen(rows: DataFrame, *others: str) -> DataFrame:
        """Every choice of values from each row, the empty one included."""
        bits = sum((F.when(F.col(c).isNotNull(), F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(columns)), F.lit(0))
        choices = rows.select("*", bits.alias("__has"), F.explode(F.sequence(F.lit(0), F.lit((1 << len(columns)) - 1))).alias("__mask"))
        part = [F.when(F.col("__mask").bitwiseAND(F.lit(1 << k)) != 0, F.col(c)).alias(c) for k, c in enumerate(columns)]
        return choices.filter(F.col("__mask").bitwiseAND(F.col("__has")) == F.col("__mask")).select(*part, *others)

    patterns = stored(chosen(combined, "covered", "hits").groupBy(*columns).agg(*counts).filter(common), "patterns")
    name = F.to_json(F.struct(*columns))
    own = ["__whole", "__covered", "__hits"]
    wholes = patterns.select(F.struct(*columns).alias("__whole"), *columns, F.col("covered").alias("__covered"), F.col("hits").alias("__hits"))
    parts = chosen(wholes, *own).select(*own, name.alias("part")).filter(F.col("part") != F.to_json("__whole"))
    compared = parts.join(patterns.select(name.alias("part"), "covered", "hits"), "part")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("__hits", "covered", "hits", "__covered")}
    higher = exact["__hits"] * exact["covered"] > exact["hits"] * exact["__covered"]
    rising = compared.groupBy(*own).agg(F.bool_and(higher).alias("rises")).filter("rises")
    size = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    totals = [F.lit(total or 0).cast("long").alias("all_covered"), F.lit(total_hits or 0).cast("long").alias("all_hits")]
    return rising.select("__whole.*", F.col("__covered").alias("covered"), F.col("__hits").alias("hits")).select(
        *columns, size.alias("size"), "covered", "hits", *totals
    )
