"""How far the distribution of a feature's values moved from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.functions.numbers import read_number
from featurelane.functions.time import parse_instant


def feature_drift(records: DataFrame) -> DataFrame:
    """Per feature and day: records, numeric values, their median and the distance from the day before.

    The distance is the greatest difference between the shares of values up to any number on
    the two days (Kolmogorov-Smirnov); null if either day has no numeric value. Values are
    counted before they are put in order, so a day costs as much as it has different values.
    """
    number = read_number(F.col("feature_value"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf"))
    counts = (records.where(parse_instant(F.col("computed_at"), allow_fraction=False).isNotNull())
              .groupBy("feature_name", F.substring("computed_at", 1, 10).cast("date").alias("day"), F.when(finite, number + 0.0).alias("x"))
              .agg(F.count("*").alias("n")))
    days = counts.groupBy("feature_name", "day").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("n"))), F.lit(0)).alias("numeric_values"))
    # Each value counts on its own day and as one of the day before for the next.
    both = counts.where("x is not null").select("feature_name", "x", F.explode(F.array(
        F.struct("day", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))).alias("c"))
    summed = both.groupBy("feature_name", F.col("c.day").alias("day"), "x").agg(F.sum("c.now").alias("now"), F.sum("c.before").alias("before"))
    group = Window.partitionBy("feature_name", "day")
    line = group.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = summed.select("feature_name", "day", "x", F.sum("now").over(line).alias("now"), F.sum("before").over(line).alias("before"),
                           F.sum("now").over(group).alias("all_now"), F.sum("before").over(group).alias("all_before"))
    moved = shares.groupBy("feature_name", "day").agg(
        F.min(F.when(2 * F.col("now") >= F.col("all_now"), F.when(F.col("all_now") > 0, F.col("x")))).alias("median"),
        F.max(F.when((F.col("all_now") > 0) & (F.col("all_before") > 0),
                     F.abs(F.col("now") / F.nullif("all_now", F.lit(0)) - F.col("before") / F.nullif("all_before", F.lit(0))))).alias("distance"))
    return days.join(moved, ["feature_name", "day"], "left").select("feature_name", "day", "records", "numeric_values", "median", "distance")
