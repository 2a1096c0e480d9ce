"""Running maxima and totals in a global order, computed without one task seeing all rows.

A watermark is the greatest event time among all earlier arrivals: a prefix
maximum over the whole log. An unpartitioned window would move every row to
one task. Instead the rows are cut into ranges of the full order, ties
included, so that a burst with one append time spreads over several ranges.
They are written once with the number of their range, then

1. each range's maximum or total is aggregated (one row per range),
2. a prefix over those few rows gives the value of all earlier ranges,
   broadcast back, its size fixed by the number of ranges, and
3. a window per range finishes the prefix inside the range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.session import checkpoint_root


def default_buckets(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(16, 4 * partitions)


def in_ranges(df: DataFrame, order: list[str], buckets: int) -> DataFrame:
    """``df`` written once with ``_bucket``, the number of each row's range of ``order``."""
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(buckets, *order).withColumn("_bucket", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _prefix(df: DataFrame, order: list[str], value_col: str, fold: Callable[[Column], Column],
            inclusive: bool, buckets: int | None) -> DataFrame:
    """Add ``_within`` and ``_before``: the folded value of earlier rows inside and before each row's range."""
    ranged = in_ranges(df, order, buckets or default_buckets(df))
    earlier = ranged.groupBy("_bucket").agg(fold(F.col(value_col)).alias("_folded")).select(
        "_bucket", fold(F.col("_folded")).over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = ranged.withColumn("_within", fold(F.col(value_col)).over(within))
    return out.join(F.broadcast(earlier), "_bucket", "left").drop("_bucket")


def prior_maximum(df: DataFrame, time_col: str, tie_cols: list[str], value_col: str,
                  out_col: str, inclusive: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows ordered before each row.

    The order is ``(time_col, *tie_cols)``, which should be unique per row.
    With ``inclusive`` the row itself counts. Rows with a null value add
    nothing; the result is null when no earlier row has a value.
    """
    out = _prefix(df, [time_col, *tie_cols], value_col, F.max, inclusive, buckets)
    return out.withColumn(out_col, F.greatest("_within", "_before")).drop("_within", "_before")


def running_total(df: DataFrame, time_col: str, tie_cols: list[str], value_col: str,
                  out_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over each row and all rows ordered before it."""
    out = _prefix(df, [time_col, *tie_cols], value_col, F.sum, True, buckets)
    total = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return out.withColumn(out_col, total).drop("_within", "_before")
