"""Descriptive statistics of the landed logs and the decoded event stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.functions.time import ceil_time, floor_time


def log_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log: distinct records, landed rows, partitions, and the append-time range.

    Records are first reduced per ``(partition, offset)``; the second level
    only sums those small rows. An empty log gives zeros and nulls.
    """
    parts = []
    for name, log in logs.items():
        per_record = log.groupBy("partition", "offset").agg(
            F.count("*").alias("_rows"), F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
        parts.append(per_record.agg(
            F.lit(name).alias("log"),
            F.count("*").alias("records"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.count_distinct("partition").alias("partitions"),
            F.min("_lo").alias("first_log_time"),
            F.max("_hi").alias("last_log_time")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def events_between(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Events with ``start <= row_time < end`` (event time, not arrival time)."""
    return events.where((F.col("row_time") >= start) & (F.col("row_time") < end))


def event_time_bounds(events: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Least and greatest event time, widened outwards to multiples of the step."""
    b = events.agg(F.min("row_time").alias("min_row_time"), F.max("row_time").alias("max_row_time"))
    return b.select("min_row_time", "max_row_time",
                    floor_time(F.col("min_row_time"), step_seconds).alias("lo"),
                    ceil_time(F.col("max_row_time"), step_seconds).alias("hi"))


def repeated_records(log: DataFrame) -> DataFrame:
    """Records a producer appended more than once at different offsets.

    A group is all records sharing partition, key bytes and value bytes.
    Values are grouped by their SHA-256 digest and length, so the shuffle
    carries 32 bytes instead of the payload. The first level (per offset)
    removes landed copies; the second is partially aggregated, so a group
    holding a large share of the log never lands whole in one task.
    """
    digest = F.sha2(F.col("value"), 256)
    keyed = log.where(F.col("value").isNotNull()).select(
        "partition", "key", digest.alias("_digest"), F.length("value").alias("_len"), "offset")
    per_offset = keyed.groupBy("partition", "key", "_digest", "_len", "offset").count()
    groups = per_offset.groupBy("partition", "key", "_digest", "_len").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("*").alias("copies"))
    return groups.where(F.col("copies") >= 2).select("partition", "first_offset", "last_offset", "copies")


def hot_entities(events: DataFrame, top: int = 20) -> DataFrame:
    """The users and content items with the most events, and their share of all events.

    A report of the hot keys that skew shuffles and joins. Counts are
    partially aggregated; each top list is taken with ``orderBy().limit()``,
    which Spark plans as a per-partition top-k merged once, not a full sort.
    """
    total = events.agg(F.count("*")).scalar()
    parts = []
    for kind, column in (("user", "user_id"), ("content", "content_id")):
        counts = events.where(F.col(column).isNotNull() & (F.col(column) != "")).groupBy(
            F.col(column).alias("entity_id")).agg(F.count("*").alias("events"))
        ranked = counts.orderBy(F.col("events").desc(), F.col("entity_id")).limit(top)
        parts.append(ranked.select(F.lit(kind).alias("entity_kind"), "entity_id", "events"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("share", F.col("events") / total)
