"""Bringing a stored feature table up to date with newly landed records.

A load decodes only records that no earlier load had and keeps them by event hour. New events
touch the hours of their windows; new metadata touches the hours in which content that changed
its category was used. Only touched hours are computed anew, from the stored events, and only
hours in which a value differs are replaced. Every step of a load can be repeated: what it
read is fixed first, the report of changes second, and the load counts as done last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.functions.time import floor_time, utc_text
from featurelane.operators import features as feat
from featurelane.operators import metadata as meta
from featurelane.plans import inputs as inp
from featurelane.session import new_work_dir
from featurelane.sources import decode
from featurelane.sources.logs import read_log
from featurelane.streaming.commits import append_once, is_committed
from featurelane.streaming.keyed import publish, read_published
from featurelane.streaming.taken import RANGES, not_taken, with_records

KEYS = ["entity_id", "feature_name", "computed_at"]
LOADS = "load long"


def hour_of(time):
    """The UTC hour of an instant as text, e.g. ``2024-05-06T10``."""
    return F.substring(utc_text(time), 1, 13)


def _take(records: DataFrame, state: str, name: str, load: int, *folders: str) -> DataFrame:
    """Store the records of a log that no earlier load had; return those of all loads so far."""
    spark, table = records.sparkSession, f"{state}/{name}"
    ranges = read_published(spark, f"{state}/{name}_taken", RANGES, before=load)
    if not is_committed(spark, table, load):
        new = append_once(not_taken(records, ranges), table, load, *folders)
    else:
        new = spark.read.parquet(table).where(F.col("batch_id") == load)
    publish(with_records(ranges, new), f"{state}/{name}_taken", load)
    return spark.read.schema(new.drop("batch_id").schema.add("batch_id", "long")).parquet(table)


def touched_hours(events: DataFrame, changes: DataFrame, load: int) -> DataFrame:
    """Hours (``hour``) with a window that new events fall into or whose events changed their category."""
    fresh = events.where(F.col("batch_id") == load).select(F.explode(F.array(
        "hour", hour_of(floor_time(F.col("row_time"), 300) + F.expr("INTERVAL 899 SECONDS")))).alias("hour"))
    before = meta.latest_published(changes.where(F.col("batch_id") < load)).select("content_id", F.col("category").alias("old"))
    moved = (meta.latest_published(changes).select("content_id", "category").join(before, "content_id", "left")
             .where(~F.col("category").eqNullSafe(F.col("old"))).select("content_id"))
    return fresh.union(events.join(moved, "content_id", "left_semi").select("hour")).distinct()


def in_hours(values: DataFrame, hours: DataFrame) -> DataFrame:
    """Feature values whose window has its last second in one of ``hours``, each given by its ``start``.

    Spark picks them before it aggregates, so on events: comparing instants spares writing a label for each of those.
    """
    last_hour = floor_time(F.col("window.end") - F.expr("INTERVAL 1 SECOND"), 3600)
    return values.join(F.broadcast(hours.select(F.col("start").alias("_hour"))), last_hour == F.col("_hour"), "left_semi")


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Feature records added, changed or removed between two tables, with both values."""
    o = old.select(*KEYS, F.col("feature_value").alias("old_value"), F.lit(True).alias("_old"))
    n = new.select(*KEYS, F.col("feature_value").alias("new_value"), F.lit(True).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return o.join(n, KEYS, "full_outer").withColumn("change", change).where("change is not null").select(*KEYS, "change", "old_value", "new_value")


def run_load(spark: SparkSession, interactions: str | DataFrame, changelog: str | DataFrame, table: str, state: str) -> DataFrame:
    """Bring the feature table at ``table`` up to date. Returns the values that this load added, changed or removed.

    ``state`` is the folder of what earlier loads read. The table equals a full backfill over
    all records loaded so far. Without new records nothing changes.
    """
    done = read_published(spark, f"{state}/loads", LOADS).agg(F.max("load")).first()[0]
    load = 0 if done is None else done + 1
    decoded = decode.interaction_records(read_log(spark, interactions)).drop("value")
    events = _take(decoded.withColumn("hour", F.coalesce(hour_of(F.col("row_time")), F.lit("none"))), state, "events", load, "hour").where("reason is null")
    changes = _take(decode.decode_changelog(read_log(spark, changelog), distinct=False), state, "changes", load)
    hours = touched_hours(events, changes, load).checkpoint(eager=True)
    # A sliding window may begin in the hour before.
    start = F.to_timestamp(F.concat("hour", F.lit(":00:00Z")))
    needed = hours.select(F.explode(F.array("hour", hour_of(start - F.expr("INTERVAL 1 HOUR")))).alias("hour")).distinct()
    near = events.join(F.broadcast(needed), "hour", "left_semi")
    label = F.substring("computed_at", 1, 13)
    values = in_hours(feat.feature_values(near, meta.enrich(near, meta.latest_published(changes))), hours.select(start.alias("start")))
    new = feat.to_records(values).withColumn("hour", label)
    new = new.checkpoint(eager=True)
    if load:
        old = spark.read.schema("entity_id string, feature_name string, computed_at string, feature_value string, hour string").parquet(table)
    else:
        old = new.limit(0)
    report = append_once(differences(old.join(F.broadcast(hours), "hour", "left_semi"), new), f"{state}/reports", load)
    differing = report.select(label.alias("hour")).distinct()
    (new.join(F.broadcast(differing), "hour", "left_semi").repartition("hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(table))
    publish(spark.createDataFrame([(load,)], LOADS), f"{state}/loads", load)
    return report


def incremental_backfill_job(spark: SparkSession, base: str, loaded_until: str = "2024-05-08T00:00:00Z") -> DataFrame:
    """Load the records landed before ``loaded_until``, then the rest; return what the second load changed."""
    work = new_work_dir(spark, "incremental_backfill_job")
    logs = [inp.log(spark, base, name) for name in (inp.INTERACTION_LOG, inp.CONTENT_CHANGELOG)]
    early = [log.where(F.col("timestamp") < F.lit(loaded_until).cast("timestamp")) for log in logs]
    run_load(spark, *early, f"{work}/features", f"{work}/state")
    return run_load(spark, *logs, f"{work}/features", f"{work}/state")
