"""Serving views over the feature log: last writes, latest state and lookups.

Arrival order is ``(received_at, partition, offset)``. Each "last record"
below is one ``max_by`` over that order, an aggregation Spark combines on the
map side, so a hot entity never has its records gathered into one task and
landed copies (which tie on the order with identical values) need no
separate shuffle to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.functions.time import seconds_between
from featurelane.operators.intervals import point_in_interval_join

STATE_KEY = ["entity_id", "feature_name"]
WINDOW_KEY = ["entity_id", "feature_name", "computed_at"]


def arrival_order() -> Column:
    return F.struct("received_at", "partition", "offset")


def _labelled(records: DataFrame) -> DataFrame:
    return records.where(F.col("computed_at").isNotNull() & (F.col("computed_at") != ""))


def last_write_per_window(records: DataFrame) -> DataFrame:
    """One value per (entity, feature, computed_at), the last arrival winning.

    ``records`` is the decoded feature log; labels are exact text.
    """
    last = _labelled(records).groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct("feature_value", "received_at"), arrival_order()).alias("r"))
    return last.select(*WINDOW_KEY, "r.feature_value", "r.received_at")


def latest_state(records: DataFrame) -> DataFrame:
    """Latest value per (entity, feature) by arrival, even when its window is older."""
    last = records.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct("feature_value", "computed_at", "received_at"), arrival_order()).alias("r"))
    return last.select(*STATE_KEY, "r.feature_value", "r.computed_at", "r.received_at")


def state_as_of(records: DataFrame, as_of: Column) -> DataFrame:
    """The whole latest state as it stood at ``as_of``, from what had been received by then."""
    return latest_state(records.where(F.col("received_at") <= as_of))


def entity_feature_map(state: DataFrame) -> DataFrame:
    """One row per entity holding its latest features in a map.

    The map has one entry per feature of the entity, so its size is bounded by
    the number of feature names, not by the entity's traffic.
    """
    entry = F.struct(F.col("feature_name"),
                     F.struct(F.col("feature_value").alias("value"), "computed_at", "received_at"))
    return state.groupBy("entity_id").agg(F.map_from_entries(F.collect_list(entry)).alias("features"))


def with_age(state: DataFrame, now: Column) -> DataFrame:
    """Add ``age_seconds`` = now - received_at (negative when now is earlier)."""
    return state.withColumn("age_seconds", seconds_between(now, F.col("received_at")))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Lookup requests with client retries (same request_id) counted once."""
    return requests.dropDuplicates(["request_id"])


def lookup(requests: DataFrame, state: DataFrame, now: Column) -> DataFrame:
    """Each request answered with the entity's latest features and their age.

    Ids match exactly; null and empty ids match nothing. A hot entity asked
    many times is a skewed join key, which adaptive execution splits.
    """
    req = distinct_requests(requests).where(F.col("entity_id") != "").select("request_id", "entity_id")
    joined = req.join(state, "entity_id", "inner")
    return joined.select("request_id", "entity_id", "feature_name", "feature_value", "computed_at",
                         seconds_between(now, F.col("received_at")).alias("age_seconds"))


def record_intervals(records: DataFrame) -> DataFrame:
    """Each record's validity in serving: from its receipt until the next
    record of the same (entity, feature) arrives.

    The window runs per (entity, feature), whose records number one per
    window written for it, not one per event.
    """
    order = Window.partitionBy(*STATE_KEY).orderBy("received_at", "partition", "offset")
    return records.withColumn("valid_to", F.lead("received_at").over(order))


def lookup_as_of(requests: DataFrame, records: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Each request answered with the feature state as it stood when it was made.

    For each feature of the entity the answer is the record whose serving
    interval contains ``requested_at``: the last one received at or before
    it. ``records`` must be distinct per (partition, offset).
    """
    req = distinct_requests(requests).where(F.col("entity_id") != "").select(
        "request_id", "requested_at", "entity_id")
    spans = record_intervals(records).select(
        "entity_id", "feature_name", "feature_value", "computed_at",
        F.col("received_at").alias("valid_from"), "valid_to")
    joined = point_in_interval_join(req, spans, ["entity_id"], "requested_at", "valid_from",
                                    "valid_to", bucket_seconds, series=["feature_name"])
    return joined.select("request_id", "entity_id", "feature_name", "feature_value", "computed_at",
                         seconds_between(F.col("requested_at"), F.col("valid_from")).alias("age_seconds"))


def _normalized(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def lookup_misses(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Requests that find no features, and whether a trimmed, lower-cased id would have."""
    req = distinct_requests(requests).select("request_id", "requested_at", "entity_id")
    ids = state.select("entity_id").distinct()
    exact = ids.select("entity_id", F.lit(True).alias("_hit"))
    norm = (ids.select(_normalized(F.col("entity_id")).alias("_norm")).distinct()
            .withColumn("_norm_hit", F.lit(True)))
    missed = req.join(exact, "entity_id", "left").where(F.col("_hit").isNull())
    blank = F.col("entity_id").isNull() | (F.col("entity_id") == "")
    with_norm = missed.withColumn("_norm", F.when(~blank, _normalized(F.col("entity_id"))))
    out = with_norm.join(norm, "_norm", "left")
    return out.select("request_id", "requested_at", "entity_id",
                      F.when(blank, "null_or_empty").otherwise("unknown").alias("reason"),
                      F.coalesce(F.col("_norm_hit"), F.lit(False)).alias("normalized_hit"))


def state_regressions(records: DataFrame) -> DataFrame:
    """Serving keys whose latest value belongs to an older window than one already received.

    One aggregation per key computes the state, the newest label (as text) and
    the earliest receipt of that label.
    """
    labelled = F.col("computed_at").isNotNull()
    per_key = records.groupBy(*STATE_KEY).agg(
        F.max_by(F.col("computed_at"), arrival_order()).alias("state_computed_at"),
        F.max("computed_at").alias("newest_computed_at"),
        F.max_by(F.col("received_at"),
                 F.when(labelled, F.struct(F.col("computed_at"), -F.unix_micros("received_at")))
                 ).alias("newest_received_at"),
    )
    regressed = per_key.where(F.col("newest_computed_at").isNotNull() & (
        F.col("state_computed_at").isNull() | (F.col("state_computed_at") < F.col("newest_computed_at"))))
    return regressed.select(*STATE_KEY, "state_computed_at", "newest_computed_at", "newest_received_at")


def value_conflicts(records: DataFrame) -> DataFrame:
    """Windows written more than once with different value texts (null is a value).

    ``records`` must be distinct per (partition, offset).
    """
    groups = _labelled(records).groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("records"),
        (F.count_distinct("feature_value")
         + F.max(F.col("feature_value").isNull().cast("int"))).alias("distinct_values"),
        F.min_by("feature_value", arrival_order()).alias("first_value"),
        F.max_by("feature_value", arrival_order()).alias("last_value"),
    )
    return groups.where(F.col("distinct_values") >= 2)


def compacted(log: DataFrame) -> DataFrame:
    """What log compaction keeps: the last record per (partition, key bytes)."""
    last = log.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("r"))
    return last.select("partition", "key", "r.offset", "r.timestamp", "r.value")
