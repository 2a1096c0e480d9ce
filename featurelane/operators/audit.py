"""Training/serving skew: streamed feature values against a batch recomputation.

Each streamed window (last write wins) is looked up in the batch features.
No batch row gives ``PENDING``. When both values read as numbers they match
if they differ by less than the tolerance (strictly; NaN never matches);
otherwise the texts must be equal. A null value reads as the text ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.functions.numbers import read_number
from featurelane.functions.time import window_end, window_label
from featurelane.operators.features import AFFINITY_PREFIX

KEYS = ["entity_id", "feature_name", "computed_at"]
TOLERANCE = 1e-5


def values_match(batch: Column, stream: Column, tolerance: float = TOLERANCE) -> Column:
    """Whether two value texts, neither of them null, stand for the same value."""
    sn, bn = read_number(stream), read_number(batch)
    return F.when(sn.isNotNull() & bn.isNotNull(), F.abs(bn - sn) < F.lit(tolerance)).otherwise(batch == stream)


def compare(stream: DataFrame, batch: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per streamed key with both values and a YES / NO / PENDING status."""
    s = stream.select(*KEYS, F.coalesce(F.col("feature_value"), F.lit("None")).alias("stream_value"))
    b = batch.select(*KEYS, F.coalesce(F.col("feature_value"), F.lit("None")).alias("batch_value"))
    j = s.join(b, KEYS, "left")
    matched = values_match(F.col("batch_value"), F.col("stream_value"), tolerance)
    status = (F.when(F.col("batch_value").isNull(), F.lit("PENDING"))
              .when(matched, F.lit("YES")).otherwise(F.lit("NO")))
    return j.select(*KEYS, "batch_value", "stream_value", status.alias("status"))


def summary(audit: DataFrame) -> DataFrame:
    """Matches, mismatches and pending keys over the audit."""
    return audit.agg(
        F.count_if(F.col("status") == "YES").alias("matches"),
        F.count_if(F.col("status") == "NO").alias("mismatches"),
        F.count_if(F.col("status") == "PENDING").alias("pending"),
        F.count("*").alias("stream_keys"))


def by_feature(audit: DataFrame) -> DataFrame:
    """Audit totals per feature name, with the share of compared keys that mismatch."""
    t = audit.groupBy("feature_name").agg(
        F.count("*").alias("stream_keys"),
        F.count_if(F.col("status") == "YES").alias("matches"),
        F.count_if(F.col("status") == "NO").alias("mismatches"),
        F.count_if(F.col("status") == "PENDING").alias("pending"))
    compared = F.col("matches") + F.col("mismatches")
    return t.withColumn("mismatch_share", F.when(compared > 0, F.col("mismatches") / compared))


def missing_in_stream(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch windows the stream never wrote; the audit alone cannot see them."""
    return batch.join(stream.select(*KEYS), KEYS, "left_anti").select(
        *KEYS, F.col("feature_value").alias("batch_value"))


def coverage(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Entities per feature and window on each side and on both.

    Each side has one row per key, so entities are counted as rows. A window that
    only one side has gets 0 for the other.
    """
    s = stream.select(*KEYS, F.lit(True).alias("_stream"))
    b = batch.select(*KEYS, F.lit(True).alias("_batch"))
    return s.join(b, KEYS, "full_outer").groupBy("feature_name", "computed_at").agg(
        F.count("_stream").alias("stream_entities"), F.count("_batch").alias("batch_entities"),
        F.count_if(F.col("_stream") & F.col("_batch")).alias("shared_entities"))


def _window_end(records: DataFrame) -> Column:
    """The end of each record's window, from the typed ``window`` where there is one, else from its label.

    Spark filters by window before it aggregates, so on events. A label would be written and read for each of them.
    """
    return F.col("window.end") if "window" in records.columns else window_end(F.col("computed_at"))


def corrections(batch: DataFrame, state: DataFrame, closed_by: Column) -> DataFrame:
    """Newest closed batch value of each feature that the serving state lacks, trails or contradicts.

    ``batch`` are feature records, best with their typed ``window``; a window is closed when it
    ends at or before ``closed_by``. State of a newer window than the batch has is left alone.
    """
    closed = batch.where(_window_end(batch) <= closed_by)
    truth = closed.groupBy("entity_id", "feature_name").agg(
        F.max("computed_at").alias("computed_at"), F.max_by("feature_value", "computed_at").alias("feature_value"))
    served = state.select("entity_id", "feature_name", F.lit(True).alias("_served"),
                          F.col("feature_value").alias("state_value"), F.col("computed_at").alias("state_computed_at"))
    same = values_match(F.coalesce("feature_value", F.lit("None")), F.coalesce("state_value", F.lit("None")))
    wrong = (F.col("_served").isNull() | F.col("state_computed_at").isNull()
             | (F.col("state_computed_at") < F.col("computed_at"))
             | ((F.col("state_computed_at") == F.col("computed_at")) & ~same))
    return truth.join(served, ["entity_id", "feature_name"], "left").where(wrong).select(
        *KEYS, "feature_value", "state_value", "state_computed_at")


def merged_history(batch: DataFrame, stream: DataFrame, cutoff: Column) -> DataFrame:
    """Batch records of windows ending by ``cutoff`` and streamed records of later ones.

    Streamed records whose label names no window are left out. Batch records best keep their typed ``window``.
    """
    columns = [*KEYS, "feature_value"]
    return (batch.where(_window_end(batch) <= cutoff).select(*columns, F.lit("batch").alias("source"))
            .unionByName(stream.where(_window_end(stream) > cutoff).select(*columns, F.lit("stream").alias("source"))))


def causes(kept_full: DataFrame, affinity_as_of: DataFrame, closed_by: Column) -> DataFrame:
    """Why streamed and batch values of a window part, with the value under each reading.

    ``kept_full`` has every window from all events and from those a stream counts;
    ``affinity_as_of`` are affinity records by the category at each event's time. Both best
    have their typed ``window``: labels are then only written for the rows that stay. Rows
    without any cause are left out.
    """
    keys = ["entity_id", "feature_name", "_end"]
    full = kept_full.withColumn("_end", _window_end(kept_full)).select(
        *keys, F.lit(True).alias("_batch"), "kept", F.col("full_value").alias("batch_value"),
        F.when(F.col("kept"), F.col("kept_value")).alias("kept_value"))
    then = affinity_as_of.withColumn("_end", _window_end(affinity_as_of)).select(
        *keys, F.lit(True).alias("_then"), F.col("feature_value").alias("_then_value"))
    both = full.join(then, keys, "full_outer")
    in_batch, in_then = F.col("_batch").isNotNull(), F.col("_then").isNotNull()
    affinity = F.col("feature_name").startswith(AFFINITY_PREFIX)
    changed = affinity & ((in_batch != in_then) | ~F.col("batch_value").eqNullSafe(F.col("_then_value")))
    dropped = in_batch & (~F.col("kept") | ~F.col("batch_value").eqNullSafe(F.col("kept_value")))
    return both.select(
        "entity_id", "feature_name", window_label(F.col("_end")).alias("computed_at"), "batch_value", "kept_value",
        F.when(affinity, F.col("_then_value")).otherwise(F.col("batch_value")).alias("as_of_value"),
        F.coalesce(F.col("_end") > closed_by, F.lit(False)).alias("window_open"),
        dropped.alias("late_dropped"), changed.alias("metadata_changed"),
    ).where("window_open or late_dropped or metadata_changed")
