"""Decoding of the three logs into typed rows, with the reason a record fails.

Each decoder returns one row per landed row (copies included) carrying every
decoded column plus ``reason``, null when the record is usable. The public
helpers split that into the usable rows and a quarantine, and remove copies of
a ``(partition, offset)`` after decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.functions.json import json_document, json_object, member_int32, member_string, utf8_text
from featurelane.functions.time import parse_instant
from featurelane.sources.logs import RECORD_ID

EVENT_COLUMNS = ["partition", "offset", "log_time", "user_id", "content_id", "event_type",
                 "dwell_time_ms", "event_time", "row_time"]
CHANGELOG_COLUMNS = ["partition", "offset", "log_time", "content_key", "is_delete", "decodable",
                     "content_id", "category", "creator_id", "publish_timestamp"]
FEATURE_LOG_COLUMNS = ["partition", "offset", "received_at", "entity_id", "feature_name",
                       "feature_value", "computed_at"]


def _with_object(log: DataFrame) -> DataFrame:
    """Attach the payload text and its parsed JSON object, computed once per row.

    Each step is its own projection; the optimizer keeps them apart because
    parsing is costly and later steps read its result several times.
    """
    text = utf8_text(F.col("value"))
    with_text = log.select("*", text.alias("_text"))
    with_parse = with_text.select("*", json_document(F.col("_text")).alias("_doc"))
    return with_parse.select("*", json_object(F.col("_text"), F.col("_doc")).alias("_obj")).drop("_doc")


def decoded(df: DataFrame) -> DataFrame:
    """Seal decoded rows behind a generator of one row each.

    The optimizer pushes a filter on a derived column below the projections
    that derive it, down to the scan, inlining the whole JSON decoding into
    the filter and evaluating it twice (and in the scan's few tasks rather
    than after spreading). A filter cannot pass a generator's output, so
    every decoder ends here and later filters stay above the decoding.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def keep_rows(records: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows of decoded ``records`` meeting ``condition``, with ``columns``."""
    return records.where(condition).select(*columns)


# ---------------------------------------------------------------- interactions

def interaction_records(log: DataFrame) -> DataFrame:
    """Every interaction-log row decoded, with the first reason it fails (or null).

    Reasons, in order: ``null_value``, ``bad_utf8``, ``bad_json`` (not exactly
    one JSON object, or a repeated member name) and ``bad_timestamp`` (the
    ``timestamp`` member is missing, not a string, not ``YYYY-MM-DDTHH:MM:SS
    [.fraction]Z`` or not a real instant). The raw ``value`` is kept for
    failing records only.
    """
    parsed = _with_object(log)
    obj = F.col("_obj")
    decoded_rows = parsed.select(
        "partition", "offset", F.col("timestamp").alias("log_time"), "value",
        F.col("_text").isNull().alias("_bad_utf8"), obj.isNull().alias("_bad_json"),
        member_string(obj, "user_id").alias("user_id"),
        member_string(obj, "content_id").alias("content_id"),
        member_string(obj, "event_type").alias("event_type"),
        member_int32(obj, "dwell_time_ms").alias("dwell_time_ms"),
        member_string(obj, "timestamp").alias("event_time"),
    ).withColumn("row_time", parse_instant(F.col("event_time")))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("_bad_utf8"), F.lit("bad_utf8"))
              .when(F.col("_bad_json"), F.lit("bad_json"))
              .when(F.col("row_time").isNull(), F.lit("bad_timestamp")))
    with_reason = decoded_rows.withColumn("reason", reason).drop("_bad_utf8", "_bad_json")
    return decoded(with_reason.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))


def decode_interactions(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed events of the records that decode, one row per distinct record.

    With ``distinct=False`` landed copies stay in; aggregations that are
    indifferent to copies use that form and save a shuffle.
    """
    events = keep_rows(interaction_records(log), F.col("reason").isNull(), EVENT_COLUMNS)
    return events.dropDuplicates(RECORD_ID) if distinct else events


def rejected_interactions(log: DataFrame) -> DataFrame:
    """The distinct records that do not decode, with their first failing reason."""
    return keep_rows(interaction_records(log), F.col("reason").isNotNull(),
                     ["partition", "offset", "log_time", "reason", "value"]).dropDuplicates(RECORD_ID)


# ---------------------------------------------------------------- content changelog

def decode_changelog(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Every content-changelog record decoded, deletes and undecodable values marked.

    ``content_key`` is the record key as text. Members are JSON strings exactly
    as given, null for deletes, undecodable values or non-string members.
    """
    parsed = _with_object(log)
    obj = F.col("_obj")
    rows = parsed.select(
        "partition", "offset", F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("content_key"),
        F.col("value").isNull().alias("is_delete"),
        obj.isNotNull().alias("decodable"),
        member_string(obj, "content_id").alias("content_id"),
        member_string(obj, "category").alias("category"),
        member_string(obj, "creator_id").alias("creator_id"),
        member_string(obj, "publish_timestamp").alias("publish_timestamp"),
    )
    sealed = decoded(rows)
    return sealed.dropDuplicates(RECORD_ID) if distinct else sealed


# ---------------------------------------------------------------- feature log

def feature_log_records(log: DataFrame) -> DataFrame:
    """Every feature-log row decoded, with the first reason a reader skips it.

    Reasons, in order: ``bad_json`` (null, not UTF-8 or not one JSON object),
    ``no_entity`` and ``no_feature`` (member missing, not a string or empty).
    """
    parsed = _with_object(log)
    obj = F.col("_obj")
    rows = parsed.select(
        "partition", "offset", F.col("timestamp").alias("received_at"), "value",
        obj.isNull().alias("_bad_json"),
        member_string(obj, "entity_id").alias("entity_id"),
        member_string(obj, "feature_name").alias("feature_name"),
        member_string(obj, "feature_value").alias("feature_value"),
        member_string(obj, "computed_at").alias("computed_at"),
    )
    reason = (F.when(F.col("_bad_json"), F.lit("bad_json"))
              .when(F.coalesce(F.col("entity_id"), F.lit("")) == "", F.lit("no_entity"))
              .when(F.coalesce(F.col("feature_name"), F.lit("")) == "", F.lit("no_feature")))
    with_reason = rows.withColumn("reason", reason).drop("_bad_json")
    return decoded(with_reason.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))


def decode_feature_log(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Feature records a reader may use, with their receipt time."""
    records = keep_rows(feature_log_records(log), F.col("reason").isNull(), FEATURE_LOG_COLUMNS)
    return records.dropDuplicates(RECORD_ID) if distinct else records


def rejected_feature_records(log: DataFrame) -> DataFrame:
    """The distinct feature-log records readers must skip, with the first reason."""
    return keep_rows(feature_log_records(log), F.col("reason").isNotNull(),
                     ["partition", "offset", "received_at", "reason", "value"]).dropDuplicates(RECORD_ID)
