"""Coverage, corrections, merged history and causes of skew, on hand-made and landed logs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from featurelane.operators import audit, store
from featurelane.operators import features as feat
from featurelane.plans import batch, jobs

from .conftest import data_dir, spark_rows
from .helpers import ts

RECORD = "entity_id string, feature_name string, computed_at string, feature_value string"
EARLY, LATE = "2024-01-01T10:59:59Z", "2024-01-01T11:59:59Z"


def test_coverage_counts_each_side(spark):
    stream = spark.createDataFrame([("a", "f", EARLY, "1"), ("b", "f", EARLY, None), ("a", "f", "odd", "1")], RECORD)
    full = spark.createDataFrame([("a", "f", EARLY, "1"), ("c", "f", EARLY, "1"), ("a", "f", LATE, "1")], RECORD)
    assert {tuple(r) for r in audit.coverage(stream, full).collect()} == {
        ("f", EARLY, 2, 2, 1), ("f", "odd", 1, 0, 0), ("f", LATE, 0, 1, 0)}


def test_corrections_cover_missing_old_and_wrong_state(spark):
    full = spark.createDataFrame([(e, "f", EARLY, "1") for e in "abcdef"] + [(e, "f", LATE, "2") for e in "abcdef"]
                                 + [("a", "f", "2024-01-01T12:59:59Z", "9")], RECORD)          # still open
    state = spark.createDataFrame([("b", "f", EARLY, "1"), ("c", "f", LATE, "3"), ("d", "f", LATE, "2.0"),
                                   ("e", "f", None, "2"), ("f", "f", "2024-01-01T12:59:59Z", "0")], RECORD)
    found = audit.corrections(full, state, F.lit("2024-01-01T12:30:00Z").cast("timestamp")).collect()
    assert {(r.entity_id, r.computed_at, r.feature_value, r.state_value, r.state_computed_at) for r in found} == {
        ("a", LATE, "2", None, None), ("b", LATE, "2", "1", EARLY), ("c", LATE, "2", "3", LATE), ("e", LATE, "2", "2", None)}


def test_merged_history_takes_each_window_once(spark):
    full = spark.createDataFrame([("a", "f", EARLY, "1"), ("a", "f", LATE, "2")], RECORD)
    stream = spark.createDataFrame([("a", "f", EARLY, "7"), ("a", "f", LATE, "8"), ("a", "f", "odd", "9")], RECORD)
    merged = audit.merged_history(full, stream, F.lit("2024-01-01T11:00:00Z").cast("timestamp"))
    assert sorted((r.computed_at, r.feature_value, r.source) for r in merged.collect()) == [
        (EARLY, "1", "batch"), (LATE, "8", "stream")]


def test_causes(spark):
    kept_full = spark.createDataFrame([
        ("a", "click_rate", EARLY, True, "1", "1"), ("b", "click_rate", EARLY, True, "0", "1"),
        ("c", "avg_dwell_time", EARLY, True, None, None), ("d", "avg_dwell_time", EARLY, False, None, None),
        ("a", "affinity_x", EARLY, True, "1", "1"), ("a", "click_rate", LATE, True, "1", "1")],
        "entity_id string, feature_name string, computed_at string, kept boolean, kept_value string, full_value string")
    as_of = spark.createDataFrame([("a", "affinity_y", EARLY, "1")], RECORD)
    found = audit.causes(kept_full, as_of, F.lit("2024-01-01T11:30:00Z").cast("timestamp")).collect()
    assert {(r.entity_id, r.feature_name, r.computed_at): tuple(r)[3:] for r in found} == {
        ("b", "click_rate", EARLY): ("1", "0", "1", False, True, False),
        ("d", "avg_dwell_time", EARLY): (None, None, None, False, True, False),
        ("a", "affinity_x", EARLY): ("1", "1", None, False, False, True),
        ("a", "affinity_y", EARLY): (None, None, "1", False, False, True),
        ("a", "click_rate", LATE): ("1", "1", "1", True, False, False)}


def test_state_after_the_last_receipt_is_the_latest_state(spark):
    base = data_dir("odd")
    assert spark_rows(batch.serving_state_as_of(spark, base, "2999-01-01T00:00:00Z")) == spark_rows(
        batch.latest_feature_state(spark, base))


def test_repair_needs_no_second_run(spark, tmp_path):
    base = data_dir("odd")
    log = f"{base}/feature_log.parquet"
    inputs = [f"{base}/interaction_log.parquet", f"{base}/content_changelog.parquet"]
    first = jobs.run_repair(spark, *inputs, log, f"{tmp_path}/first")
    assert first.count() > 0
    messages = spark.read.parquet(f"{tmp_path}/first/messages").select(
        F.lit(0).alias("partition"), (F.lit(1 << 50) + F.monotonically_increasing_id()).alias("offset"),
        F.lit("2999-01-01").cast("timestamp").alias("timestamp"), "key", "value")
    spark.read.parquet(log).select(*messages.columns).unionByName(messages).write.parquet(f"{tmp_path}/log")
    assert jobs.run_repair(spark, *inputs, f"{tmp_path}/log", f"{tmp_path}/second").count() == 0


def _plan(df):
    """The optimized plan as text; reading an instant from text shows as ``gettimestamp``."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def _values(spark):
    """Unlabelled feature values, straight from events."""
    events = spark.createDataFrame([("a", "c", "view", 1, ts("2024-01-01 10:00:00"))],
                                   "user_id string, content_id string, event_type string, dwell_time_ms int, row_time timestamp")
    return feat.feature_values(events, events.withColumn("category", F.lit("x")))


def test_corrections_read_no_label_of_typed_windows(spark):
    state = spark.createDataFrame([], RECORD)
    found = audit.corrections(feat.labelled(_values(spark)), state, F.lit(ts("2024-01-01 12:00:00")))
    assert "gettimestamp" not in _plan(found)
    assert found.count() == 4


def test_merged_history_reads_no_label_of_typed_windows(spark):
    records = feat.labelled(_values(spark))
    merged = audit.merged_history(records, records, F.lit(ts("2024-01-01 10:10:00")))
    assert "gettimestamp" not in _plan(merged)
    assert merged.groupBy("source").count().collect() and merged.count() == 6


def test_causes_read_no_label_of_typed_windows(spark):
    records = feat.labelled(_values(spark))
    full = records.select("*", F.lit(True).alias("kept"), F.col("feature_value").alias("kept_value"), F.col("feature_value").alias("full_value"))
    found = audit.causes(full, records.where(F.col("feature_name") == "affinity_x"), F.lit(ts("2024-01-01 10:10:00")))
    assert "gettimestamp" not in _plan(found)
    assert {(r.feature_name, r.computed_at) for r in found.collect()} == {
        ("click_rate", "2024-01-01T10:59:59Z"), ("avg_dwell_time", "2024-01-01T10:59:59Z"), ("affinity_x", "2024-01-01T10:59:59Z"),
        ("engagement_rate", "2024-01-01T10:14:59Z")}
