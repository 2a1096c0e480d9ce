"""Incremental loads leave the table of a full backfill and report each difference."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from featurelane.plans.incremental import KEYS, differences, in_hours, run_load
from featurelane.plans.jobs import run_backfill

from .helpers import GOLDEN_METADATA, golden_interactions, log_df

# Content c2 moves to another category after the first load; c9 gets its first metadata.
MOVED = [(0, 2, "2024-01-01 15:00:00", "c2", {"content_id": "c2", "category": "drama", "creator_id": "k2", "publish_timestamp": "2024-01-01T15:00:00Z"}),
         (0, 3, "2024-01-01 15:00:01", "c9", {"content_id": "c9", "category": "news", "creator_id": "k2", "publish_timestamp": "2024-01-01T15:00:00Z"})]


def stored(spark, table):
    return sorted(tuple(r) for r in spark.read.parquet(table).select(*KEYS, "feature_value").collect())


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.startswith("part")}


def test_loads_equal_a_full_backfill(spark, tmp_path):
    table, state = f"{tmp_path}/features", f"{tmp_path}/state"
    rows = [r[:5] for r in golden_interactions(with_closer=True)]
    steps = [(rows[:9], GOLDEN_METADATA), (rows[:9] + rows[12:], GOLDEN_METADATA), (rows + rows[:2], GOLDEN_METADATA), (rows, GOLDEN_METADATA + MOVED)]
    before, kept = None, set()
    for number, (events, changelog) in enumerate(steps):
        logs = [log_df(spark, part) for part in (events, changelog)]
        report = run_load(spark, *logs, table, state)
        full = run_backfill(spark, *logs, f"{tmp_path}/full{number}")
        assert stored(spark, table) == sorted(tuple(r) for r in full.select(*KEYS, "feature_value").collect())
        want = differences(before if before is not None else full.limit(0), full)
        assert sorted(map(repr, report.select(want.columns).collect())) == sorted(map(repr, want.collect()))
        if number == 1:
            assert kept <= files(table)             # only 13:00 is new
        before, kept = full, files(table)
    assert {r.change for r in report.collect()} == {"added", "removed"}
    assert run_load(spark, *logs, table, state).count() == 0 and files(table) == kept


def test_a_load_cut_off_before_its_end_can_be_repeated(spark, tmp_path, monkeypatch):
    table, state = f"{tmp_path}/features", f"{tmp_path}/state"
    rows = [r[:5] for r in golden_interactions(with_closer=True)]
    run_load(spark, log_df(spark, rows[:5]), log_df(spark, GOLDEN_METADATA), table, state)
    from featurelane.plans import incremental
    keep = incremental.publish
    # A crash made up for the test: the table is written, but the load isn't marked as done.
    monkeypatch.setattr(incremental, "publish", lambda df, name, load: None if name.endswith("loads") else keep(df, name, load))
    logs = log_df(spark, rows), log_df(spark, GOLDEN_METADATA + MOVED)
    first = sorted(map(repr, run_load(spark, *logs, table, state).collect()))
    monkeypatch.setattr(incremental, "publish", keep)
    assert sorted(map(repr, run_load(spark, *logs, table, state).collect())) == first
    full = run_backfill(spark, *logs, f"{tmp_path}/full")
    assert stored(spark, table) == sorted(tuple(r) for r in full.select(*KEYS, "feature_value").collect())


def test_hours_are_picked_without_labels(spark):
    values = spark.createDataFrame([("2024-01-01 10:05:00",), ("2024-01-01 11:00:00",), ("2024-01-01 11:05:00",)], "at string").select(
        F.struct(F.col("at").cast("timestamp").alias("end")).alias("window"))
    hours = spark.createDataFrame([("2024-01-01 10:00:00",)], "at string").select(F.col("at").cast("timestamp").alias("start"))
    found = in_hours(values, hours)
    assert "lpad" not in found._jdf.queryExecution().optimizedPlan().toString()         # labels are built with it
    assert found.count() == 2
