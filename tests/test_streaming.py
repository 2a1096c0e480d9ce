"""Streaming jobs: closed windows only, micro-batch lateness, restarts, tables."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

from featurelane.operators import metadata as meta
from featurelane.sources import decode
from featurelane.streaming import jobs

from .helpers import GOLDEN_FEATURES, GOLDEN_METADATA, golden_interactions, write_log_file


def stage_golden(folder: str, files: list[int]) -> None:
    """Write the golden events of the given files, one landed file each."""
    rows = golden_interactions(with_closer=True)
    base = time.time() - 1000
    for f in files:
        write_log_file(os.path.join(folder, f"part-{f:03d}.parquet"),
                       [r[:5] for r in rows if r[5] == f], mtime=base + f)


def run_features(spark, folder, work, snapshot):
    """Run the record stage and the feature stage over what has landed, then stop."""
    for q in [jobs.start_record_stage(spark, folder, f"{work}/records", f"{work}/ck_records",
                                      max_files_per_trigger=1),
              None]:
        if q is None:
            q = jobs.start_feature_job(spark, f"{work}/records", f"{work}/log", f"{work}/ck", snapshot)
        q.awaitTermination()
        assert q.exception() is None
    return {(r.entity_id, r.feature_name, r.computed_at): r.feature_value
            for r in jobs.read_feature_records(spark, f"{work}/log").collect()}


def snapshot_table(spark, work):
    os.makedirs(f"{work}/meta", exist_ok=True)
    write_log_file(f"{work}/meta/cl.parquet", GOLDEN_METADATA)
    q = jobs.start_content_snapshot(spark, f"{work}/meta", f"{work}/snapshot", f"{work}/ck_meta")
    q.awaitTermination()
    return f"{work}/snapshot"


# Windows closed before the late event (10:59:30, arriving in file 3) landed:
# the stream leaves it out of exactly these, as a record-at-a-time stream would.
MAY_DROP = {
    ("u1", "click_rate", "2024-01-01T10:59:59Z"): "0.2",
    ("u1", "avg_dwell_time", "2024-01-01T10:59:59Z"): "600",
    ("u1", "affinity_sci-fi", "2024-01-01T10:59:59Z"): "3",
    ("c1", "engagement_rate", "2024-01-01T10:59:59Z"): "0.0",
}


def test_micro_batches_differ_only_in_windows_closed_before_arrival(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{work}/in")
    snapshot = snapshot_table(spark, work)
    for f in range(5):                     # each file lands, then the pipeline catches up
        stage_golden(f"{work}/in", [f])
        got = run_features(spark, f"{work}/in", work, snapshot)
    assert set(got) == set(GOLDEN_FEATURES)
    for key, expected in GOLDEN_FEATURES.items():
        if key in MAY_DROP:
            assert got[key] == MAY_DROP[key], key
        else:
            assert float(got[key]) == expected, key
    assert got[("u2", "click_rate", "2024-01-01T10:59:59Z")] == "0.3333333333333333"   # behind, yet counted


def test_restart_neither_loses_nor_repeats_windows(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{work}/in")
    snapshot = snapshot_table(spark, work)
    stage_golden(f"{work}/in", [0, 1, 2])
    first = run_features(spark, f"{work}/in", work, snapshot)
    stage_golden(f"{work}/in", [3, 4])
    both = run_features(spark, f"{work}/in", work, snapshot)
    records = jobs.read_feature_records(spark, f"{work}/log")
    assert records.count() == records.select("entity_id", "feature_name", "computed_at").distinct().count()
    assert set(first) <= set(both) and set(both) == set(GOLDEN_FEATURES)


def test_decode_job_writes_each_record_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{work}/in")
    rows = [r[:5] for r in golden_interactions()]
    rows.append((0, 99, "2024-01-01 15:00:00", None, "{broken"))
    write_log_file(f"{work}/in/a.parquet", rows[:8], mtime=time.time() - 100)
    write_log_file(f"{work}/in/b.parquet", rows[5:], mtime=time.time() - 50)      # repeats three records
    q = jobs.start_decode_job(spark, f"{work}/in", f"{work}/events", f"{work}/quarantine", f"{work}/ck",
                              max_files_per_trigger=1)
    q.awaitTermination()
    events = spark.read.parquet(f"{work}/events")
    assert events.count() == 12 and events.select("offset").distinct().count() == 12
    assert [r.reason for r in spark.read.parquet(f"{work}/quarantine").collect()] == ["bad_json"]
