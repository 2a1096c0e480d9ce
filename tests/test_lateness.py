"""Exact late-data classification against a brute-force replay."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F
from featurelane.operators.ordered import in_ranges, prior_maximum, running_total
from featurelane.sources import decode

from .helpers import event, ts

DELAY = datetime.timedelta(seconds=30)


def random_log(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, t = [], ts("2024-01-01 10:00:00")
    for i in range(n):
        t += datetime.timedelta(seconds=rng.choice([0, 1, 5, 20]))
        event_at = t - datetime.timedelta(seconds=rng.choice([0, 0, 0, 10, 45, 80, 400, 4000]))
        rows.append((rng.randrange(3), i, t if rng.random() > 0.1 else t - datetime.timedelta(seconds=1), None,
                     event(f"u{rng.randrange(4)}", f"c{rng.randrange(3)}", rng.choice(["view", "like", "click"]),
                           rng.randrange(100), event_at.strftime("%H:%M:%S"))))
    return rows


def brute_force(events):
    ordered = sorted(events, key=lambda e: (e.log_time, e.partition, e.offset))
    out, best = {}, None
    for e in ordered:
        wm = None if best is None else best - DELAY
        hour_end = e.row_time.replace(minute=0, second=0, microsecond=0) + datetime.timedelta(hours=1)
        s0 = e.row_time.replace(minute=e.row_time.minute - e.row_time.minute % 5, second=0, microsecond=0)
        ends = [s0 + datetime.timedelta(minutes=15 - 5 * k) for k in range(3)]
        out[(e.partition, e.offset)] = (
            wm, wm is not None and e.row_time < wm, wm is not None and hour_end <= wm,
            0 if wm is None else sum(end <= wm for end in ends))
        best = e.row_time if best is None else max(best, e.row_time)
    return out


def test_prior_maximum_inclusive(spark):
    df = spark.createDataFrame([(i, ts("2024-01-01 00:00:00") + datetime.timedelta(seconds=i // 2), v)
                                for i, v in enumerate([5, None, 3, 9, 1, None, 7])],
                               "k int, t timestamp, v int")
    got = {r.k: r.m for r in prior_maximum(df, "t", ["k"], "v", "m", inclusive=True, buckets=2).collect()}
    assert got == {0: 5, 1: 5, 2: 5, 3: 9, 4: 9, 5: 9, 6: 9}


def test_equal_append_times_spread_over_ranges(spark):
    burst = spark.range(4000).select(F.lit("2024-01-01").cast("timestamp").alias("t"), F.col("id").alias("k"))
    sizes = [r["count"] for r in in_ranges(burst, ["t", "k"], 8).groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1500
    totals = running_total(burst.withColumn("n", F.lit(1)), "t", ["k"], "n", "total", buckets=8)
    assert totals.where("total <> k + 1").count() == 0
