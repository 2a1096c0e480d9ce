"""The slowest partition's watermark against a plain replay."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from featurelane.operators.slowest import slowest_partition_watermark

from .helpers import ts

START = ts("2024-01-01 10:00:00")


def arrivals():
    """Events of five partitions, one of which falls silent for long spells, with bursts of one append time."""
    rng = np.random.default_rng(4)
    log, out = 0.0, []
    for offset in range(900):
        log += float(rng.choice([0, 0, 0.5, 1, 7]))
        partition = int(rng.choice([0, 1, 2, 3] if offset // 100 % 2 else [0, 1, 2, 3, 4], p=None))
        event = log * 20 - float(rng.choice([0, 5, 40, 4000], p=[0.6, 0.2, 0.15, 0.05])) - 300 * (partition == 4)
        out.append((partition, offset, START + datetime.timedelta(seconds=log), START + datetime.timedelta(seconds=event)))
    return out


def replay(rows):
    """Both watermarks and the closed windows, event by event."""
    seen, mark, mark_all, previous, out = {}, None, None, None, {}
    delay = datetime.timedelta(seconds=30)
    for partition, offset, log, row in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if seen:
            awake = [top for p, (top, last) in seen.items() if p == previous or (log - last).total_seconds() <= 5]
            mark = max(filter(None, [mark, min(awake) - delay]))
            mark_all = max(filter(None, [mark_all, min(top for top, _ in seen.values()) - delay]))
        second = row.timestamp()
        ends = [second // 300 * 300 + 900 - 300 * k for k in range(3)]
        closed = mark.timestamp() if mark else float("-inf")
        out[partition, offset] = (mark, mark_all, second // 3600 * 3600 + 3600 <= closed, sum(end <= closed for end in ends))
        seen[partition] = (max(row, seen[partition][0]) if partition in seen else row, log)
        previous = partition
    return out


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_watermark_equals_a_replay(spark, buckets):
    rows = arrivals()
    df = spark.createDataFrame(rows, "partition int, offset long, log_time timestamp, row_time timestamp").repartition(5)
    got = {(r[0], r[1]): tuple(v.replace(tzinfo=datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in r[3:])
           for r in slowest_partition_watermark(df, buckets=buckets).collect()}
    want = replay(rows)
    assert got == want
    assert any(a != b for a, b, _, _ in want.values()) and any(hourly for _, _, hourly, _ in want.values())


def test_no_events_and_one(spark):
    schema = "partition int, offset long, log_time timestamp, row_time timestamp"
    assert slowest_partition_watermark(spark.createDataFrame([], schema)).count() == 0
    only = slowest_partition_watermark(spark.createDataFrame([(0, 0, START, START)], schema)).first()
    assert tuple(only)[3:] == (None, None, False, 0)
