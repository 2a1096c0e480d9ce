"""Encoding round trips, log statistics and the batch jobs."""

from __future__ import annotations

import os
import tempfile

from featurelane.operators import logstats
from featurelane.plans import jobs
from featurelane.sources import decode
from featurelane.sources.logs import LOG_SCHEMA

from .helpers import golden_interactions, log_df


def test_log_counts_and_empty_log(spark):
    rows = [r[:5] for r in golden_interactions()]
    logs = {"a": log_df(spark, rows + rows[:2]), "b": spark.createDataFrame([], LOG_SCHEMA)}
    got = {r.log: r for r in logstats.log_counts(logs).collect()}
    assert (got["a"].records, got["a"].rows, got["a"].partitions) == (12, 14, 1)
    assert (got["b"].records, got["b"].rows, got["b"].partitions, got["b"].first_log_time) == (0, 0, 0, None)


def test_repeated_records_compare_raw_bytes(spark):
    v = b'{"user_id": "u", "timestamp": "2024-01-01T10:00:00Z"}'
    rows = [(0, 1, "2024-01-01 10:00:00", None, v), (0, 5, "2024-01-01 10:00:01", None, v),
            (0, 5, "2024-01-01 10:00:01", None, v),                          # a landed copy
            (0, 9, "2024-01-01 10:00:02", b"k", v),                          # another key
            (0, 7, "2024-01-01 10:00:03", None, v.replace(b": ", b":")),     # other spacing
            (1, 2, "2024-01-01 10:00:04", None, v)]
    got = [tuple(r) for r in logstats.repeated_records(log_df(spark, rows)).collect()]
    assert got == [(0, 1, 5, 2)]


def test_event_time_bounds_widen_to_five_minutes(spark):
    events = decode.decode_interactions(log_df(spark, [r[:5] for r in golden_interactions()]))
    b = logstats.event_time_bounds(events).first()
    assert (str(b.lo), str(b.hi)) == ("2024-01-01 10:00:00", "2024-01-01 11:05:00")
