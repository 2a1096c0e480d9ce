"""Building small landed logs in tests."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from featurelane.sources.logs import LOG_SCHEMA

UTC = datetime.timezone.utc


def ts(text: str) -> datetime.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def payload(value) -> bytes | None:
    if value is None or isinstance(value, bytes):
        return value
    if isinstance(value, str):
        return value.encode("utf-8")
    return json.dumps(value).encode("utf-8")


def log_rows(rows):
    """Rows of (partition, offset, timestamp, key, value) with keys and values
    given as text, bytes, JSON-able objects or None."""
    out = []
    for partition, offset, at, key, value in rows:
        at = ts(at) if isinstance(at, str) else at
        out.append((partition, offset, at, payload(key), payload(value)))
    return out


def log_df(spark, rows):
    return spark.createDataFrame(log_rows(rows), LOG_SCHEMA)


def write_log_file(path: str, rows, mtime: float | None = None) -> None:
    """Write one landed log file with pyarrow (optionally with a set modification time)."""
    data = log_rows(rows)
    table = pa.table({
        "partition": pa.array([r[0] for r in data], pa.int32()),
        "offset": pa.array([r[1] for r in data], pa.int64()),
        "timestamp": pa.array([r[2] for r in data], pa.timestamp("us", tz="UTC")),
        "key": pa.array([r[3] for r in data], pa.binary()),
        "value": pa.array([r[4] for r in data], pa.binary()),
    })
    pq.write_table(table, path)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def event(user, content, kind, dwell, at):
    """An interaction payload with the event time ``2024-01-01T<at>Z``."""
    return {"user_id": user, "content_id": content, "event_type": kind, "dwell_time_ms": dwell,
            "timestamp": f"2024-01-01T{at}Z"}


# Boundary and lateness cases, in arrival order; the last column is the file
# (micro-batch) each arrives in when fed as a stream.
GOLDEN_EVENTS = [
    ("u1", "c1", "view", 1000, "10:00:00", 0),    # window start is inclusive
    ("u1", "c1", "click", 0, "10:04:59", 0),      # last second of a slide
    ("u1", "c1", "like", 0, "10:05:00", 0),       # first second of the next
    ("u1", "c2", "view", 2003, "10:14:59", 0),    # a dwell mean of 500.5 truncates
    ("u2", "c1", "share", 0, "10:15:00", 0),      # share with no views
    ("u2", "c9", "click", 0, "10:30:00", 0),      # content without metadata
    ("u1", "c2", "like", 0, "10:59:59", 0),       # last second of the hour
    ("u1", "c1", "view", 5000, "11:00:00", 0),    # window end is exclusive
    ("u2", "c2", "view", 3000, "11:00:29", 0),    # watermark 10:59:59; the hour stays open
    ("u2", "c1", "view", 4001, "10:59:00", 1),    # behind the watermark but counted
    ("u1", "c1", "click", 0, "11:00:30", 2),      # watermark 11:00:00; the hour closes
    ("u1", "c1", "like", 0, "10:59:30", 3),       # dropped from windows ending 11:00 only
    ("zz", "zz", "view", 0, "13:00:00", 4),       # closes the remaining windows
]


def golden_interactions(with_closer: bool = False):
    """The golden events as (partition, offset, timestamp, key, value, file) rows."""
    rows = []
    events = GOLDEN_EVENTS if with_closer else GOLDEN_EVENTS[:-1]
    for i, (u, c, kind, dwell, at, file) in enumerate(events):
        rows.append((0, i, ts("2024-01-01 14:00:00") + datetime.timedelta(seconds=i), None,
                     event(u, c, kind, dwell, at), file))
    return rows


GOLDEN_METADATA = [
    (0, 0, "2024-01-01 00:00:00", "c1", {"content_id": "c1", "category": "sci-fi", "creator_id": "k1",
                                         "publish_timestamp": "2023-12-31T12:00:00Z"}),
    (0, 1, "2024-01-01 00:00:01", "c2", {"content_id": "c2", "category": "news", "creator_id": "k2",
                                         "publish_timestamp": "2023-12-31T12:00:00Z"}),
]

# Batch features of the golden events (without the closing event).
GOLDEN_FEATURES = {
    ("u1", "click_rate", "2024-01-01T10:59:59Z"): 1 / 6,
    ("u1", "avg_dwell_time", "2024-01-01T10:59:59Z"): 500,
    ("u1", "affinity_sci-fi", "2024-01-01T10:59:59Z"): 4,
    ("u1", "affinity_news", "2024-01-01T10:59:59Z"): 2,
    ("u1", "click_rate", "2024-01-01T11:59:59Z"): 0.5,
    ("u1", "avg_dwell_time", "2024-01-01T11:59:59Z"): 2500,
    ("u1", "affinity_sci-fi", "2024-01-01T11:59:59Z"): 2,
    ("u2", "click_rate", "2024-01-01T10:59:59Z"): 1 / 3,
    ("u2", "avg_dwell_time", "2024-01-01T10:59:59Z"): 1333,
    ("u2", "affinity_sci-fi", "2024-01-01T10:59:59Z"): 2,
    ("u2", "click_rate", "2024-01-01T11:59:59Z"): 0.0,
    ("u2", "avg_dwell_time", "2024-01-01T11:59:59Z"): 3000,
    ("u2", "affinity_news", "2024-01-01T11:59:59Z"): 1,
    **{("c1", "engagement_rate", f"2024-01-01T{t}Z"): 0.0
       for t in ["10:04:59", "10:19:59", "10:24:59", "10:29:59", "11:14:59"]},
    **{("c1", "engagement_rate", f"2024-01-01T{t}Z"): 0.5 for t in ["11:04:59", "11:09:59"]},
    **{("c1", "engagement_rate", f"2024-01-01T{t}Z"): 1.0 for t in ["10:09:59", "10:14:59", "10:59:59"]},
    **{("c2", "engagement_rate", f"2024-01-01T{t}Z"): 0.0
       for t in ["10:14:59", "10:19:59", "10:24:59", "10:59:59", "11:14:59"]},
    **{("c2", "engagement_rate", f"2024-01-01T{t}Z"): 1.0 for t in ["11:04:59", "11:09:59"]},
    **{("c9", "engagement_rate", f"2024-01-01T{t}Z"): 0.0 for t in ["10:34:59", "10:39:59", "10:44:59"]},
}
