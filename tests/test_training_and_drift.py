"""Training rows and drift against plain computations over small logs."""

from __future__ import annotations

import datetime

import numpy as np

from featurelane.operators import metadata as meta
from featurelane.operators.drift import feature_drift
from featurelane.operators.training import training_set
from featurelane.sources import decode

from .helpers import log_df, ts

UTC = datetime.timezone.utc


def test_training_rows_know_only_complete_windows(spark):
    rng = np.random.default_rng(7)
    rows = []
    for offset in range(160):
        at = ts("2024-01-01 00:00:00") + datetime.timedelta(minutes=int(rng.integers(0, 600)))
        rows.append((0, offset, "2024-01-02 00:00:00", None, {
            "user_id": [None, "", "a", "b"][min(3, rng.integers(0, 8))], "content_id": f"c{rng.integers(0, 3)}", "event_type": str(rng.choice(["view", "click", "like"])),
            "dwell_time_ms": [None, 100, 205][rng.integers(0, 3)], "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ")}))
    changes = [(0, 0, "2023-12-31 00:00:00", "c0", {"content_id": "c0", "category": "news"}),
               (0, 1, "2024-01-01 05:00:00", "c0", {"content_id": "c0", "category": "drama"}),
               (0, 2, "2024-01-01 02:00:00", "c1", {"content_id": "c1", "category": "news"})]
    events = decode.decode_interactions(log_df(spark, rows)).checkpoint()
    enriched = meta.enrich_as_of(events, meta.versions(decode.decode_changelog(log_df(spark, changes))))
    got = {r.offset: r for r in training_set(events, enriched).collect()}

    plain = [(r[1], r[4], datetime.datetime.fromisoformat(r[4]["timestamp"].replace("Z", "+00:00")).timestamp()) for r in rows]

    def category(event, at):
        begun = [c[4]["category"] for c in changes if c[3] == event["content_id"] and ts(c[2]).timestamp() <= at]
        return begun[-1] if begun else None

    def newest(at, size, slide, fits):
        """Events of the newest window that ended by ``at`` and holds an event that fits."""
        ends = {t // slide * slide + size - k * slide for _, e, t in plain if fits(e, t) for k in range(size // slide)}
        ends = [end for end in ends if end <= at]
        return [e for _, e, t in plain if fits(e, t) and max(ends) - size <= t < max(ends)] if ends else None
    for offset, event, at in plain:
        user, row = event["user_id"], got[offset]
        own = newest(at, 3600, 3600, lambda e, t: e["user_id"] == user) if user else None
        assert row.click_rate == (sum(e["event_type"] == "click" for e in own) / len(own) if own else None)
        dwell = [e["dwell_time_ms"] for e in own or [] if e["dwell_time_ms"] is not None]
        assert row.avg_dwell_time == (sum(dwell) // len(dwell) if dwell else None)
        near = newest(at, 900, 300, lambda e, t: e["content_id"] == event["content_id"])
        kinds = [e["event_type"] for e in near or []]
        assert row.engagement_rate == (None if near is None else kinds.count("like") / kinds.count("view") if "view" in kinds else 0.0)
        assert row.category == category(event, at)
        same = newest(at, 3600, 3600, lambda e, t: e["user_id"] == user and category(e, t) == row.category) if user and row.category else None
        assert row.category_affinity == (len(same) if same else None)
    assert len(got) == len(rows) and any(r.category_affinity for r in got.values())


def test_drift_equals_a_plain_comparison(spark):
    rng = np.random.default_rng(1)
    days = {"2024-05-06": [0.0, 1.0, 2.0], "2024-05-07": [1.0, 5.0], "2024-05-09": [2.0]}
    rows = [("f", f"{day}T0{k % 10}:59:59Z", str(rng.choice(values))) for day, values in days.items() for k in range(31)]
    odd = [("f", "2024-05-07T10:59:59Z", "NaN"), ("f", "2024-05-07 10:59:59", "1"), ("f", "2024-05-31T25:00:00Z", "1"), ("g", "2024-05-07T10:59:59Z", None),
           ("f", "2024-05-07T10:59:59Z", "-0.0"), ("g", "2024-05-08T10:59:59Z", "3"), ("f", None, "1"), ("f", "2024-05-07T10:59:59Z", "text")]
    got = {(r.feature_name, str(r.day)): tuple(r)[2:] for r in feature_drift(
        spark.createDataFrame(rows + odd, "feature_name string, computed_at string, feature_value string")).collect()}
    values = {day: sorted([float(v) for _, at, v in rows if at.startswith(day)] + [0.0] * (day == "2024-05-07")) for day in days}

    def share(day, x):
        return sum(v <= x for v in values[day]) / len(values[day])
    distance = max(abs(share("2024-05-06", x) - share("2024-05-07", x)) for x in (0, 1, 2, 5))
    assert got == {("f", "2024-05-06"): (31, 31, values["2024-05-06"][15], None),
                   ("f", "2024-05-07"): (34, 32, values["2024-05-07"][15], distance),
                   ("f", "2024-05-09"): (31, 31, 2.0, None), ("g", "2024-05-07"): (1, 0, None, None), ("g", "2024-05-08"): (1, 1, 3.0, None)}


def test_events_are_joined_once_for_each_kind_of_key(spark):
    events = spark.createDataFrame([(0, 0, "a", "c", "view", 1, ts("2024-01-01 10:00:00")), (0, 1, "a", "c", "view", 1, ts("2024-01-01 11:00:00"))],
                                   "partition int, offset long, user_id string, content_id string, event_type string, dwell_time_ms int, row_time timestamp")
    rows = training_set(events, events.selectExpr("*", "'x' as category"))
    # By record, content and user, and one join of the user's features among themselves.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 4
    assert [r.category_affinity for r in rows.orderBy("offset").collect()] == [None, 1]
