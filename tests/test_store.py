"""Serving views over the feature log."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from featurelane.operators import store
from featurelane.sources import decode

from .helpers import log_df, ts


def rec(entity, name, value, label):
    return {"entity_id": entity, "feature_name": name, "feature_value": value, "computed_at": label}


FEATURES = [
    (0, 0, "2024-01-01 11:00:05", b"u:f", rec("u", "f", "0.5", "2024-01-01T10:59:59Z")),
    (0, 1, "2024-01-01 12:00:05", b"u:f", rec("u", "f", "0.7", "2024-01-01T11:59:59Z")),
    (1, 0, "2024-01-01 12:30:00", b"u:f", rec("u", "f", "0.6", "2024-01-01T10:59:59Z")),   # older window, last
    (0, 2, "2024-01-01 12:30:00", b"u:f", rec("u", "f", None, "2024-01-01T11:59:59Z")),    # same time, lower partition
    (0, 3, "2024-01-01 12:40:00", b"c:g", rec("c", "g", "1", "2024-01-01 12:14:59")),       # a label with a space
    (0, 3, "2024-01-01 12:40:00", b"c:g", rec("c", "g", "1", "2024-01-01 12:14:59")),       # landed copy
]


def records(spark):
    return decode.decode_feature_log(log_df(spark, FEATURES))


def test_latest_state_by_arrival(spark):
    state = {(r.entity_id, r.feature_name): r for r in store.latest_state(records(spark)).collect()}
    assert state[("u", "f")].feature_value == "0.6"
    assert state[("u", "f")].computed_at == "2024-01-01T10:59:59Z"


def test_last_write_per_window_and_conflicts(spark):
    last = {(r.entity_id, r.computed_at): r.feature_value
            for r in store.last_write_per_window(records(spark)).collect()}
    assert last[("u", "2024-01-01T10:59:59Z")] == "0.6"
    assert last[("u", "2024-01-01T11:59:59Z")] is None
    conflicts = {r.computed_at: r for r in store.value_conflicts(records(spark)).collect()}
    assert set(conflicts) == {"2024-01-01T10:59:59Z", "2024-01-01T11:59:59Z"}
    c = conflicts["2024-01-01T11:59:59Z"]
    assert (c.records, c.distinct_values, c.first_value, c.last_value) == (2, 2, "0.7", None)


def test_regressions(spark):
    reg = store.state_regressions(records(spark)).collect()
    assert len(reg) == 1
    r = reg[0]
    assert (r.state_computed_at, r.newest_computed_at) == ("2024-01-01T10:59:59Z", "2024-01-01T11:59:59Z")
    assert r.newest_received_at == datetime.datetime(2024, 1, 1, 12, 0, 5)


def test_entity_map_and_lookup(spark):
    state = store.latest_state(records(spark))
    m = {r.entity_id: r.features for r in store.entity_feature_map(state).collect()}
    assert m["u"]["f"]["value"] == "0.6"
    requests = spark.createDataFrame(
        [(1, ts("2024-01-01 13:00:00"), "u"), (1, ts("2024-01-01 13:00:00"), "u"), (2, ts("2024-01-01 13:00:00"), " U "),
         (3, ts("2024-01-01 13:00:00"), None), (4, ts("2024-01-01 13:00:00"), "")],
        "request_id bigint, requested_at timestamp, entity_id string")
    now = F.lit("2024-01-01 13:00:00").cast("timestamp")
    hits = store.lookup(requests, state, now).collect()
    assert [(r.request_id, r.feature_name, r.age_seconds) for r in hits] == [(1, "f", 1800.0)]
    misses = {r.request_id: (r.reason, r.normalized_hit) for r in store.lookup_misses(requests, state).collect()}
    assert misses == {2: ("unknown", True), 3: ("null_or_empty", False), 4: ("null_or_empty", False)}


def test_lookup_as_of_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        at = ts("2024-01-01 10:00:00") + datetime.timedelta(minutes=rng.randrange(600))
        rows.append((rng.randrange(2), i, at, None,
                     rec(f"e{rng.randrange(4)}", f"f{rng.randrange(3)}", str(rng.random()), f"L{i}")))
    recs = decode.decode_feature_log(log_df(spark, rows))
    reqs = [(i, ts("2024-01-01 09:00:00") + datetime.timedelta(minutes=rng.randrange(800)), f"e{rng.randrange(5)}")
            for i in range(80)]
    requests = spark.createDataFrame(reqs, "request_id bigint, requested_at timestamp, entity_id string")
    got = {(r.request_id, r.feature_name): (r.computed_at, r.age_seconds)
           for r in store.lookup_as_of(requests, recs, bucket_seconds=3600).collect()}
    all_recs = recs.collect()
    expected = {}
    for rid, at, entity in reqs:
        at = at.replace(tzinfo=None)
        best = {}
        for r in all_recs:
            if r.entity_id == entity and r.received_at <= at:
                key = (r.received_at, r.partition, r.offset)
                if r.feature_name not in best or key > best[r.feature_name][0]:
                    best[r.feature_name] = (key, r)
        for name, (_, r) in best.items():
            expected[(rid, name)] = (r.computed_at, (at - r.received_at).total_seconds())
    assert got == expected and expected


def test_compaction_keeps_last_per_key(spark):
    log = log_df(spark, FEATURES)
    got = {(r.partition, bytes(r.key)): r.offset for r in store.compacted(log).collect()}
    assert got == {(0, b"u:f"): 2, (1, b"u:f"): 0, (0, b"c:g"): 3}
