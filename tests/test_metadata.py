"""Changelog reductions, validity intervals and as-of enrichment."""

from __future__ import annotations

import random

from featurelane.operators import metadata as meta
from featurelane.sources import decode

from .helpers import event, log_df, ts


def record(cid, category, published):
    return {"content_id": cid, "category": category, "creator_id": "k", "publish_timestamp": published}


CHANGELOG = [
    (0, 0, "2024-01-01 09:00:00", "c1", record("c1", "sci-fi", "2024-01-01T09:00:00Z")),
    (0, 1, "2024-01-01 09:05:00", "c1", record("c1", "drama", "2024-01-01T08:00:00Z")),   # later, published earlier
    (0, 2, "2024-01-01 09:10:00", "c2", record("c2", "news", "2024-01-01T09:00:00Z")),
    (0, 3, "2024-01-01 09:15:00", "c2", record("c2", None, "2024-01-01T10:00:00Z")),      # null column
    (0, 4, "2024-01-01 09:20:00", "c3", record("c3", "comedy", "2024-01-01T09:00:00Z")),
    (0, 5, "2024-01-01 09:25:00", "c3", None),                                             # delete
    (0, 6, "2024-01-01 09:30:00", "c4", "{not json"),                                      # undecodable, ignored
    (0, 5, "2024-01-01 09:25:00", "c3", None),                                             # landed copy
]


def test_upsert_snapshot_by_log_order(spark):
    snap = {r.content_id: r for r in meta.upsert_snapshot(decode.decode_changelog(log_df(spark, CHANGELOG))).collect()}
    assert set(snap) == {"c1", "c2"}
    assert snap["c1"].category == "drama" and snap["c1"].offset == 1
    assert snap["c2"].category is None and snap["c2"].publish_timestamp == "2024-01-01T10:00:00Z"


def test_latest_published_column_by_column(spark):
    snap = {r.content_id: r for r in meta.latest_published(decode.decode_changelog(log_df(spark, CHANGELOG))).collect()}
    assert snap["c1"].category == "sci-fi"
    assert snap["c2"].category == "news" and snap["c2"].publish_timestamp == "2024-01-01T10:00:00Z"
    assert snap["c3"].category == "comedy"           # deletes are ignored here
    assert "c4" not in snap


def test_null_publication_time_sorts_last(spark):
    rows = [(0, 0, "2024-01-01 09:00:00", "c", record("c", "late", None)),
            (0, 1, "2024-01-01 09:01:00", "c", record("c", "early", "2024-01-01T09:00:00Z"))]
    snap = meta.latest_published(decode.decode_changelog(log_df(spark, rows))).first()
    assert snap.category == "late" and snap.publish_timestamp == "2024-01-01T09:00:00Z"


def test_snapshot_diff(spark):
    cl = decode.decode_changelog(log_df(spark, CHANGELOG))
    diff = {r.content_id: r for r in meta.snapshot_diff(meta.upsert_snapshot(cl), meta.latest_published(cl)).collect()}
    assert set(diff) == {"c1", "c2", "c3"}
    assert (diff["c3"].in_upsert, diff["c3"].in_published) == (False, True)


def test_versions_end_at_the_next_record_or_delete(spark):
    v = {r.offset: r for r in meta.versions(decode.decode_changelog(log_df(spark, CHANGELOG))).collect()}
    assert set(v) == {0, 1, 2, 3, 4}
    assert v[0].valid_to == v[1].valid_from and v[1].valid_to is None
    assert v[4].valid_to == ts("2024-01-01 09:25:00").replace(tzinfo=None)


def test_enrich_as_of_matches_brute_force(spark):
    rng = random.Random(7)
    cl_rows, offsets = [], {}
    for i in range(60):
        cid = f"c{rng.randrange(5)}"
        at = f"2024-01-01 {rng.randrange(8, 12):02d}:{rng.randrange(60):02d}:00"
        value = None if rng.random() < 0.15 else record(cid, rng.choice(["a", "b", None]), None)
        cl_rows.append((0, i, at, cid, value))
        offsets[i] = at
    cl_rows.sort(key=lambda r: r[2])
    cl_rows = [(0, i, at, k, v) for i, (_, _, at, k, v) in enumerate(cl_rows)]
    ev_rows = [(1, i, "2024-01-02 00:00:00", None,
                event(f"u{i % 3}", f"c{rng.randrange(6)}", "view", 1,
                      f"{rng.randrange(7, 13):02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}")
                ) for i in range(300)]
    events = decode.decode_interactions(log_df(spark, ev_rows))
    versions = meta.versions(decode.decode_changelog(log_df(spark, cl_rows)))
    got = {(r.partition, r.offset): (r.category, r.version_offset)
           for r in meta.enrich_as_of(events, versions, bucket_seconds=1800).collect()}
    vs = versions.collect()
    expected = {}
    for e in events.collect():
        hits = [v for v in vs if v.content_id == e.content_id and v.valid_from <= e.row_time
                and (v.valid_to is None or e.row_time < v.valid_to)]
        assert len(hits) <= 1
        if hits:
            expected[(e.partition, e.offset)] = (hits[0].category, hits[0].offset)
    assert got == expected and expected


def test_enrich_as_of_reaches_far_future_events(spark):
    cl_rows = [(0, i, "2024-01-01 08:00:00", f"c{i}", record(f"c{i}", "a", None)) for i in range(20)]
    far = {**event("u", "c3", "view", 1, "10:00:00"), "timestamp": "9998-01-01T00:00:00Z"}
    ev_rows = [(1, 0, "2024-01-02 00:00:00", None, far),
               (1, 1, "2024-01-02 00:00:00", None, event("u", "c4", "view", 1, "07:00:00"))]      # before any version
    joined = meta.enrich_as_of(decode.decode_interactions(log_df(spark, ev_rows)),
                               meta.versions(decode.decode_changelog(log_df(spark, cl_rows)))).select("offset", "version_offset")
    assert [tuple(r) for r in joined.collect()] == [(0, 3)]
