"""Feature definitions on hand-checked boundary events."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurelane.operators import features as feat
from featurelane.operators import metadata as meta
from featurelane.sources import decode

from .helpers import GOLDEN_FEATURES, GOLDEN_METADATA, event, golden_interactions, log_df


def golden(spark):
    events = decode.decode_interactions(log_df(spark, [r[:5] for r in golden_interactions()]))
    changelog = decode.decode_changelog(log_df(spark, GOLDEN_METADATA))
    return events, changelog


def test_golden_batch_features(spark):
    events, changelog = golden(spark)
    enriched = meta.enrich(events, meta.latest_published(changelog))
    got = {(r.entity_id, r.feature_name, r.computed_at): r.feature_value
           for r in feat.all_features(events, enriched).collect()}
    assert set(got) == set(GOLDEN_FEATURES)
    for key, expected in GOLDEN_FEATURES.items():
        assert float(got[key]) == expected, key
    assert got[("u1", "avg_dwell_time", "2024-01-01T10:59:59Z")] == "500"
    assert got[("u1", "click_rate", "2024-01-01T10:59:59Z")] == "0.16666666666666666"


def test_user_hour_features_counts_and_laws(spark):
    events, _ = golden(spark)
    rows = feat.user_hour_features(events).collect()
    for r in rows:
        assert r.clicks <= r.events and r.dwell_events <= r.events
        assert 0.0 <= r.click_rate <= 1.0
    u1 = next(r for r in rows if r.entity_id == "u1" and r.computed_at == "2024-01-01T10:59:59Z")
    assert (u1.events, u1.clicks, u1.dwell_events, u1.dwell_sum, u1.avg_dwell_time) == (6, 1, 6, 3003, 500)


def test_every_event_lands_in_three_sliding_windows(spark):
    events, _ = golden(spark)
    agg = feat.engagement_aggregates(events)
    assert agg.agg(F.sum("events")).first()[0] == 3 * events.count()


def test_dwell_edge_cases(spark):
    rows = [
        (0, 0, "2024-01-01 12:00:00", None, event("u", "c", "view", -15, "10:00:00")),
        (0, 1, "2024-01-01 12:00:01", None, event("u", "c", "view", 0, "10:00:01")),
        (0, 2, "2024-01-01 12:00:02", None, {"user_id": "v", "content_id": "c", "event_type": "view",
                                             "dwell_time_ms": None, "timestamp": "2024-01-01T10:00:00Z"}),
        # a string dwell is not an integer and reads as null
        (0, 3, "2024-01-01 12:00:03", None, {"user_id": "v", "content_id": "c", "event_type": "Click",
                                             "dwell_time_ms": "5", "timestamp": "2024-01-01T10:00:00Z"}),
    ]
    out = {r.entity_id: r for r in feat.user_hour_features(decode.decode_interactions(log_df(spark, rows))).collect()}
    assert out["u"].avg_dwell_time == -7          # -15 / 2 truncated toward zero
    assert out["v"].avg_dwell_time is None and out["v"].dwell_events == 0 and out["v"].dwell_sum == 0
    assert out["v"].click_rate == 0.0             # 'Click' is not a click


def test_engagement_can_exceed_one_and_is_zero_without_views(spark):
    rows = [(0, i, "2024-01-01 12:00:00", None, event("u", "c", kind, 0, "10:01:00"))
            for i, kind in enumerate(["view", "like", "share", "like"])]
    rows.append((0, 9, "2024-01-01 12:00:00", None, event("u", "d", "like", 0, "10:01:00")))
    out = {(r.entity_id, r.computed_at): r.engagement_rate
           for r in feat.engagement_rate(decode.decode_interactions(log_df(spark, rows))).collect()}
    assert out[("c", "2024-01-01T10:14:59Z")] == 3.0
    assert out[("d", "2024-01-01T10:14:59Z")] == 0.0


def test_affinity_keeps_category_text_exactly(spark):
    rows = [(0, 0, "2024-01-01 12:00:00", None, event("u", "c1", "view", 0, "10:01:00")),
            (0, 1, "2024-01-01 12:00:00", None, event("u", "c2", "view", 0, "10:02:00"))]
    cl = [(0, 0, "2024-01-01 00:00:00", "c1", {"content_id": "c1", "category": "Drama", "creator_id": None,
                                               "publish_timestamp": None}),
          (0, 1, "2024-01-01 00:00:00", "c2", {"content_id": "c2", "category": "drama é", "creator_id": None,
                                               "publish_timestamp": None})]
    events = decode.decode_interactions(log_df(spark, rows))
    snap = meta.latest_published(decode.decode_changelog(log_df(spark, cl)))
    names = {r.feature_name for r in feat.category_affinity(meta.enrich(events, snap)).collect()}
    assert names == {"affinity_Drama", "affinity_drama é"}
