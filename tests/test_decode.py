"""Strict decoding of the three logs, including malformed records."""

from __future__ import annotations

from featurelane.sources import decode

from .helpers import log_df

GOOD = '{"user_id": "u", "content_id": "c", "event_type": "view", "dwell_time_ms": 5, "timestamp": "%s"}'

# Payloads below are made up for the test, including deliberately broken ones.
INTERACTIONS = [
    (0, 0, GOOD % "2024-05-06T10:00:00Z", None),
    (0, 1, GOOD % "2024-05-06T10:00:00.123456789Z", None),     # fraction truncated to microseconds
    (0, 2, None, "null_value"),
    (0, 3, b'{"us\xff\xfer_id": "u"}', "bad_utf8"),
    (0, 4, '{"user_id": "u", "timestamp": "2024-05-06T10:00:00Z"', "bad_json"),        # truncated
    (0, 5, '{"user_id": "u", "user_id": "v", "timestamp": "2024-05-06T10:00:00Z"}', "bad_json"),  # repeated member
    (0, 6, '{"timestamp": "2024-05-06T10:00:00Z"} trailing', "bad_json"),
    (0, 7, '[{"timestamp": "2024-05-06T10:00:00Z"}]', "bad_json"),
    (0, 70, '{"timestamp": "2024-05-06T10:00:00Z"}]garbage', "bad_json"),   # closes an array that isn't there
    (0, 71, '{"timestamp": "2024-05-06T10:00:00Z"}],{"a": 1}', "bad_json"),
    (0, 72, '{"user_id": "a]b", "timestamp": "2024-05-06T10:00:00Z"}', None),
    (0, 73, '{"timestamp": "2024-05-06T10:00:00Z\\n"}', "bad_timestamp"),   # ends in a line feed
    (0, 8, GOOD % "2024-05-06T10:00:00+00:00", "bad_timestamp"),
    (0, 9, GOOD % "2024-05-06 10:00:00", "bad_timestamp"),
    (0, 10, GOOD % "n/a", "bad_timestamp"),
    (0, 11, GOOD % "2024-02-30T10:00:00Z", "bad_timestamp"),
    (0, 12, '{"user_id": "u", "timestamp": 1715108714000}', "bad_timestamp"),
    (0, 13, '{"user_id": "u"}', "bad_timestamp"),
    (0, 14, '{"user_id": 7, "content_id": null, "event_type": " Like ", "dwell_time_ms": "5", '
            '"timestamp": "1970-01-01T00:00:00Z", "context": {"text": "é😀"}}', None),
    (0, 15, '{"dwell_time_ms": 2147483648, "timestamp": "2024-05-06T10:00:00Z"}', None),
    (0, 16, '{"dwell_time_ms": 1.0, "timestamp": "2024-05-06T10:00:00Z"}', None),
    (0, 17, '{"dwell_time_ms": 2147483647, "timestamp": "2024-05-06T10:00:00Z"}', None),
]


def interactions(spark):
    rows = [(p, o, "2024-05-06 10:00:01", None, v) for p, o, v, _ in INTERACTIONS]
    rows.append(rows[0])           # a landed copy
    return log_df(spark, rows)


def test_reasons_and_split(spark):
    log = interactions(spark)
    good = {r.offset: r for r in decode.decode_interactions(log).collect()}
    bad = {r.offset: r.reason for r in decode.rejected_interactions(log).collect()}
    expected_bad = {o: reason for _, o, _, reason in INTERACTIONS if reason}
    assert bad == expected_bad
    assert set(good) == {o for _, o, _, reason in INTERACTIONS if not reason}
    assert good[1].row_time.microsecond == 123456
    odd = good[14]
    assert (odd.user_id, odd.content_id, odd.event_type, odd.dwell_time_ms) == (None, None, " Like ", None)
    assert good[15].dwell_time_ms is None and good[16].dwell_time_ms is None
    assert good[17].dwell_time_ms == 2147483647


def test_rejected_keep_raw_bytes(spark):
    got = {r.offset: bytes(r.value) for r in decode.rejected_interactions(interactions(spark)).collect()
           if r.value is not None}
    assert got[3] == b'{"us\xff\xfer_id": "u"}'


def test_feature_log_reasons(spark):
    rows = [
        (0, 0, "2024-05-06 11:00:00", b"e:f", '{"entity_id": "e", "feature_name": "f", "feature_value": "NaN", '
                                              '"computed_at": "2024-05-06T10:59:59Z"}'),
        (0, 1, "2024-05-06 11:00:00", None, '{"entity_id": "", "feature_name": "f"}'),
        (0, 2, "2024-05-06 11:00:00", None, '{"entity_id": "e", "feature_name": null}'),
        (0, 3, "2024-05-06 11:00:00", None, '{"entity_id": "e", "feature_name": "f", "feature_value": 0.5}'),
        (0, 4, "2024-05-06 11:00:00", None, '{"entity_id": "e", "feature'),
    ]
    log = log_df(spark, rows)
    good = {r.offset: r for r in decode.decode_feature_log(log).collect()}
    bad = {r.offset: r.reason for r in decode.rejected_feature_records(log).collect()}
    assert bad == {1: "no_entity", 2: "no_feature", 4: "bad_json"}
    assert good[0].feature_value == "NaN" and good[3].feature_value is None


def test_changelog_marks_deletes_and_undecodable(spark):
    rows = [(0, 0, "2024-05-06 11:00:00", "c1", '{"content_id": "c1", "category": "News"}'),
            (0, 1, "2024-05-06 11:00:00", "c1", None),
            (0, 2, "2024-05-06 11:00:00", "c1", "{bad")]
    got = {r.offset: r for r in decode.decode_changelog(log_df(spark, rows)).collect()}
    assert (got[0].decodable, got[0].is_delete, got[0].category, got[0].content_key) == (True, False, "News", "c1")
    assert (got[1].decodable, got[1].is_delete) == (False, True)
    assert (got[2].decodable, got[2].is_delete, got[2].category) == (False, False, None)
