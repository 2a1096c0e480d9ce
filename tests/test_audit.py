"""The skew audit's comparison rule."""

from __future__ import annotations

from featurelane.operators import audit

CASES = [
    ("e1", "2", "2.0", "YES"),
    ("e2", "0.333333", "0.3333333333333333", "YES"),
    ("e3", "0.00001", "0.0", "NO"),          # the bound is strict
    ("e4", "abc", "abc", "YES"),             # text fallback
    ("e5", "NaN", "NaN", "NO"),              # NaN never matches
    ("e6", None, "1.0", "NO"),               # a null stream value reads as 'None'
    ("e7", "0.5", None, "PENDING"),          # no batch row
    ("e8", " 1e-4 ", "1.0E-4", "YES"),       # white space and scientific notation
    ("e9", None, None, "YES"),               # both null: the text 'None' on both sides
]


def frames(spark):
    stream = spark.createDataFrame([(e, "f", "t", s) for e, s, _, _ in CASES],
                                   "entity_id string, feature_name string, computed_at string, feature_value string")
    batch_rows = [(e, "f", "t", b) for e, s, b, status in CASES if status != "PENDING"]
    batch_rows.append(("only_batch", "f", "t", "0.5"))
    batch = spark.createDataFrame(batch_rows, "entity_id string, feature_name string, computed_at string, "
                                              "feature_value string")
    return stream, batch


def test_statuses(spark):
    stream, batch = frames(spark)
    got = {r.entity_id: r.status for r in audit.compare(stream, batch).collect()}
    assert got == {e: status for e, _, _, status in CASES}


def test_summary_law_and_missing(spark):
    stream, batch = frames(spark)
    s = audit.summary(audit.compare(stream, batch)).first()
    assert s.matches + s.mismatches + s.pending == s.stream_keys == len(CASES)
    missing = [r.entity_id for r in audit.missing_in_stream(stream, batch).collect()]
    assert missing == ["only_batch"]
    per = audit.by_feature(audit.compare(stream, batch)).first()
    assert per.mismatch_share == per.mismatches / (per.matches + per.mismatches)
