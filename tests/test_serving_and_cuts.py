"""Lookups that read one bucket, and audits that ignore what lands while they run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurelane.operators import serving
from featurelane.plans import batch, jobs
from featurelane.plans import reference_sql as ref
from featurelane.sources.cuts import log_ends, up_to

from .conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from .helpers import GOLDEN_METADATA, event, golden_interactions, log_df, write_log_file


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookups_from_published_state_match_reference_sql(spark, folder):
    base = data_dir(folder)
    assert_same_rows(spark_rows(jobs.state_lookup_job(spark, base)), duck_rows(duck_for(base), ref.ENTITY_LOOKUP_SQL))


@pytest.mark.parametrize("new_session", [False, True])
def test_a_lookup_reads_one_bucket(spark, tmp_path, new_session):
    state = batch.latest_feature_state(spark, data_dir("sf0.001"))
    path = str(tmp_path / "it's state")
    serving.publish_state(state, path, 8)
    hot = state.groupBy("entity_id").count().orderBy(F.desc("count"), "entity_id").first()["entity_id"]
    expected = spark_rows(state.where(F.col("entity_id") == hot).select("feature_name", "feature_value"))
    reader = spark.newSession() if new_session else spark
    if new_session:
        spark.sql(f"DROP TABLE {serving._table_name(path)}")       # as after a restart; the files stay
    published = serving.published_state(reader, path, 8)
    holds = {r[0] for r in serving.entity_state(published, hot).select("_metadata.file_name").distinct().collect()}
    files = list((tmp_path / "it's state").glob("*.parquet"))
    assert len(holds) == 1 and len(files) == 8
    for file in files:
        if file.name not in holds:
            file.write_bytes(b"unreadable")
    reader.catalog.refreshTable(serving._table_name(path))
    found = serving.entity_state(serving.published_state(reader, path, 8), hot)
    assert_same_rows(spark_rows(found.select("feature_name", "feature_value")), expected)


def test_ends_cut_each_partition(spark):
    first = [(0, 1, "2024-01-01 00:00:00", None, "a"), (0, 5, "2024-01-01 00:00:00", None, "b"), (1, 0, "2024-01-01 00:00:00", None, "c")]
    more = [(0, 6, "2024-01-01 00:00:00", None, "d"), (1, 0, "2024-01-01 00:00:00", None, "c"), (2, 0, "2024-01-01 00:00:00", None, "e")]
    ends = log_ends({"one": log_df(spark, first), "none": log_df(spark, first).limit(0)})
    assert {tuple(r) for r in ends.collect()} == {("one", 0, 5), ("one", 1, 0)}
    cut = up_to(log_df(spark, first + more), ends, "one")
    assert cut.columns == log_df(spark, first).columns
    assert sorted(bytes(r["value"]) for r in cut.collect()) == [b"a", b"b", b"c", b"c"]
    assert up_to(log_df(spark, first), ends, "none").count() == 0


def test_an_audit_can_be_repeated_after_more_has_landed(spark, tmp_path):
    folders = {name: tmp_path / name for name in ("interactions", "changelog", "features")}
    for folder in folders.values():
        folder.mkdir()
    write_log_file(str(folders["interactions"] / "0.parquet"), [row[:5] for row in golden_interactions()])
    write_log_file(str(folders["changelog"] / "0.parquet"), GOLDEN_METADATA)

    def feature(offset, value):
        record = {"entity_id": "u1", "feature_name": "click_rate", "feature_value": value, "computed_at": "2024-01-01T10:59:59Z"}
        return (0, offset, "2024-01-01 11:00:40", "u1:click_rate", record)
    write_log_file(str(folders["features"] / "0.parquet"), [feature(0, "0.5")])
    paths = [str(folder) for folder in folders.values()]
    first = spark_rows(jobs.run_skew_audit(spark, *paths, str(tmp_path / "first"))[0])
    assert first
    write_log_file(str(folders["interactions"] / "1.parquet"),
                   [(0, 100, "2024-01-01 15:00:00", None, event("u1", "c1", "click", 0, "10:30:00"))])
    write_log_file(str(folders["features"] / "1.parquet"), [feature(1, "0.9")])
    again = jobs.run_skew_audit(spark, *paths, str(tmp_path / "again"), ends=str(tmp_path / "first" / "ends"))[0]
    assert_same_rows(spark_rows(again), first)
    assert spark_rows(jobs.run_skew_audit(spark, *paths, str(tmp_path / "new"))[0]) != first
