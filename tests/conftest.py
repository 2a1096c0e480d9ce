"""Shared fixtures: one local Spark session, test-data folders and comparisons.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import time

import duckdb
import pytest

from featurelane.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["interaction_log", "content_changelog", "feature_log", "operator_metrics", "lookup_requests"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false",
        "spark.featurelane.decodeTasks": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", float(f"{v:.10g}"))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalize_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list:
    statements = [s for s in sql.split(";") if s.strip()]
    for s in statements[:-1]:
        con.execute(s)
    return normalize_rows(con.execute(statements[-1]).fetchall())


def assert_same_rows(actual: list, expected: list):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  got      {a}\n  expected {e}"
