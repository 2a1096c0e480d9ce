"""Loading and decoding the landed tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.session import checkpoint_root
from featurelane.sources import decode
from featurelane.sources.logs import (read_log, read_lookup_requests, read_operator_metrics,
                                      table_path)

INTERACTION_LOG = "interaction_log"
CONTENT_CHANGELOG = "content_changelog"
FEATURE_LOG = "feature_log"
OPERATOR_METRICS = "operator_metrics"
LOOKUP_REQUESTS = "lookup_requests"


def log(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_log(spark, table_path(base, name))


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where several branches of one plan read the same decoded rows: the
    JSON is parsed once, and the lineage a lost executor would replay stops
    at the written files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def events(spark: SparkSession, base: str, distinct: bool = True, materialize: bool = False) -> DataFrame:
    """Decoded interaction events."""
    ev = decode.decode_interactions(log(spark, base, INTERACTION_LOG), distinct=distinct)
    return materialized(ev) if materialize else ev


def interaction_records(spark: SparkSession, base: str) -> DataFrame:
    """Every interaction-log row decoded, with the reason it fails (if any)."""
    return decode.interaction_records(log(spark, base, INTERACTION_LOG)).drop("value")


def changelog(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """The decoded content changelog."""
    return decode.decode_changelog(log(spark, base, CONTENT_CHANGELOG), distinct=distinct)


def feature_records(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """Decoded, usable feature-log records."""
    return decode.decode_feature_log(log(spark, base, FEATURE_LOG), distinct=distinct)


def operator_metrics(spark: SparkSession, base: str) -> DataFrame:
    return read_operator_metrics(spark, table_path(base, OPERATOR_METRICS))


def lookup_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_lookup_requests(spark, table_path(base, LOOKUP_REQUESTS))


def latest_receipt(spark: SparkSession, base: str) -> Column:
    """Default "now" of freshness queries: the greatest feature-log append time."""
    return log(spark, base, FEATURE_LOG).agg(F.max("timestamp")).scalar()


def instant(value: str | Column | None, default: Column) -> Column:
    """A timestamp parameter given as text or a column, or the default."""
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")
