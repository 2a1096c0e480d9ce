"""Content metadata from its keyed changelog, and enrichment of events with it.

Two readings of "latest metadata" exist and both are needed:

* ``upsert_snapshot`` -- log order, as a compacted upsert log is read by a
  streaming job: the record with the greatest offset per key replaces the
  whole row, and a null value deletes the key.
* ``latest_published`` -- publication order, column by column, as the batch
  recomputation reads it: per content id, the last non-null value of each
  column ordered by ``publish_timestamp`` text (nulls last, ties by offset).
  Deletes are ignored.

Both are single aggregations with ``max_by`` (partially aggregated on the
map side), so a key with many records never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.operators.intervals import point_in_interval_join

SNAPSHOT_COLUMNS = ["content_id", "category", "creator_id", "publish_timestamp"]


def last_changes(changelog: DataFrame) -> DataFrame:
    """The last record of every key by log order, with ``is_delete`` for keys that were deleted.

    ``changelog`` is the decoded changelog; copies of a record are harmless
    here because they tie on offset with identical values.
    """
    usable = changelog.where(F.col("is_delete") | F.col("decodable"))
    last = usable.groupBy("content_key").agg(F.max_by(
        F.struct("is_delete", "category", "creator_id", "publish_timestamp", "log_time", "offset"),
        F.col("offset")).alias("r"))
    return last.select(F.col("content_key").alias("content_id"), "r.category", "r.creator_id",
                       "r.publish_timestamp", "r.log_time", "r.offset", "r.is_delete")


def upsert_snapshot(changelog: DataFrame) -> DataFrame:
    """Current state by log order: last record per key wins; a null value deletes."""
    return last_changes(changelog).where(~F.col("is_delete")).drop("is_delete")


def latest_published(changelog: DataFrame) -> DataFrame:
    """Latest metadata by publication time, column by column, per JSON content id."""
    usable = changelog.where(~F.col("is_delete") & F.col("decodable") & F.col("content_id").isNotNull())
    order = F.struct(F.col("publish_timestamp").isNull(), F.col("publish_timestamp"),
                     F.col("offset"), F.col("partition"))

    def last_non_null(name: str):
        return F.max_by(F.col(name), F.when(F.col(name).isNotNull(), order)).alias(name)

    return usable.groupBy("content_id").agg(
        last_non_null("category"), last_non_null("creator_id"), last_non_null("publish_timestamp"))


def versions(changelog: DataFrame) -> DataFrame:
    """Validity intervals per content: each non-delete record is valid from its
    append time until the next record of the same key (delete or not).

    ``changelog`` must be distinct per record. The window runs per key over
    the changelog, whose size per key is the number of metadata changes.
    """
    usable = changelog.where(F.col("is_delete") | F.col("decodable"))
    nxt = F.lead("log_time").over(Window.partitionBy("content_key").orderBy("offset"))
    return (usable.withColumn("valid_to", nxt).where(~F.col("is_delete"))
            .select(F.col("content_key").alias("content_id"), "offset", "category", "creator_id",
                    F.col("log_time").alias("valid_from"), "valid_to"))


def enrich(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Inner join of events to a metadata snapshot on exact content id.

    The snapshot has one row per content id, so no event is repeated. Spark
    chooses the strategy: adaptive execution broadcasts the snapshot when its
    measured size is small and splits skewed content ids otherwise.
    """
    meta = snapshot.select("content_id", "category")
    return events.join(meta, "content_id", "inner").select(
        "partition", "offset", "user_id", "content_id", "row_time", "category")


def enrich_as_of(events: DataFrame, content_versions: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Join each event to the content version in force at its event time."""
    ver = content_versions.select("content_id", F.col("offset").alias("version_offset"),
                                  "category", "valid_from", "valid_to")
    ev = events.where(F.col("content_id").isNotNull()).select(
        "partition", "offset", "user_id", "content_id", "row_time")
    joined = point_in_interval_join(ev, ver, ["content_id"], "row_time", "valid_from", "valid_to",
                                    bucket_seconds)
    return joined.select("partition", "offset", "user_id", "content_id", "row_time", "category",
                         "version_offset")


def unmatched_content_events(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events whose content id is null or absent from the snapshot, per content id."""
    missing = events.join(snapshot.select("content_id"), "content_id", "left_anti")
    return missing.groupBy("content_id").agg(
        F.count("*").alias("events"), F.min("row_time").alias("first_row_time"),
        F.max("row_time").alias("last_row_time"))


def snapshot_diff(upsert: DataFrame, published: DataFrame) -> DataFrame:
    """Contents whose category differs between the two snapshots, or that are in one only."""
    u = upsert.select("content_id", F.col("category").alias("upsert_category"), F.lit(True).alias("in_u"))
    p = published.select("content_id", F.col("category").alias("published_category"), F.lit(True).alias("in_p"))
    both = u.join(p, "content_id", "full_outer")
    in_u = F.coalesce(F.col("in_u"), F.lit(False))
    in_p = F.coalesce(F.col("in_p"), F.lit(False))
    differs = ~(in_u & in_p) | ~F.col("upsert_category").eqNullSafe(F.col("published_category"))
    return both.where(differs).select("content_id", "upsert_category", "published_category",
                                      in_u.alias("in_upsert"), in_p.alias("in_published"))
