"""Training rows without leakage: features as they were complete when an event happened.

Windows begin and end on a fixed grid, so all events of a key between two points of the grid know
the same values: those of the newest window that ended by the first point. Such an event also
begins a window of its own there. So the known values are found among the windows, which are fewer
than the events, and each event looks them up by key and point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.functions.time import floor_time
from featurelane.operators import features as feat
from featurelane.sources.logs import RECORD_ID

HOUR = 3_600                # seconds
SLIDING, SLIDE = 900, 300


def _known(windows: DataFrame, keys: list[str], values: list[str], size: int) -> DataFrame:
    """For each window of ``keys``, the ``values`` of the newest one that ended by its start; no row if there is none."""
    ended = Window.partitionBy(*keys).orderBy(F.unix_seconds("window.start")).rangeBetween(Window.unboundedPreceding, -size)
    return (windows.select(*keys, F.col("window.start").alias("_since"), F.last(F.struct(*values)).over(ended).alias("_known"))
            .where(F.col("_known").isNotNull()).select(*keys, "_since", "_known.*"))


def _looked_up(events: DataFrame, known: DataFrame, key: str, slide: int) -> DataFrame:
    return events.withColumn("_since", floor_time(F.col("row_time"), slide)).join(known, [key, "_since"], "left").drop("_since")


def training_set(events: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every event with its category and the user, content and affinity features known at its time.

    ``enriched`` holds the events whose content had metadata in force, with its category. Events
    that arrived late count in their own windows.
    """
    users = feat.with_user_rates(feat.user_hour_aggregates(events)).withColumnRenamed("entity_id", "user_id")
    contents = feat.engagement_aggregates(events).withColumnRenamed("entity_id", "content_id").withColumn(
        "engagement_rate", feat.engagement_value(F.col("views"), F.col("engaged")))
    affinity = feat.affinity_aggregates(enriched).withColumnsRenamed({"entity_id": "user_id", "affinity": "category_affinity"})
    # One row per user and hour, with the affinities in a map as small as the user's hour, so events are shuffled once for both.
    liked = _known(affinity, ["user_id", "category"], ["category_affinity"], HOUR).groupBy("user_id", "_since").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "category_affinity"))).alias("_liked"))
    by_user = _known(users, ["user_id"], ["click_rate", "avg_dwell_time"], HOUR).join(liked, ["user_id", "_since"], "left")
    out = events.select(*RECORD_ID, "user_id", "content_id", "event_type", "row_time").join(
        enriched.select(*RECORD_ID, "category"), RECORD_ID, "left")
    out = _looked_up(out, _known(contents, ["content_id"], ["engagement_rate"], SLIDING), "content_id", SLIDE)
    out = _looked_up(out, by_user, "user_id", HOUR)
    return out.select(*RECORD_ID, "user_id", "content_id", "event_type", "row_time", "category", "click_rate", "avg_dwell_time",
                      "engagement_rate", F.try_element_at("_liked", F.col("category")).alias("category_affinity"))
