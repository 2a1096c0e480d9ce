"""The four windowed features, written once for batch and streaming input.

* ``click_rate``      -- clicks / all events, per user and event-time hour.
* ``avg_dwell_time``  -- truncated integer mean of non-null dwell, per user and hour.
* ``engagement_rate`` -- (likes + shares) / views, per content, 15-minute
  windows sliding every 5 minutes; 0.0 without views.
* ``affinity_<category>`` -- events per user, content category and hour.

Every feature reduces to sums and counts, so Spark aggregates partially on
the map side before the shuffle; a user or content item holding a large share
of the events costs one partial row per task, not a skewed reducer.
Windows are aligned to the UTC epoch, and a window is labelled with its last
second (``computed_at``), e.g. ``2024-05-06T10:59:59Z`` for 10:00 to 11:00.
Output is sparse: a window without events gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.functions.numbers import value_text
from featurelane.functions.time import window_label

HOUR = "1 hour"
ENGAGEMENT_SIZE = "15 minutes"
ENGAGEMENT_SLIDE = "5 minutes"

CLICK_RATE = "click_rate"
AVG_DWELL_TIME = "avg_dwell_time"
ENGAGEMENT_RATE = "engagement_rate"
AFFINITY_PREFIX = "affinity_"

RECORD_COLUMNS = ["entity_id", "feature_name", "computed_at", "feature_value"]


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def hourly_window(row_time: Column) -> Column:
    return F.window(row_time, HOUR)


def engagement_window(row_time: Column) -> Column:
    return F.window(row_time, ENGAGEMENT_SIZE, ENGAGEMENT_SLIDE)


def labelled(df: DataFrame) -> DataFrame:
    """Add ``computed_at``, the label of each row's ``window``."""
    return df.withColumn("computed_at", window_label(F.col("window.end")))


# ---------------------------------------------------------------- user features

def user_hour_aggregates(events: DataFrame, counted: Column | None = None) -> DataFrame:
    """Per user and hour: events, clicks, dwell_events, dwell_sum (typed, with ``window``).

    ``counted`` optionally restricts which events count; a window where none
    counts gives no row.
    """
    ev = events.where(_present(F.col("user_id")))
    keep = F.lit(True) if counted is None else counted
    grouped = ev.groupBy(F.col("user_id").alias("entity_id"), hourly_window(F.col("row_time")).alias("window"))
    agg = grouped.agg(
        F.count_if(keep).alias("events"),
        F.count_if(keep & (F.col("event_type") == "click")).alias("clicks"),
        F.count_if(keep & F.col("dwell_time_ms").isNotNull()).alias("dwell_events"),
        F.sum(F.when(keep, F.col("dwell_time_ms").cast("long"))).alias("dwell_sum"),
    )
    return agg if counted is None else agg.where(F.col("events") > 0)


def with_user_rates(agg: DataFrame) -> DataFrame:
    """Add ``click_rate`` (double) and ``avg_dwell_time`` (bigint, truncated toward zero)."""
    return agg.withColumns({
        "click_rate": F.col("clicks") / F.col("events"),
        "avg_dwell_time": F.when(F.col("dwell_events") > 0,
                                 F.expr("dwell_sum div dwell_events")),
    })


def user_hour_features(events: DataFrame) -> DataFrame:
    """Both hourly user features in one pass, with the counts they rest on."""
    rates = with_user_rates(user_hour_aggregates(events))
    return labelled(rates).select("entity_id", "computed_at", "events", "clicks", "dwell_events",
                                F.coalesce(F.col("dwell_sum"), F.lit(0).cast("long")).alias("dwell_sum"),
                                "click_rate", "avg_dwell_time")


def click_rate(events: DataFrame) -> DataFrame:
    """Share of each user's events that are clicks, per event-time hour."""
    return user_hour_features(events).select("entity_id", "computed_at", "click_rate")


def avg_dwell_time(events: DataFrame) -> DataFrame:
    """Integer mean dwell of each user's events per hour, over all event types."""
    return user_hour_features(events).select("entity_id", "computed_at", "avg_dwell_time")


def user_feature_values(agg: DataFrame) -> DataFrame:
    """Typed user aggregates as two long-format rows per window (click rate, dwell mean)."""
    rates = with_user_rates(agg)
    pairs = F.array(
        F.struct(F.lit(CLICK_RATE).alias("feature_name"),
                 value_text(F.col("click_rate")).alias("feature_value")),
        F.struct(F.lit(AVG_DWELL_TIME).alias("feature_name"),
                 value_text(F.col("avg_dwell_time")).alias("feature_value")),
    )
    return rates.select("entity_id", "window", F.inline(pairs))


# ---------------------------------------------------------------- engagement

def engagement_aggregates(events: DataFrame, counted: Column | None = None,
                          window: Column | None = None) -> DataFrame:
    """Per content and sliding window: events, views and likes plus shares (typed)."""
    ev = events.where(_present(F.col("content_id")))
    keep = F.lit(True) if counted is None else counted
    win = engagement_window(F.col("row_time")) if window is None else window
    agg = ev.groupBy(F.col("content_id").alias("entity_id"), win.alias("window")).agg(
        F.count_if(keep).alias("events"),
        F.count_if(keep & (F.col("event_type") == "view")).alias("views"),
        F.count_if(keep & F.col("event_type").isin("like", "share")).alias("engaged"),
    )
    return agg if counted is None else agg.where(F.col("events") > 0)


def engagement_value(views: Column, engaged: Column) -> Column:
    """(likes + shares) / views, 0.0 when there is no view; may exceed 1."""
    return F.when(views > 0, engaged / views).otherwise(F.lit(0.0))


def engagement_rate(events: DataFrame) -> DataFrame:
    """Likes and shares per view of each content item, 15-minute windows every 5 minutes."""
    agg = engagement_aggregates(events)
    return labelled(agg).select("entity_id", "computed_at",
                              engagement_value(F.col("views"), F.col("engaged")).alias("engagement_rate"))


def engagement_feature_values(agg: DataFrame) -> DataFrame:
    return agg.select("entity_id", "window", F.lit(ENGAGEMENT_RATE).alias("feature_name"),
                      value_text(engagement_value(F.col("views"), F.col("engaged"))).alias("feature_value"))


# ---------------------------------------------------------------- affinity

def affinity_aggregates(enriched: DataFrame, counted: Column | None = None) -> DataFrame:
    """Events per user, category and hour over enriched events (``category`` attached)."""
    ev = enriched.where(_present(F.col("user_id")) & F.col("category").isNotNull())
    keep = F.lit(True) if counted is None else counted
    agg = ev.groupBy(F.col("user_id").alias("entity_id"), "category",
                     hourly_window(F.col("row_time")).alias("window")).agg(
        F.count_if(keep).alias("affinity"))
    return agg if counted is None else agg.where(F.col("affinity") > 0)


def affinity_name(category: Column) -> Column:
    """Feature name of a category's affinity: ``affinity_`` + category exactly as given."""
    return F.concat(F.lit(AFFINITY_PREFIX), category)


def category_affinity(enriched: DataFrame) -> DataFrame:
    """Hourly count of each user's events per content category."""
    agg = affinity_aggregates(enriched)
    return labelled(agg).select("entity_id", affinity_name(F.col("category")).alias("feature_name"),
                              "computed_at", "affinity")


def affinity_feature_values(agg: DataFrame) -> DataFrame:
    return agg.select("entity_id", "window", affinity_name(F.col("category")).alias("feature_name"),
                      value_text(F.col("affinity")).alias("feature_value"))


# ---------------------------------------------------------------- feature records

def feature_values(events: DataFrame, enriched: DataFrame) -> DataFrame:
    """All four features in long format with typed windows: entity_id, window,
    feature_name, feature_value (text). Kept typed so callers can filter windows."""
    return (user_feature_values(user_hour_aggregates(events))
            .unionByName(engagement_feature_values(engagement_aggregates(events)))
            .unionByName(affinity_feature_values(affinity_aggregates(enriched))))


def to_records(values: DataFrame) -> DataFrame:
    """Long-format values as feature records: entity_id, feature_name, computed_at, feature_value."""
    return labelled(values).select(*RECORD_COLUMNS)


def all_features(events: DataFrame, enriched: DataFrame) -> DataFrame:
    """All four features as one long table of feature records with text values."""
    return to_records(feature_values(events, enriched))
