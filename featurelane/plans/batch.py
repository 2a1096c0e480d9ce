"""Batch queries: decoding, features, metadata, serving views, lateness and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.functions.time import window_label
from featurelane.operators import audit as audit_ops
from featurelane.operators import encode as encode_ops
from featurelane.operators import features as feat
from featurelane.operators import lateness as late_ops
from featurelane.operators import logstats
from featurelane.operators import metadata as meta
from featurelane.operators import monitor as mon
from featurelane.operators import store
from featurelane.operators.drift import feature_drift as drift_by_day
from featurelane.operators.slowest import slowest_partition_watermark as slowest_watermark
from featurelane.plans import inputs as inp
from featurelane.session import new_work_dir
from featurelane.sources import decode

# ---------------------------------------------------------------- decoding


def decode_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed events of the interaction log, one per distinct decodable record."""
    return inp.events(spark, base)


def rejected_interactions(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine of undecodable interaction records, written as a table and read back."""
    path = quarantine or new_work_dir(spark, "quarantine") + "/rejected_interactions"
    decode.rejected_interactions(inp.log(spark, base, inp.INTERACTION_LOG)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decode_content_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct content-changelog record decoded, deletes and bad values marked."""
    return inp.changelog(spark, base)


def decode_feature_log(spark: SparkSession, base: str) -> DataFrame:
    """Usable feature-log records with their receipt time."""
    return inp.feature_records(spark, base)


def rejected_feature_records(spark: SparkSession, base: str) -> DataFrame:
    """Feature-log records readers skip, with the first reason."""
    return decode.rejected_feature_records(inp.log(spark, base, inp.FEATURE_LOG))


# ---------------------------------------------------------------- log statistics


def log_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records, rows, partitions and append-time range of the three logs."""
    return logstats.log_counts({name: inp.log(spark, base, name) for name in
                                (inp.INTERACTION_LOG, inp.CONTENT_CHANGELOG, inp.FEATURE_LOG)})


def events_between(spark: SparkSession, base: str, start: str = "2024-05-07T00:00:00Z",
                   end: str = "2024-05-08T00:00:00Z") -> DataFrame:
    """Decoded events with start <= event time < end."""
    return logstats.events_between(inp.events(spark, base), F.lit(start).cast("timestamp"),
                                   F.lit(end).cast("timestamp"))


def event_time_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Event-time range of the decoded events, widened to five-minute boundaries."""
    return logstats.event_time_bounds(inp.events(spark, base, distinct=False))


def repeated_interaction_records(spark: SparkSession, base: str) -> DataFrame:
    """Interaction records appended more than once at different offsets."""
    return logstats.repeated_records(inp.log(spark, base, inp.INTERACTION_LOG))


def partition_event_time_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each log partition's event time trails the furthest one."""
    return mon.partition_lag(inp.events(spark, base))


# ---------------------------------------------------------------- features


def user_hour_features(spark: SparkSession, base: str) -> DataFrame:
    """Hourly click rate and dwell mean per user with the counts they rest on."""
    return feat.user_hour_features(inp.events(spark, base))


def click_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of each user's events that are clicks, per event-time hour."""
    return feat.click_rate(inp.events(spark, base))


def avg_dwell_time(spark: SparkSession, base: str) -> DataFrame:
    """Truncated integer mean dwell of each user's events per hour."""
    return feat.avg_dwell_time(inp.events(spark, base))


def engagement_rate(spark: SparkSession, base: str) -> DataFrame:
    """Likes and shares per view per content, 15-minute windows every 5 minutes."""
    return feat.engagement_rate(inp.events(spark, base))


def content_latest_published(spark: SparkSession, base: str) -> DataFrame:
    """Latest metadata per content by publication time, column by column."""
    return meta.latest_published(inp.changelog(spark, base, distinct=False))


def content_upsert_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Current metadata per content by log order; deletes remove the key."""
    return meta.upsert_snapshot(inp.changelog(spark, base, distinct=False))


def content_versions(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of each content's metadata records."""
    return meta.versions(inp.changelog(spark, base))


def enrich_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Events joined to the latest published metadata of their content."""
    return meta.enrich(inp.events(spark, base), content_latest_published(spark, base))


def enrich_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Events joined to the metadata version in force at their event time."""
    return meta.enrich_as_of(inp.events(spark, base, materialize=True), content_versions(spark, base))


def category_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events per user and category from the latest published metadata."""
    return feat.category_affinity(enrich_interactions(spark, base))


def category_affinity_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events per user and category, category as of each event's time."""
    return feat.category_affinity(enrich_as_of(spark, base))


def feature_values(spark: SparkSession, base: str) -> DataFrame:
    """All four features in long format with typed windows (batch definition)."""
    events = inp.events(spark, base, materialize=True)
    return feat.feature_values(events, meta.enrich(events, content_latest_published(spark, base)))


def all_features(spark: SparkSession, base: str) -> DataFrame:
    """All four features as feature records with text values."""
    return feat.to_records(feature_values(spark, base))


def encode_feature_records(spark: SparkSession, base: str) -> DataFrame:
    """All feature records as keyed log messages."""
    return encode_ops.encode_feature_records(all_features(spark, base))


def unmatched_content_events(spark: SparkSession, base: str) -> DataFrame:
    """Events whose content has no current metadata, per content id."""
    return meta.unmatched_content_events(inp.events(spark, base), content_upsert_snapshot(spark, base))


def metadata_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Contents whose category differs between log-order and publication-order snapshots."""
    return meta.snapshot_diff(content_upsert_snapshot(spark, base), content_latest_published(spark, base))


def publish_content_records(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Latest published metadata encoded as keyed changelog records, written to a folder."""
    path = output or new_work_dir(spark, "publish") + "/content_records"
    encode_ops.encode_content_records(content_latest_published(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- serving views


def feature_log_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One value per entity, feature and window label, last write winning."""
    return store.last_write_per_window(inp.feature_records(spark, base, distinct=False))


def latest_feature_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest value per entity and feature by arrival."""
    return store.latest_state(inp.feature_records(spark, base, distinct=False))


def serving_state_as_of(spark: SparkSession, base: str, as_of: str | Column = "2024-05-08T00:00:00Z") -> DataFrame:
    """The serving table as it stood at ``as_of``, to reproduce a model's inputs."""
    return store.state_as_of(inp.feature_records(spark, base, distinct=False), inp.instant(as_of, None))


def entity_feature_map(spark: SparkSession, base: str) -> DataFrame:
    """One row per entity with all its latest features in a map."""
    return store.entity_feature_map(latest_feature_state(spark, base))


def row_freshness(spark: SparkSession, base: str, now: str | Column | None = None) -> DataFrame:
    """Age of every latest feature value at ``now`` (default: last feature-log receipt)."""
    return store.with_age(latest_feature_state(spark, base), inp.instant(now, inp.latest_receipt(spark, base)))


def entity_lookup(spark: SparkSession, base: str, now: str | Column | None = None) -> DataFrame:
    """Each lookup request answered with the entity's latest features and their age."""
    return store.lookup(inp.lookup_requests(spark, base), latest_feature_state(spark, base),
                        inp.instant(now, inp.latest_receipt(spark, base)))


def entity_lookup_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each lookup request answered with the state as it stood when it was made."""
    return store.lookup_as_of(inp.lookup_requests(spark, base), inp.feature_records(spark, base))


def lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    """Lookups that find nothing, and whether a normalised id would have."""
    return store.lookup_misses(inp.lookup_requests(spark, base), latest_feature_state(spark, base))


def latest_state_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Serving keys whose latest value is for an older window than one already received."""
    return store.state_regressions(inp.feature_records(spark, base, distinct=False))


def feature_value_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Windows written more than once with different values."""
    return store.value_conflicts(inp.feature_records(spark, base))


def compacted_feature_log(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """What log compaction keeps of the feature log, written to a keyed folder."""
    path = output or new_work_dir(spark, "compacted") + "/feature_log"
    store.compacted(inp.log(spark, base, inp.FEATURE_LOG)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- monitoring


def latest_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Latest whole-second event time of the interaction log, in epoch milliseconds."""
    return mon.latest_event_time(inp.interaction_records(spark, base))


def late_drop_total(spark: SparkSession, base: str) -> DataFrame:
    """Events the streaming job reported dropping as late, per job run."""
    return mon.late_drop_total(mon.polls(inp.operator_metrics(spark, base)))


def current_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The streaming job's latest set watermark, per job run."""
    return mon.current_watermark(mon.polls(inp.operator_metrics(spark, base)))


def watermark_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each job's watermark trails the latest event time, in seconds."""
    return mon.watermark_lag(current_watermark(spark, base), latest_event_time(spark, base))


def watermark_lag_history(spark: SparkSession, base: str) -> DataFrame:
    """Watermark lag at every poll, from the events arrived by then."""
    records = inp.materialized(mon.event_millis(inp.interaction_records(spark, base)))
    return mon.watermark_lag_history(mon.polls(inp.operator_metrics(spark, base)), records)


def feature_freshness(spark: SparkSession, base: str, now: str | Column | None = None) -> DataFrame:
    """How long ago the newest click-rate and engagement-rate values were received."""
    return mon.feature_freshness(spark, inp.feature_records(spark, base, distinct=False),
                                 inp.instant(now, inp.latest_receipt(spark, base)))


def emission_delay_by_feature(spark: SparkSession, base: str) -> DataFrame:
    """Delay from window close to receipt, per feature name, with percentiles."""
    return mon.emission_delay(inp.feature_records(spark, base))


def health_monitor(spark: SparkSession, base: str, now: str | Column | None = None) -> DataFrame:
    """The monitoring view: late drops, watermark, lag and freshness per job run."""
    poll_rows = mon.polls(inp.operator_metrics(spark, base))
    drops = mon.late_drop_total(poll_rows)
    marks = mon.current_watermark(poll_rows)
    lag = mon.watermark_lag(marks, latest_event_time(spark, base))
    fresh = feature_freshness(spark, base, now)

    def age(name: str) -> Column:
        return fresh.where(F.col("feature_name") == name).select("age_seconds").scalar()

    joined = drops.join(lag, "job_id", "full_outer")
    return joined.select(
        "job_id", F.coalesce("late_events_dropped", F.lit(0).cast("long")).alias("late_events_dropped"),
        "watermark", latest_event_time(spark, base).select("latest_event_ts").scalar().alias("latest_event_ts"),
        F.coalesce("watermark_lag", F.lit(0.0)).alias("watermark_lag"),
        age("click_rate").alias("click_rate_age_seconds"),
        age("engagement_rate").alias("engagement_rate_age_seconds"))


def watermark_stalls(spark: SparkSession, base: str) -> DataFrame:
    """Spells of a standing watermark with the events that arrived meanwhile: stuck, or idle input."""
    return mon.watermark_stalls(inp.operator_metrics(spark, base), inp.events(spark, base))


# ---------------------------------------------------------------- lateness


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded event classified as on time, behind the watermark, or dropped."""
    return late_ops.late_events(inp.events(spark, base, materialize=True))


def slowest_partition_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The watermark of a stream that waits for its slowest log partition, with and without idle timeout."""
    return slowest_watermark(inp.events(spark, base, materialize=True))


def late_drop_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact counts of events behind the watermark and lost from closed windows."""
    return late_ops.late_drop_counts(late_events(spark, base))


def late_drops_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """Exact late-event counts per interaction-log partition."""
    return late_ops.late_drops_by_partition(late_events(spark, base))


def hot_entities(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """Users and content items with the most events, with their share of all events."""
    return logstats.hot_entities(inp.events(spark, base, materialize=True), top)


def _kept_and_full(spark: SparkSession, base: str) -> DataFrame:
    return late_ops.kept_and_full(inp.events(spark, base, materialize=True), content_upsert_snapshot(spark, base))


def features_after_late_drops(spark: SparkSession, base: str) -> DataFrame:
    """Feature records a record-at-a-time stream emits, late events left out."""
    return late_ops.features_after_late_drops(_kept_and_full(spark, base))


def late_drop_skew(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows whose value changes because late events were dropped."""
    return late_ops.late_drop_skew(_kept_and_full(spark, base))


# ---------------------------------------------------------------- audit


def audit_batch_side(spark: SparkSession, base: str) -> DataFrame:
    """Batch features as the audit compares them: sliding windows starting at or
    after the first event's five-minute boundary only."""
    events = inp.events(spark, base, materialize=True)
    values = feat.feature_values(events, meta.enrich(events, content_latest_published(spark, base)))
    lo = logstats.event_time_bounds(events).select("lo").scalar()
    keep = (F.col("feature_name") != feat.ENGAGEMENT_RATE) | (F.col("window.start") >= lo)
    return values.where(keep).select(
        "entity_id", "feature_name", window_label(F.col("window.end")).alias("computed_at"), "feature_value")


def skew_audit(spark: SparkSession, base: str) -> DataFrame:
    """Streamed feature values against their batch recomputation: YES, NO or PENDING."""
    return audit_ops.compare(feature_log_dedupe(spark, base), audit_batch_side(spark, base))


def skew_summary(spark: SparkSession, base: str) -> DataFrame:
    """Matches, mismatches and pending keys of the skew audit."""
    return audit_ops.summary(skew_audit(spark, base))


def skew_by_feature(spark: SparkSession, base: str) -> DataFrame:
    """Skew audit totals per feature name."""
    return audit_ops.by_feature(skew_audit(spark, base))


def missing_stream_features(spark: SparkSession, base: str) -> DataFrame:
    """Batch feature windows the stream never wrote."""
    return audit_ops.missing_in_stream(feature_log_dedupe(spark, base), audit_batch_side(spark, base))


def feature_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Entities per feature and window in stream and batch, to find windows the stream never emits."""
    return audit_ops.coverage(feature_log_dedupe(spark, base), audit_batch_side(spark, base))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature's streamed values moved from one day to the next."""
    return drift_by_day(feature_log_dedupe(spark, base))


def skew_causes(spark: SparkSession, base: str) -> DataFrame:
    """Feature windows that are still open, lost late events or saw their metadata change."""
    events = inp.events(spark, base, materialize=True)
    kept_full = late_ops.kept_and_full(events, content_latest_published(spark, base), closed_only=False)
    as_of = feat.affinity_feature_values(feat.affinity_aggregates(meta.enrich_as_of(events, content_versions(spark, base))))
    return audit_ops.causes(kept_full, as_of, late_ops.closed_by(events))
