"""Streaming jobs: decoding, windowed features, content snapshot, serving tables.

Feature pipeline. A record stage decodes the interaction log once, leaves out
landed copies and adds every decoded record (rejected ones with their raw
bytes and reason) to a table, each micro-batch once. The feature stage follows
that compact table as a stream; one query carries the three windowed
aggregations under a single 30-second event-time watermark on ``row_time``
(none on metadata):

* user features per user and hour,
* engagement per content and sliding window,
* event counts per (user, content, hour) for category affinity.

Aggregations emit each window once, after it closes (append mode). In each
micro-batch the closed (user, content, hour) counts are joined to the current
content snapshot, which a second stream keeps from the changelog, and summed
by category; metadata updates and deletes therefore apply to windows closing
after them. Each micro-batch enters the feature log whole and once, also when it
is run again after a failure (``featurelane.streaming.commits``). From there it
can be sent on to any live log.

Table jobs (content snapshot, serving state, per-window dedupe, latest event
time) keep their result as streaming aggregation state and publish the keys that
each trigger changed; old keys are never dropped, and readers only see complete
versions (``featurelane.streaming.keyed``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelane.operators import encode as encode_ops
from featurelane.operators import features as feat
from featurelane.operators import metadata as meta
from featurelane.operators import monitor as mon
from featurelane.operators import store
from featurelane.sources import decode
from featurelane.sources.decode import EVENT_COLUMNS
from featurelane.sources.logs import stream_log
from featurelane.streaming.commits import append_once, is_committed
from featurelane.streaming.keyed import publish, publish_changes, read_published
from featurelane.streaming.taken import RANGES, not_taken, with_records

WATERMARK_DELAY = "30 seconds"
LOG_PARTITIONS = 16
_TASK_BITS, _ROW_BITS = 13, 22      # of an offset; the 28 bits above them hold the micro-batch, eight years of seconds


def as_log_messages(messages: DataFrame, batch_id: int, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Give keyed messages the log envelope readers expect.

    The partition is a hash of the key, so all records of a key share one, as
    on a keyed log; offsets grow with the micro-batch (batch id in the high
    bits, the writing task and its row below), and the timestamp is the
    append time. The tasks that computed the messages write them, so their
    number follows the data; more rows or tasks than an offset can tell apart
    fail the batch rather than repeat an offset.
    """
    numbered = messages.select("key", "value", F.monotonically_increasing_id().alias("_id"))
    task, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    offset = F.lit(batch_id << (_TASK_BITS + _ROW_BITS)) + F.shiftleft(task, _ROW_BITS) + row
    fits = (task < 1 << _TASK_BITS) & (row < 1 << _ROW_BITS)
    return numbered.select(
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.when(fits, offset).otherwise(F.raise_error(F.lit("too many messages in one micro-batch"))).alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value")


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


# ---------------------------------------------------------------- sources


def record_stream(spark: SparkSession, interactions: str, max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> DataFrame:
    """Interaction records, decoded, with their rejection reason; landed copies are still there."""
    return decode.interaction_records(stream_log(spark, interactions, max_files_per_trigger, spread_to))


def take_new(batch: DataFrame, batch_id: int, taken: str) -> DataFrame:
    """The records of a micro-batch that no earlier one had.

    The table ``taken`` holds the offsets read so far as ranges, and gets those of this batch.
    """
    spark = batch.sparkSession
    ranges = read_published(spark, taken, RANGES, before=batch_id)
    publish(with_records(ranges, batch), taken, batch_id)
    return not_taken(batch, ranges)


RECORD_FIELDS = [("partition", "int"), ("offset", "bigint"), ("log_time", "timestamp"), ("value", "binary"),
                 ("user_id", "string"), ("content_id", "string"), ("event_type", "string"),
                 ("dwell_time_ms", "int"), ("event_time", "string"), ("row_time", "timestamp"), ("reason", "string"),
                 ("mark", "timestamp")]
RECORD_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RECORD_FIELDS)


def start_record_stage(spark: SparkSession, interactions: str, records_table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       spread_to: int | None = None) -> StreamingQuery:
    """Decode the interaction log once into a table of distinct decoded records.

    Each micro-batch enters the table whole and once, so downstream streams read every
    record exactly once. Payload bytes are kept only for rejected records. A folder named after the
    table, ending in ``_taken``, tells which records were read, how many usable events each
    micro-batch added and their latest time. ``mark`` is the watermark that a record met: the
    latest event time of earlier micro-batches less the delay.
    """
    taken = f"{records_table}_taken"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            latest = read_published(spark, f"{taken}/latest", "row_time timestamp", before=batch_id).agg(F.max("row_time")).first()[0]
            mark = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {WATERMARK_DELAY}")
            new = take_new(batch, batch_id, f"{taken}/ranges").withColumn("mark", mark).select(*[name for name, _ in RECORD_FIELDS])
            usable = append_once(new, records_table, batch_id).where(F.col("reason").isNull())
            publish(usable.agg(F.greatest(F.max("row_time"), F.lit(latest).cast("timestamp")).alias("row_time")), f"{taken}/latest", batch_id)
            append_once(usable.agg(F.count("*").alias("events"), F.max(F.unix_millis("row_time")).alias("latest_event_ts")),
                        f"{taken}/events", batch_id)
        finally:
            batch.unpersist()

    records = record_stream(spark, interactions, max_files_per_trigger, spread_to)
    return start_query(records.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint, available_now)


def read_events_taken(spark: SparkSession, records_table: str) -> DataFrame:
    """Usable events that each micro-batch of the record stage added, and their latest time."""
    return read_table(spark, f"{records_table}_taken/events", "events long, latest_event_ts long")


def decoded_event_stream(spark: SparkSession, records_table: str, *more: str) -> DataFrame:
    """Usable events of a decoded-record table, and ``more`` of its columns, followed as a stream.

    Each trigger takes every committed micro-batch of the record stage whole:
    splitting one by files would reorder events that arrived together and
    drop some as late that were not. Merging batches only counts more events.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    return reader.parquet(records_table).where(F.col("reason").isNull()).select(*EVENT_COLUMNS, *more)


# ---------------------------------------------------------------- features

_PARTIAL = ["entity_id", "window", "feature_name", "feature_value", "content_id", "n"]


def windowed_partials(events: DataFrame, user_features: bool = True, engagement: bool = True,
                      affinity: bool = True, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The feature job's windowed aggregations, unioned under one watermark.

    Rows either carry a finished feature (``feature_name`` set) or a closed
    (user, content, hour) count awaiting its category (``content_id``, ``n``).
    """
    ev = events.withWatermark("row_time", delay)
    parts = []
    if user_features:
        parts.append(feat.user_feature_values(feat.user_hour_aggregates(ev)).select(
            "entity_id", "window", "feature_name", "feature_value",
            F.lit(None).cast("string").alias("content_id"), F.lit(None).cast("long").alias("n")))
    if engagement:
        parts.append(feat.engagement_feature_values(feat.engagement_aggregates(ev)).select(
            "entity_id", "window", "feature_name", "feature_value",
            F.lit(None).cast("string").alias("content_id"), F.lit(None).cast("long").alias("n")))
    if affinity:
        pairs = ev.where(_present("user_id") & F.col("content_id").isNotNull()).groupBy(
            F.col("user_id").alias("entity_id"), "content_id",
            feat.hourly_window(F.col("row_time")).alias("window")).agg(F.count("*").alias("n"))
        parts.append(pairs.select("entity_id", "window", F.lit(None).cast("string").alias("feature_name"),
                                  F.lit(None).cast("string").alias("feature_value"), "content_id", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_PARTIAL)


def finish_partials(partials: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Feature records of one micro-batch: finished features plus affinity by category."""
    ready = partials.where(F.col("feature_name").isNotNull()).select("entity_id", "window", "feature_name",
                                                                      "feature_value")
    counts = partials.where(F.col("feature_name").isNull())
    categories = snapshot.select("content_id", "category").where(F.col("category").isNotNull())
    aff = counts.join(categories, "content_id", "inner").groupBy("entity_id", "category", "window").agg(
        F.sum("n").alias("affinity"))
    return feat.to_records(ready.unionByName(feat.affinity_feature_values(aff)))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by a job, or an empty one when none has been written yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


SNAPSHOT_SCHEMA = ("content_id string, category string, creator_id string, publish_timestamp string, "
                   "log_time timestamp, offset bigint")


def start_feature_job(spark: SparkSession, records_table: str, feature_log: str, checkpoint: str,
                      snapshot_table: str, available_now: bool = True, user_features: bool = True,
                      engagement: bool = True, affinity: bool = True, delay: str = WATERMARK_DELAY,
                      send: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the feature stage writing keyed records to ``feature_log``.

    ``records_table`` is kept by ``start_record_stage`` and ``snapshot_table``
    by ``start_content_snapshot``. Records are log messages: key
    ``entity:feature`` and a JSON value. ``send`` gets the messages of each micro-batch and
    its number once they are in the log, to pass them on (``featurelane.streaming.outbox``).
    """
    partials = windowed_partials(decoded_event_stream(spark, records_table),
                                 user_features, engagement, affinity, delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if is_committed(spark, feature_log, batch_id):
                batch.write.format("noop").mode("overwrite").save()     # else the windows' state would not be saved
            snapshot = read_published(spark, snapshot_table, SNAPSHOT_SCHEMA) if affinity else \
                spark.createDataFrame([], SNAPSHOT_SCHEMA)
            records = finish_partials(batch, snapshot)
            # Windows of one entity and feature that close together enter the log in their order.
            ordered = records.repartition("entity_id", "feature_name").sortWithinPartitions("entity_id", "feature_name", "computed_at")
            written = append_once(as_log_messages(encode_ops.encode_feature_records(ordered), batch_id), feature_log, batch_id)
            if send is not None:
                send(written, batch_id)
        finally:
            batch.unpersist()

    return start_query(partials.writeStream.outputMode("append").foreachBatch(write_batch),
                  checkpoint, available_now)


def start_feature_pipeline(spark: SparkSession, interactions: str, changelog: str, feature_log: str,
                           work: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                           spread_to: int | None = None, **features) -> list[StreamingQuery]:
    """The whole streaming feature job: content snapshot, record stage, feature stage.

    Tables and checkpoints live under ``work``. With ``available_now`` the
    stages run one after another over everything present and stop; otherwise
    all three run continuously, after a first snapshot of the metadata present.
    """
    snapshot, records = f"{work}/content_snapshot", f"{work}/decoded_records"
    starts = []
    if features.get("affinity", True):
        if not available_now:
            first = start_content_snapshot(spark, changelog, snapshot, f"{work}/checkpoints/snapshot", True, None, spread_to)
            first.awaitTermination()
        starts.append(lambda: start_content_snapshot(spark, changelog, snapshot, f"{work}/checkpoints/snapshot",
                                                     available_now, None, spread_to))
    starts.append(lambda: start_record_stage(spark, interactions, records, f"{work}/checkpoints/records",
                                             available_now, max_files_per_trigger, spread_to))
    starts.append(lambda: start_feature_job(spark, records, feature_log, f"{work}/checkpoints/features", snapshot,
                                            available_now, **features))
    queries = []
    for start in starts:
        query = start()
        queries.append(query)
        if available_now:
            finished(query)
    return queries


def read_feature_records(spark: SparkSession, feature_log: str) -> DataFrame:
    """Records written by the feature job: key text and the decoded JSON members."""
    schema = "entity_id string, feature_name string, feature_value string, computed_at string"
    log = read_table(spark, feature_log, "partition int, offset bigint, timestamp timestamp, key binary, value binary")
    parsed = log.select(F.col("key").cast("string").alias("key"),
                        F.from_json(F.col("value").cast("string"), schema).alias("r"))
    return parsed.select("key", "r.entity_id", "r.feature_name", "r.feature_value", "r.computed_at")


# ---------------------------------------------------------------- decoding job


def start_decode_job(spark: SparkSession, interactions: str, events_table: str, quarantine_table: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> StreamingQuery:
    """Decode the interaction log as a stream into an events table and a quarantine."""
    records = record_stream(spark, interactions, max_files_per_trigger, spread_to)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new = take_new(batch, batch_id, f"{events_table}_taken/ranges")
            append_once(new.where(F.col("reason").isNull()).select(*EVENT_COLUMNS), events_table, batch_id)
            append_once(new.where(F.col("reason").isNotNull()).select("partition", "offset", "log_time", "reason", "value"),
                        quarantine_table, batch_id)
        finally:
            batch.unpersist()

    return start_query(records.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint, available_now)


# ---------------------------------------------------------------- table jobs


def _start_table(result: DataFrame, table: str, keys: list[str], checkpoint: str, available_now: bool,
                 gone: str | None = None) -> StreamingQuery:
    """Keep the rows of a streaming aggregation in ``table``; those marked by column ``gone`` leave it."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_changes(batch, table, batch_id, keys, gone)
    return start_query(result.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)


def start_content_snapshot(spark: SparkSession, changelog: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> StreamingQuery:
    """Keep the current content metadata (log order, upserts and deletes) in ``table``."""
    cl = decode.decode_changelog(stream_log(spark, changelog, max_files_per_trigger, spread_to), distinct=False)
    return _start_table(meta.last_changes(cl), table, ["content_id"], checkpoint, available_now, "is_delete")


def start_serving_job(spark: SparkSession, feature_log: str, table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> StreamingQuery:
    """Keep the latest value per (entity, feature) of the feature log in ``table``."""
    records = decode.decode_feature_log(stream_log(spark, feature_log, max_files_per_trigger, spread_to), distinct=False)
    return _start_table(store.latest_state(records), table, ["entity_id", "feature_name"], checkpoint, available_now)


def start_window_dedupe(spark: SparkSession, feature_log: str, table: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> StreamingQuery:
    """Keep one record per (entity, feature, window label), last arrival winning."""
    records = decode.decode_feature_log(stream_log(spark, feature_log, max_files_per_trigger, spread_to), distinct=False)
    keys = ["entity_id", "feature_name", "computed_at"]
    return _start_table(store.last_write_per_window(records), table, keys, checkpoint, available_now)


def start_latest_event_time(spark: SparkSession, interactions: str, table: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> StreamingQuery:
    """Keep the running maximum whole-second event time (epoch ms) in ``table``."""
    records = decode.interaction_records(stream_log(spark, interactions, max_files_per_trigger, spread_to))
    latest = mon.event_millis(records).agg(F.max("event_ms").alias("latest_event_ts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(F.coalesce("latest_event_ts", F.lit(0).cast("long")).alias("latest_event_ts")), table, batch_id)
    return start_query(latest.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint, available_now)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that follows its source, or one that stops after what is there now."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finished(query: StreamingQuery) -> None:
    """Wait until a query that stops by itself has ended; an error in it is raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
