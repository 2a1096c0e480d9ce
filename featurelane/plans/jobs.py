"""Jobs with entry points taking input, output and checkpoint locations.

* ``run_backfill``   -- recompute all four features over the full history and
  write them as a feature table (replacing the previous run), with a
  quarantine of undecodable events.
* ``run_training_set`` -- every interaction with the features known when it happened.
* ``run_merge``      -- batch values of finished history and newer streamed windows
  as one feature table.
* ``run_repair``     -- corrections where the serving state departs from batch.
* ``run_publish_state`` -- the latest feature values as a table for lookups by entity.
* ``run_skew_audit`` -- read the three logs, recompute the features and compare
  them with the streamed feature log, writing the audit and its summary.

The raw interaction log is decoded once into a written table; everything
after reads that compact table, so the JSON is parsed once per run and the
written table cuts the lineage a lost executor would otherwise replay.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.functions.time import window_label
from featurelane.operators import audit as audit_ops
from featurelane.operators import features as feat
from featurelane.operators import logstats
from featurelane.operators import metadata as meta
from featurelane.operators import serving, store
from featurelane.operators.encode import encode_feature_records
from featurelane.operators.lateness import closed_by
from featurelane.operators.training import training_set
from featurelane.plans import inputs as inp
from featurelane.session import build_session, new_work_dir
from featurelane.sources import decode
from featurelane.sources.cuts import log_ends, up_to
from featurelane.sources.decode import EVENT_COLUMNS
from featurelane.sources.logs import RECORD_ID, landed_log, read_log


def decode_once(spark: SparkSession, interactions: str | DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Decode the interaction log into a written table of distinct records; return (events, rejected).

    Payload bytes are kept only for rejected rows, so the table stays compact.
    """
    records = decode.interaction_records(read_log(spark, interactions)).dropDuplicates(RECORD_ID)
    path = f"{work}/decoded_interactions"
    records.write.mode("overwrite").parquet(path)
    decoded = spark.read.parquet(path)
    events = decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    rejected = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "log_time", "reason", "value")
    return events, rejected


def batch_feature_values(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """All four features in long format with typed windows, categories from the
    latest published metadata."""
    snapshot = meta.latest_published(changelog)
    return feat.feature_values(events, meta.enrich(events, snapshot))


def run_backfill(spark: SparkSession, interactions: str, changelog: str, output: str,
                 quarantine: str | None = None, work: str | None = None) -> DataFrame:
    """Recompute all features in batch and write them to ``output``, replacing it."""
    work = work or new_work_dir(spark, "backfill")
    events, rejected = decode_once(spark, interactions, work)
    rejected.write.mode("overwrite").parquet(quarantine or f"{work}/quarantine")
    cl = decode.decode_changelog(read_log(spark, changelog), distinct=False)
    records = feat.to_records(batch_feature_values(events, cl))
    records.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_skew_audit(spark: SparkSession, interactions: str, changelog: str, feature_log: str,
                   output: str, work: str | None = None, ends: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The batch check: counts, recomputation and comparison. Returns (audit, summary).

    The ends of the three logs are recorded in ``output/ends`` first, and nothing that lands
    later is read. ``ends`` names the recorded ends of an earlier run, to repeat that run.
    With no interaction records there is nothing to compare: the audit is empty.
    """
    work = work or new_work_dir(spark, "skew_audit")
    landed = {inp.INTERACTION_LOG: landed_log(spark, interactions),
              inp.CONTENT_CHANGELOG: landed_log(spark, changelog),
              inp.FEATURE_LOG: landed_log(spark, feature_log)}
    cut = spark.read.parquet(ends) if ends else log_ends(landed)
    cut.coalesce(1).write.mode("errorifexists" if ends else "overwrite").parquet(f"{output}/ends")
    cut = spark.read.parquet(f"{output}/ends")
    logs = {name: up_to(log, cut, name) for name, log in landed.items()}
    counts = logstats.log_counts(logs)
    counts.write.mode("overwrite").parquet(f"{output}/log_counts")
    interaction_records = (spark.read.parquet(f"{output}/log_counts")
                           .where(F.col("log") == inp.INTERACTION_LOG).select("records").first()[0])
    events, _ = decode_once(spark, logs[inp.INTERACTION_LOG], work)
    if not interaction_records:
        events = events.limit(0)
    cl = decode.decode_changelog(read_log(spark, logs[inp.CONTENT_CHANGELOG]), distinct=False)
    values = batch_feature_values(events, cl)
    lo = logstats.event_time_bounds(events).select("lo").scalar()
    batch = values.where((F.col("feature_name") != feat.ENGAGEMENT_RATE) | (F.col("window.start") >= lo)).select(
        "entity_id", "feature_name", window_label(F.col("window.end")).alias("computed_at"), "feature_value")
    stream = store.last_write_per_window(decode.decode_feature_log(read_log(spark, logs[inp.FEATURE_LOG]), distinct=False))
    audit = audit_ops.compare(stream, batch)
    if not interaction_records:
        audit = audit.limit(0)
    audit.write.mode("overwrite").parquet(f"{output}/audit")
    written = spark.read.parquet(f"{output}/audit")
    audit_ops.summary(written).write.mode("overwrite").parquet(f"{output}/summary")
    return written, spark.read.parquet(f"{output}/summary")


def run_merge(spark: SparkSession, interactions: str, changelog: str, feature_log: str, output: str,
              cutoff: str, work: str | None = None) -> DataFrame:
    """Write one feature table: batch values of windows ending by ``cutoff``, streamed ones after it.

    The table at ``output`` is replaced.
    """
    events, _ = decode_once(spark, interactions, work or new_work_dir(spark, "merge"))
    cl = decode.decode_changelog(read_log(spark, changelog), distinct=False)
    stream = store.last_write_per_window(decode.decode_feature_log(read_log(spark, feature_log), distinct=False))
    merged = audit_ops.merged_history(feat.labelled(batch_feature_values(events, cl)), stream,
                                      F.lit(cutoff).cast("timestamp"))
    merged.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_repair(spark: SparkSession, interactions: str, changelog: str, feature_log: str, output: str,
               work: str | None = None) -> DataFrame:
    """Find where the serving state departs from the batch values and write the corrections.

    ``output/corrections`` lists them with the state they replace; ``output/messages`` holds
    them as keyed feature-log records, ready to append.
    """
    events, _ = decode_once(spark, interactions, work or new_work_dir(spark, "repair"))
    cl = decode.decode_changelog(read_log(spark, changelog), distinct=False)
    state = store.latest_state(decode.decode_feature_log(read_log(spark, feature_log), distinct=False))
    found = audit_ops.corrections(feat.labelled(batch_feature_values(events, cl)), state, closed_by(events))
    found.write.mode("overwrite").parquet(f"{output}/corrections")
    written = spark.read.parquet(f"{output}/corrections")
    encode_feature_records(written).write.mode("overwrite").parquet(f"{output}/messages")
    return written


def run_training_set(spark: SparkSession, interactions: str, changelog: str, output: str, work: str | None = None) -> DataFrame:
    """Write every interaction with the features that were complete when it happened, replacing ``output``."""
    path = f"{work or new_work_dir(spark, 'training_set')}/decoded_interactions"
    decode.decode_interactions(read_log(spark, interactions)).drop("log_time", "event_time").write.mode("overwrite").parquet(path)
    events = spark.read.parquet(path)
    versions = meta.versions(decode.decode_changelog(read_log(spark, changelog)))
    training_set(events, meta.enrich_as_of(events, versions)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def training_set_job(spark: SparkSession, base: str) -> DataFrame:
    """The training set of a folder of landed tables, in a fresh output folder."""
    return run_training_set(spark, f"{base}/{inp.INTERACTION_LOG}.parquet", f"{base}/{inp.CONTENT_CHANGELOG}.parquet",
                            f"{new_work_dir(spark, 'training_set_output')}/rows")


def hybrid_feature_job(spark: SparkSession, base: str, cutoff: str = "2024-05-08T00:00:00Z") -> DataFrame:
    """Batch history and newer streamed windows in one table, into a fresh output folder."""
    return run_merge(spark, f"{base}/{inp.INTERACTION_LOG}.parquet", f"{base}/{inp.CONTENT_CHANGELOG}.parquet",
                     f"{base}/{inp.FEATURE_LOG}.parquet", f"{new_work_dir(spark, 'merge_output')}/features", cutoff)


def serving_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """Corrections of the serving state, into a fresh output folder."""
    return run_repair(spark, f"{base}/{inp.INTERACTION_LOG}.parquet", f"{base}/{inp.CONTENT_CHANGELOG}.parquet",
                      f"{base}/{inp.FEATURE_LOG}.parquet", new_work_dir(spark, "repair_output"))


def feature_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """The backfill job over a folder of landed tables, into a fresh output folder."""
    out = new_work_dir(spark, "backfill_output")
    return run_backfill(spark, f"{base}/{inp.INTERACTION_LOG}.parquet",
                        f"{base}/{inp.CONTENT_CHANGELOG}.parquet", f"{out}/features",
                        quarantine=f"{out}/quarantine")


def batch_skew_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """The batch check over a folder of landed tables; returns the audit rows."""
    out = new_work_dir(spark, "skew_audit_output")
    audit, _ = run_skew_audit(spark, f"{base}/{inp.INTERACTION_LOG}.parquet",
                              f"{base}/{inp.CONTENT_CHANGELOG}.parquet",
                              f"{base}/{inp.FEATURE_LOG}.parquet", out)
    return audit


def run_publish_state(spark: SparkSession, feature_log: str, output: str, buckets: int = serving.BUCKETS) -> DataFrame:
    """Write the latest state of the feature log to a new folder, laid out for lookups by entity."""
    serving.publish_state(store.latest_state(decode.decode_feature_log(read_log(spark, feature_log), distinct=False)),
                          output, buckets)
    return serving.published_state(spark, output, buckets)


def state_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the latest state into a fresh folder and answer all lookup requests from it."""
    state = run_publish_state(spark, f"{base}/{inp.FEATURE_LOG}.parquet", f"{new_work_dir(spark, 'feature_state')}/state")
    return store.lookup(inp.lookup_requests(spark, base), state, inp.latest_receipt(spark, base))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="featurelane", description="Batch feature jobs.")
    sub = parser.add_subparsers(dest="job", required=True)
    b = sub.add_parser("backfill", help="recompute all features and write a feature table")
    b.add_argument("--interactions", required=True)
    b.add_argument("--changelog", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--quarantine")
    a = sub.add_parser("audit", help="compare the streamed feature log with a batch recomputation")
    a.add_argument("--interactions", required=True)
    a.add_argument("--changelog", required=True)
    a.add_argument("--feature-log", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--ends", help="recorded ends (OUTPUT/ends) of an earlier audit, to repeat it on the same records")
    p = sub.add_parser("publish-state", help="write the latest feature values to a new folder, laid out for lookups")
    p.add_argument("--feature-log", required=True)
    e = sub.add_parser("lookup", help="show the latest feature values of one entity")
    e.add_argument("--entity", required=True)
    for p in (p, e):
        p.add_argument("--state", required=True, help="folder of the published state")
        p.add_argument("--buckets", type=int, default=serving.BUCKETS, help="the same for publishing and lookups")
    m = sub.add_parser("merge", help="write batch history and newer streamed windows as one feature table")
    m.add_argument("--cutoff", required=True, help="end of the last window taken from batch, e.g. 2024-05-08T00:00:00Z")
    r = sub.add_parser("repair", help="write corrections of the serving state as feature-log records")
    for p in (m, r):
        for name in ("--interactions", "--changelog", "--feature-log", "--output"):
            p.add_argument(name, required=True)
    t = sub.add_parser("training-set", help="write every interaction with the features that were complete when it happened")
    i = sub.add_parser("load", help="bring a stored feature table up to date with newly landed records")
    for p in (t, i):
        for name in ("--interactions", "--changelog", "--output"):
            p.add_argument(name, required=True)
    i.add_argument("--state", required=True, help="folder of what earlier loads read")
    c = sub.add_parser("capture-late", help="write features of closed windows and the events they left out")
    c.add_argument("--interactions", required=True)
    c.add_argument("--work", required=True, help="folder for features, late events, decoded records and checkpoints")
    c.add_argument("--max-files", type=int, help="interaction files per micro-batch")
    f = sub.add_parser("stream-features", help="run the streaming feature job")
    f.add_argument("--interactions", required=True)
    f.add_argument("--changelog", required=True)
    f.add_argument("--feature-log", required=True)
    f.add_argument("--work", required=True, help="folder for the snapshot, decoded records and checkpoints")
    f.add_argument("--max-files", type=int, help="interaction files per micro-batch, to take a backlog in steps")
    f.add_argument("--once", action="store_true", help="process what has landed, then stop")
    s = sub.add_parser("serve", help="keep the latest feature values in a serving table")
    s.add_argument("--feature-log", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true")
    d = sub.add_parser("stream-decode", help="decode the interaction log into events and a quarantine")
    d.add_argument("--interactions", required=True)
    d.add_argument("--events", required=True)
    d.add_argument("--quarantine", required=True)
    d.add_argument("--checkpoint", required=True)
    d.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "backfill":
        run_backfill(spark, args.interactions, args.changelog, args.output, args.quarantine)
    elif args.job == "audit":
        _, summary = run_skew_audit(spark, args.interactions, args.changelog, args.feature_log, args.output, ends=args.ends)
        summary.show(truncate=False)
    elif args.job == "publish-state":
        run_publish_state(spark, args.feature_log, args.state, args.buckets)
    elif args.job == "lookup":
        serving.entity_state(serving.published_state(spark, args.state, args.buckets), args.entity).show(1000, truncate=False)
    elif args.job == "merge":
        run_merge(spark, args.interactions, args.changelog, args.feature_log, args.output, args.cutoff)
    elif args.job == "training-set":
        run_training_set(spark, args.interactions, args.changelog, args.output)
    elif args.job == "load":
        from featurelane.plans.incremental import run_load
        run_load(spark, args.interactions, args.changelog, args.output, args.state).groupBy("change").count().show()
    elif args.job == "capture-late":
        from featurelane.streaming.late import run_late_capture
        run_late_capture(spark, args.interactions, args.work, args.max_files)
    elif args.job == "repair":
        run_repair(spark, args.interactions, args.changelog, args.feature_log, args.output)
    else:
        from featurelane.streaming import jobs as stream_jobs
        from featurelane.streaming.progress import ProgressRecorder
        if args.job == "stream-features":
            recorder = ProgressRecorder(spark, f"{args.work}/progress")
            spark.streams.addListener(recorder)
            try:
                queries = stream_jobs.start_feature_pipeline(spark, args.interactions, args.changelog, args.feature_log,
                                                             args.work, args.once, args.max_files)
                while spark.streams.active:
                    spark.streams.awaitAnyTermination()
                    spark.streams.resetTerminated()
                recorder.wait_for(queries)
            finally:
                spark.streams.removeListener(recorder)
            return 0
        elif args.job == "serve":
            stream_jobs.start_serving_job(spark, args.feature_log, args.table, args.checkpoint,
                                          available_now=args.once)
        else:
            stream_jobs.start_decode_job(spark, args.interactions, args.events, args.quarantine,
                                         args.checkpoint, available_now=args.once)
        spark.streams.awaitAnyTermination()
        while spark.streams.active:
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
    return 0


if __name__ == "__main__":
    sys.exit(main())
