"""The watermark of a stream that waits for its slowest log partition.

A partition's mark is the greatest event time it has delivered, less the allowed delay. The
stream's watermark follows the least mark, so one silent partition holds every window open,
unless partitions count as idle after a while without records. Both watermarks are computed
for every event, over ranges of the arrival order: each range starts from what all earlier
ranges knew of each partition, and a prefix over the ranges' results finishes the job.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelane.operators.lateness import DELAY_SECONDS, with_drops
from featurelane.operators.ordered import default_buckets, in_ranges

IDLE_SECONDS = 5
RANGE_ROWS = 2_000_000      # events that one task goes through, about
NONE = np.iinfo(np.int64).min


def _low_marks(idle_micros: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Greatest low mark up to each event of one range, with and without the idle timeout."""
    def run(events: pa.Table, known: pa.Table) -> pa.Table:
        events = events.sort_by([(c, "ascending") for c in ("log_us", "partition", "offset")])
        partition, row, log = (events.column(c).to_numpy() for c in ("partition", "row_us", "log_us"))
        start = {p: (top, last) for p, top, last in zip(*(known.column(c).to_pylist() for c in ("partition", "top", "last")))}
        before = np.append(max(start, key=lambda p: (start[p][1], p)) if start else -1, partition[:-1])
        low, low_all = (np.full(len(row), np.iinfo(np.int64).max) for _ in range(2))
        for p in {*start, *partition.tolist()}:
            top, last = start.get(p, (NONE, NONE))
            mark = np.maximum.accumulate(np.append(top, np.where(partition == p, row, NONE)[:-1]))
            heard = np.maximum.accumulate(np.append(last, np.where(partition == p, log, NONE)[:-1]))
            there = heard > NONE
            low_all = np.where(there, np.minimum(low_all, mark), low_all)
            awake = there & ((before == p) | (log - np.where(there, heard, log) <= idle_micros))
            low = np.where(awake, np.minimum(low, mark), low)
        if not start:
            low[0] = low_all[0] = NONE          # nothing has arrived before the first event
        return pa.table({"partition": events.column("partition"), "offset": events.column("offset"), "row_us": events.column("row_us"),
                         "range": events.column("range"), "low": np.maximum.accumulate(low), "low_all": np.maximum.accumulate(low_all)})
    return run


def slowest_partition_watermark(events: DataFrame, delay_seconds: int = DELAY_SECONDS, idle_seconds: int = IDLE_SECONDS,
                                buckets: int | None = None) -> DataFrame:
    """Each event with the watermark of the slowest partition and the windows it misses.

    ``watermark`` ignores partitions that have been silent for more than ``idle_seconds`` when
    the event arrives; the one that delivered last is never idle. ``no_timeout_watermark``
    waits for all. Both are null for the first event.
    """
    rows = events.select("partition", "offset", "log_time", "row_time")
    ranged = in_ranges(rows, ["log_time", "partition", "offset"], buckets or max(default_buckets(rows), rows.count() // RANGE_ROWS))
    ranged = ranged.select("partition", "offset", F.unix_micros("log_time").alias("log_us"), F.unix_micros("row_time").alias("row_us"),
                           F.col("_bucket").alias("range"))
    line = Window.partitionBy("partition").orderBy("range")
    final = ranged.agg(F.max("range")).scalar()
    # What is known of a partition after a range holds until after the next range with records of it.
    known = (ranged.groupBy("partition", "range").agg(F.max("row_us").alias("top"), F.max("log_us").alias("last"))
             .select("partition", F.max("top").over(line).alias("top"), "last", (F.col("range") + 1).alias("since"),
                     F.coalesce(F.lead("range").over(line), final).alias("until"))
             .where("since <= until").select("partition", "top", "last", F.explode(F.sequence("since", "until")).alias("range")))
    marked = (ranged.groupBy("range").cogroup(known.groupBy("range"))
              .applyInArrow(_low_marks(idle_seconds * 1_000_000),
                            "partition int, offset long, row_us long, range int, low long, low_all long").checkpoint(eager=True))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy("range").agg(F.max("low").alias("low"), F.max("low_all").alias("low_all")).select(
        "range", F.max("low").over(earlier).alias("low_before"), F.max("low_all").over(earlier).alias("low_all_before"))

    def instant(mark: str):
        reached = F.greatest(mark, f"{mark}_before")
        return F.when(reached > NONE, F.timestamp_micros(reached - delay_seconds * 1_000_000))
    out = marked.join(F.broadcast(before), "range").select(
        "partition", "offset", F.timestamp_micros("row_us").alias("row_time"), instant("low").alias("watermark"),
        instant("low_all").alias("no_timeout_watermark"))
    return with_drops(out).select("partition", "offset", "row_time", "watermark", "no_timeout_watermark", "dropped_hourly", "dropped_sliding")
