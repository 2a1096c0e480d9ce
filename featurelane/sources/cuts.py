"""One cut across several logs: the last offset of every partition at one moment.

Records go on landing while a job runs. A job that reads a log more than once, or several
logs one after another, records their ends first and reads everything up to them, so all
of its results speak of the same records, and a later run can repeat them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_ends(logs: dict[str, DataFrame]) -> DataFrame:
    """The last offset of each partition of each log: (log, partition, end_offset)."""
    return reduce(DataFrame.unionByName, [
        log.groupBy("partition").agg(F.max("offset").alias("end_offset"))
        .select(F.lit(name).alias("log"), "partition", "end_offset") for name, log in logs.items()])


def up_to(log: DataFrame, ends: DataFrame, name: str) -> DataFrame:
    """Records of ``log`` up to the ends recorded under ``name``; partitions begun later are left out.

    The ends are one row per log partition, few enough to broadcast at any amount of records.
    """
    last = ends.where(F.col("log") == name).select("partition", "end_offset")
    return log.join(F.broadcast(last), "partition").where("offset <= end_offset").select(*log.columns)
