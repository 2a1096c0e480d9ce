"""Landed message logs: an envelope of partition, offset, append time, key and value.

A record is identified by ``(partition, offset)``. A landing may hold the same
record more than once as identical rows; readers that count records remove
those copies, after decoding, so the shuffle carries compact typed rows
rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

OPERATOR_METRICS_SCHEMA = T.StructType([
    T.StructField("sampled_at", T.TimestampType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("vertex_id", T.StringType()),
    T.StructField("vertex_name", T.StringType()),
    T.StructField("subtask", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOOKUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("entity_id", T.StringType()),
])

RECORD_ID = ["partition", "offset"]
DECODE_TASKS = "spark.featurelane.decodeTasks"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of landed Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def landed_log(spark: SparkSession, log: str | DataFrame) -> DataFrame:
    """A log with its fixed envelope as it lies, from landed Parquet files or a ready DataFrame."""
    return log.select(*LOG_SCHEMA.names) if isinstance(log, DataFrame) else spark.read.schema(LOG_SCHEMA).parquet(log)


def read_log(spark: SparkSession, log: str | DataFrame) -> DataFrame:
    """A log with its fixed envelope, from landed Parquet files or a ready DataFrame.

    Decoding JSON is the costly step, and a log landed as one file with one row group
    decodes in a single task. For such logs the setting ``spark.featurelane.decodeTasks``
    deals the raw records to that many tasks; without it none are shuffled.
    """
    df = landed_log(spark, log)
    tasks = spark.conf.get(DECODE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_operator_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read polled operator metrics of the streaming job."""
    return spark.read.schema(OPERATOR_METRICS_SCHEMA).parquet(path)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read feature lookups as typed by callers."""
    return spark.read.schema(LOOKUP_REQUESTS_SCHEMA).parquet(path)


def stream_log(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None,
               spread_to: int | None = None) -> DataFrame:
    """Follow a landed log as a stream of new files, from the first file.

    A ready streaming DataFrame with the log's columns, from any connector, is taken as it is.
    ``path`` may be a folder of Parquet files or a single Parquet file, whatever its name.
    ``spread_to`` round-robins each micro-batch over that many tasks before decoding, for
    landings whose files are few and large.
    """
    if isinstance(path, DataFrame):
        stream = path.select(*LOG_SCHEMA.names)
        return stream.repartition(spread_to) if spread_to else stream
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(_file_or_folder(path))
    return stream.repartition(spread_to) if spread_to else stream


def _file_or_folder(path: str) -> str:
    """``path`` as a pattern that fits only itself: streams follow a plain path only if it is a folder."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    return f"{folder}{slash}{{{name}}}" if name.endswith(".parquet") else path
