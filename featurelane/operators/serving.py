"""The latest feature state laid out for lookups by entity.

The table is cut into buckets by a hash of the entity and sorted inside them. A lookup of
one entity reads one bucket, and in it only the row groups whose Bloom filter may hold the
entity; a join with many requests moves the requests, never the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
STATE_SCHEMA = "entity_id string, feature_name string, feature_value string, computed_at string, received_at timestamp"


def publish_state(state: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write the latest state of every entity and feature to ``path``, which must not exist yet.

    Choose ``buckets`` so that one holds a few hundred megabytes at most. Readers need the
    same number.
    """
    name = _table_name(path)
    (state.selectExpr(*[column.split()[0] for column in STATE_SCHEMA.split(", ")])
     .repartition(buckets, "entity_id")
     .write.bucketBy(buckets, "entity_id").sortBy("entity_id", "feature_name")
     .option("parquet.bloom.filter.enabled#entity_id", "true")
     .option("path", path).saveAsTable(name))


def published_state(spark: SparkSession, path: str, buckets: int = BUCKETS) -> DataFrame:
    """The state written to ``path``, known to Spark as a table bucketed by entity."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({STATE_SCHEMA}) USING parquet CLUSTERED BY (entity_id) "
                  f"SORTED BY (entity_id, feature_name) INTO {int(buckets)} BUCKETS LOCATION :path", args={"path": path})
    return spark.table(name)


def entity_state(state: DataFrame, entity_id: str) -> DataFrame:
    """The latest features of one entity, read from its bucket alone."""
    return state.where(F.col("entity_id") == entity_id)


def _table_name(path: str) -> str:
    """A table name that belongs to this location."""
    return "feature_state_" + "".join(c if c.isascii() and c.isalnum() else "_" for c in path.lower()).strip("_")
