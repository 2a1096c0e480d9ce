"""Reading the corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelane.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_in_loop(df: DataFrame) -> DataFrame:
    """``saved``, and without Spark's estimate of the size.

    A join is taken to be as large as the product of its sides. In a loop of joins that
    number gets several times as many digits each turn, until it fills the driver's memory.
    """
    spark, rows = df.sparkSession, saved(df)._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(rows.toJavaRDD(), rows.schema()), spark)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns of the schema text ``more``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def spread_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values only."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double")) / float(1 << 53)


def weight_of(labelled: DataFrame) -> Column:
    """How many documents each row of a sample stands for; one if the sample doesn't say."""
    return F.col("weight").cast("double") if "weight" in labelled.columns else F.lit(1.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> DataFrame:
    """Texts of a bounded sample of labelled documents: (doc_id, text, label, weight).

    ``labels`` (doc_id, label) may repeat a document, which then has its largest
    label. Of each label about ``rows_per_label`` documents are chosen by a hash of
    doc_id, so the chosen ids are few enough to broadcast and no text is shuffled.
    ``weight`` is how many documents of its label each one stands for.
    """
    known = (labels.where("doc_id is not null and label is not null")
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    counts = known.groupBy("label").agg(F.count("*").alias("n"))
    chosen = (known.join(F.broadcast(counts), "label")
              .where(spread_hash("doc_id") < F.lit(float(rows_per_label)) / F.col("n"))
              .select("doc_id", "label", F.greatest(F.col("n") / float(rows_per_label), F.lit(1.0)).alias("weight")))
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
