"""Corpus preparation from raw documents to packed training sequences.

Each stage takes all documents that the one before kept and writes its result, so a
lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.llm.langid import language_sample
from featurelane.llm.minhash import near_duplicates
from featurelane.llm.mixing import mixed, with_rates
from featurelane.llm.packing import pack_documents
from featurelane.llm.quality import judge_quality, learn_rules
from featurelane.llm.queries import LABELLED_TEXTS, TOXICITY_TEXTS, tokenizer_file
from featurelane.llm.tables import labelled_sample, table
from featurelane.llm.toxicity import score_toxicity, train_toxicity
from featurelane.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, doesn't find toxic."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(labelled_sample(docs, labels, TOXICITY_TEXTS))
    return score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = learn_rules(labelled_sample(docs, labels, LABELLED_TEXTS))
    return judge_quality(docs, rules).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat a doc_id and text one stays. Different texts under one doc_id stay
    together if any of them is kept, and rows without a doc_id all stay.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small languages more often."""
    return mixed(with_rates(docs, language_sample(docs, LABELLED_TEXTS // 10)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written to shared storage and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
