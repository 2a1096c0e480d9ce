"""Ready-made queries over a folder of corpus tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.llm.brown import text_likelihoods
from featurelane.llm.langid import identify_languages, language_sample, train_languages
from featurelane.llm.manifest import FIELDS, climb_manifest, row_digest, write_manifest
from featurelane.llm.minhash import near_duplicates
from featurelane.llm.mixing import with_rates
from featurelane.llm.packing import pack_documents
from featurelane.llm.quality import COUNTS, judge_quality, learn_rules
from featurelane.llm.search import top_matches
from featurelane.llm.tables import fold, labelled_sample, table
from featurelane.llm.toxicity import score_toxicity, train_toxicity
from featurelane.llm.urlrules import judge_urls
from featurelane.llm.vectors import near_duplicate_groups
from featurelane.llm.warc import page_records, read_archives, write_archives
from featurelane.llm.whitening import whiten_vectors, whole_parts
from featurelane.session import new_work_dir

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOXICITY_TEXTS = 4_000      # of each label, at most about this many texts are learned from at once
LABELLED_TEXTS = 10_000     # per label, at most about this many texts are learned from


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds of those whose language is known."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_languages(language_sample(docs.where(~held_out)))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and the one of each that is kept."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2, percent=80)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The longest rule that fits each page's url, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the fixed and the learned quality rules."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = learn_rules(labelled_sample(docs, labels, LABELLED_TEXTS))
    return judge_quality(docs.select("doc_id", "text"), rules).select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(labelled_sample(docs, labels, TOXICITY_TEXTS))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file())


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture in which small languages weigh more than in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_rates(docs, language_sample(docs, LABELLED_TEXTS // 10)).select(
        "doc_id", F.col("mix_words").alias("n_tokens"), F.col("mix_posterior").alias("membership"),
        F.col("mix_rate").alias("rate"), F.col("mix_copies").alias("copies"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in shared storage and read every record back."""
    path = new_work_dir(spark, "archives")
    write_archives(page_records(table(spark, folder, "pages")), path)

    def page_of(name: str):
        return F.regexp_extract(name, "([0-9-]+)$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "target_uri", "problem")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9, and the one of each that is kept."""
    return near_duplicate_groups(table(spark, folder, "embeddings"), 0.9)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a class bigram model learned from four of five folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 1
    scores, model = text_likelihoods(docs, ~held_out)
    return (scores.drop("learned").withColumn("held_out", held_out)
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Store a manifest of all documents and check a copy against it in which one in seven has a wrong length."""
    docs = table(spark, folder, "documents")
    wrong = F.when(fold(F.col("doc_id"), 7) == 0, 1).otherwise(0)
    found = [F.col(c).cast("decimal(20,0)") + wrong if c == "n_chars" else F.col(c) for c in FIELDS]
    path = new_work_dir(spark, "manifest")
    write_manifest(docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"), row_digest(*found).alias("found")), path)
    return climb_manifest(spark, path, "found").select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted on each distinct one once."""
    vectors = table(spark, folder, "embeddings")
    return whiten_vectors(vectors.select("vec_id", whole_parts(F.col("embedding"), 64, 1_000_000).alias("x")), components=16)
