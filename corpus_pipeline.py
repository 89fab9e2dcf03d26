"""Turn raw documents into token counts for training, in five stages.

Each stage works on all documents that the one before it kept. Stages take
``(spark, docs, sf_dir)``; ``run`` writes each result as Parquet to the
session's shared folder and reads it again, so a stage that fails later does
not repeat the earlier ones' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm import bpe, langid, mixing, neardup, pii
from rowkeeper.llm.jobs import WEIGHTS, default_tokenizer
from rowkeeper.llm.ship import ship_library
from rowkeeper.session import bounded_broadcast, cut_lineage, run_dir
from rowkeeper.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the learned languages; those without text or letters go.

    A document without a language gets the predicted one.
    """
    ship_library(spark)
    predicted = langid.predict_languages(docs.select(*COLUMNS), langid.learn_profiles(docs), keep_text=True)
    return predicted.where(F.col("lang_pred") != langid.UNKNOWN) \
        .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal or nearly equal ones: that with the smallest id.

    Texts that share an id are documents of their own; rows that repeat both are copies.
    """
    ship_library(spark)
    docs = docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"))
    found = cut_lineage(neardup.near_duplicates(docs, key="row"))
    # most documents stay, so those that go are sent to the texts instead of moving the texts
    copies = found.where(F.col("row") != F.col("component_id")).select("row").distinct()
    rest = docs.join(bounded_broadcast(copies, neardup.MAX_BROADCAST_KEYS), "row", "left_anti")
    repeated = found.groupBy("row").count().where("count > 1").select("row")
    if not repeated.isEmpty():
        repeated = bounded_broadcast(repeated, neardup.MAX_BROADCAST_KEYS)
        rest = rest.join(repeated, "row", "left_anti") \
            .unionByName(rest.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return rest.select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers in the texts by their kind."""
    ship_library(spark)
    masked = pii.mask_personal_data(docs.select(*COLUMNS), pii.learn_field(pii.labelled_examples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources have their weights; a document taken twice is there twice."""
    rest = [c for c in COLUMNS if c != "doc_id"]
    return mixing.mix_sources(docs, WEIGHTS, carry=rest).where("times > 0") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select(*COLUMNS)


def token_counts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document of the mix: their number, and digests of ids and decoded text."""
    ship_library(spark)
    return bpe.encode_texts(docs, default_tokenizer(), keep_words=False)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_copies),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("tokens", token_counts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
