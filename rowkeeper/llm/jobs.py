"""Ready-made jobs that prepare a corpus of documents and pages for training.

Each takes a session and the folder of the tables, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm import ann, bpe, codes, kneser_ney, langid, mixing, neardup, pieces, pii, rules, urls
from rowkeeper.llm.ship import ship_library
from rowkeeper.sources.tables import read_table

WEIGHTS = [5, 2, 1]


def _load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(ship_library(spark), sf_dir, name)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = _load(spark, sf_dir, "documents")
    field = pii.learn_field(pii.labelled_examples(docs))
    return pii.find_personal_data(docs, field).select("doc_id", *[f"n_{k}" for k in pii.KINDS],
                                                      F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(_load(spark, sf_dir, "documents"), WEIGHTS)
    return mix.withColumn("taken", F.col("size") * F.col("times")).drop("times")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents quality rules keep, with the counts they look at."""
    found = rules.judge_quality(_load(spark, sf_dir, "documents"), _load(spark, sf_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to."""
    return bpe.encode_texts(_load(spark, sf_dir, "documents"), default_tokenizer())


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ``document_tokens``, by the SentencePiece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(_load(spark, sf_dir, "documents"), model)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A code of 16 bytes for each embedding, and how far it is from the embedding."""
    return codes.compress_vectors(_load(spark, sf_dir, "embeddings"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _load(spark, sf_dir, "documents").withColumn("held_out", langid.held_out())
    profiles = langid.learn_profiles(docs.where(~F.col("held_out")))
    return langid.predict_languages(docs.select("doc_id", "text", "held_out"), profiles)


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_load(spark, sf_dir, "pages"), rules)


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are equal or nearly so."""
    return neardup.near_duplicates(_load(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return ann.nearest_vectors(_load(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents read like those labelled as good and not toxic."""
    trusted = _load(spark, sf_dir, "labels").where("quality = 1 AND toxic = 0")
    return kneser_ney.judge_perplexity(_load(spark, sf_dir, "documents"), trusted)
