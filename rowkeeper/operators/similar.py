"""Texts that differ by a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_pairs(df: DataFrame, col: str) -> DataFrame:
    """Every pair of different texts in ``col`` of which one becomes the other by one edit.

    An edit inserts, deletes or replaces one character (code point). Returns
    ``first`` and ``second``, in order of code points; each pair once,
    however often its texts occur. Null texts are left out.

    No text is compared with all others: two texts that differ in one place
    are equal without it, so each text is listed under what is left of it
    without each of its characters, and only texts that meet there are
    compared. The list of a text grows with its length.
    """
    texts = df.where(F.col(col).isNotNull()).select(F.col(col).alias("text")).distinct()
    without = lambda i: F.xxhash64(F.concat(F.substr("text", F.lit(1), i - 1), F.substr("text", i + 1)))
    places = F.sequence(F.lit(1), F.length("text"))
    some = texts.where("text != ''")
    # replaced: both lack the same place; as only one place differs, a pair meets once
    cut = some.select("text", F.length("text").alias("size"), F.posexplode(F.transform(places, without)).alias("place", "rest"))
    other = cut.withColumnRenamed("text", "other")
    replaced = cut.join(other, ["size", "place", "rest"]).where("text < other").select("text", "other")
    # inserted: the longer text without a character is the shorter one
    longer = some.select("text", F.explode(F.array_distinct(F.transform(places, without))).alias("rest"))
    inserted = longer.join(texts.select(F.col("text").alias("other"), F.xxhash64("text").alias("rest")), "rest").select("text", "other")
    return replaced.unionByName(inserted).where(F.levenshtein("text", "other") == 1) \
        .select(F.least("text", "other").alias("first"), F.greatest("text", "other").alias("second"))
