"""Characters in text columns: occurrences, counts and alphabets.

A character is one Unicode code point and nothing is normalised: ``split(s,
'')``, ``length`` and ``substring`` all count code points, and ``ascii`` of a
one-character string is its code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_chars(df: DataFrame, keys: list[str], col: str, char_class: str) -> DataFrame:
    """Every occurrence of a character matching the regex class ``char_class``:
    keys, pos (code points from 1), ch, code.

    Rows without a match are dropped by a plain filter before any row is
    split into characters.
    """
    hit = df.filter(F.col(col).rlike(char_class))
    exploded = hit.select(*keys, F.posexplode(F.split(F.col(col), "")).alias("_i", "ch"))
    return exploded.filter(F.col("ch").rlike(f"\\A{char_class}\\z")).select(
        *keys, (F.col("_i") + 1).cast("bigint").alias("pos"), "ch", F.ascii("ch").alias("code"))


def char_counts(df: DataFrame, keys: list[str], col: str, ch: str) -> DataFrame:
    """Occurrences of one character per row; rows without it are left out."""
    n = F.length(F.col(col)) - F.length(F.replace(F.col(col), F.lit(ch), F.lit("")))
    return df.filter(F.col(col).contains(ch)).select(*keys, n.cast("bigint").alias("n"))


def column_alphabet(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Every character of a column once (per ``by`` group): ch, code, n =
    occurrences, rows = rows that hold it.

    Each text is read once, however many different characters it has: its
    characters are sorted and cut into runs of equal ones. So only (group,
    character) pairs are aggregated, partially before the shuffle.
    """
    by = by or []
    ordered = F.array_join(F.array_sort(F.split(F.col(col), "")), "")
    per_row = df.filter(F.length(col) > 0).select(
        *by, F.inline(F.transform(F.regexp_extract_all(ordered, F.lit(r"(?s)(.)\1*+"), 0), lambda run: F.struct(
            F.substr(run, F.lit(1), F.lit(1)).alias("ch"), F.length(run).alias("n")))))
    return per_row.groupBy(*by, "ch").agg(F.sum("n").cast("bigint").alias("n"),
                                          F.count(F.lit(1)).alias("rows")).select(
        *by, "ch", F.ascii("ch").alias("code"), "n", "rows")
