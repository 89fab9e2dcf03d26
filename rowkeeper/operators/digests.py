"""Comparing two tables by digests of key ranges, so that equal parts stay where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.operators.sync import common_columns, diff_tables
from rowkeeper.session import bounded_broadcast, cut_lineage

#: Keys in a range, from coarse to fine; each level looks only into ranges that differ on the level above.
WIDTHS = (1_000_000, 10_000, 100)
#: Most differing ranges that are sent to every task; more are joined by a shuffle.
MAX_RANGES = 1_000_000


def range_of(key: str, width: int) -> Column:
    """The first key of the range that a whole-number key lies in."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def range_digests(df: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """Per range of ``width`` keys: ``range_start``, ``rows`` and ``digest``.

    The digest tells the rows of a range by their key and ``columns``, in any
    order and with repeats. It adds up hashes of the rows, so each task sends
    one row for each range it holds.
    """
    zeros = [F.col(c) + F.lit(0.0) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c) for c in columns]
    cells = [x for c in [F.col(key), *zeros] for x in (c.isNull(), c)]  # a hash passes over nulls
    halves = []
    for seed in (0, 1):
        h = F.xxhash64(F.lit(seed), *cells)
        halves += [F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF))]
    sums = df.groupBy(range_of(key, width).alias("range_start")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"_h{i}") for i, h in enumerate(halves)])
    return sums.select("range_start", "rows", F.sha2(F.concat_ws(",", "rows", *[f"_h{i}" for i in range(4)]), 256).alias("digest"))


def differing_ranges(source: DataFrame, target: DataFrame) -> DataFrame:
    """``range_start`` of the ranges whose digests differ or that one side lacks."""
    t = target.select("range_start", F.col("digest").alias("_other"))
    return source.join(t, "range_start", "full_outer").where(~F.col("digest").eqNullSafe(F.col("_other"))).select("range_start")


def rows_in_ranges(df: DataFrame, key: str, width: int, ranges: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key lies in one of ``ranges``."""
    r = bounded_broadcast(ranges.select(F.col("range_start").alias("_range")), MAX_RANGES)
    return df.join(r, range_of(key, width) == F.col("_range"), "left_semi")


def diff_by_digests(source: DataFrame, target: DataFrame, key: str, compare: list[str] | None = None,
                    widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """The same rows as ``diff_tables`` with a whole-number ``key``, for tables that are mostly equal.

    Digests of ever smaller ranges are compared, each level within the ranges
    that differed before. Only rows of the smallest differing ranges are
    moved and joined; the others are read and hashed where they lie.
    """
    compare = compare or common_columns(source, target, [key])
    sides = [df.select(key, *compare) for df in (source, target)]
    for width in widths:
        ranges = cut_lineage(differing_ranges(*[range_digests(s, key, compare, width) for s in sides]))
        sides = [rows_in_ranges(s, key, width, ranges) for s in sides]
    return diff_tables(*sides, [key], compare)
