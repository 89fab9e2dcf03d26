"""Finding a value in every column of many tables.

Each table is scanned once: a row filter keeps only rows with a hit, then
the row's matching cells are emitted with ``inline`` over an array of
(column, text) pairs. In exact mode the filter compares bare columns with
typed literals, so Parquet skips row groups by their statistics; the
filter is never placed after an ``unpivot``, which would multiply every row
before testing it.
"""

from __future__ import annotations

import logging
from decimal import Decimal, InvalidOperation
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.functions.values import value_text

log = logging.getLogger(__name__)

_INTEGER_RANGES = {
    T.ByteType: 2 ** 7, T.ShortType: 2 ** 15, T.IntegerType: 2 ** 31, T.LongType: 2 ** 63,
}


def _number(needle: str) -> Decimal | None:
    try:
        d = Decimal(needle.strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def _typed_equal(c: Column, dtype: T.DataType, needle: str) -> Column | None:
    """Equality of a column with the needle read as a value of its type, or
    None when no value of the type can equal the needle."""
    if isinstance(dtype, T.StringType):
        return c == F.lit(needle)
    num = _number(needle)
    if num is None:
        return None
    for cls, bound in _INTEGER_RANGES.items():
        if isinstance(dtype, cls):
            if num != num.to_integral_value() or not (-bound <= num < bound):
                return None
            return c == F.lit(int(num)).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c == F.lit(float(num)).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return c == F.lit(str(num)).cast(dtype)
    return None


def list_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType,
                                                                   T.BinaryType))]


def _row_key(df: DataFrame) -> Column:
    first = df.schema.fields[0]
    return value_text(F.col(first.name), first.dataType).alias("row_key")


def _cells(df: DataFrame, table: str, tests: dict[str, Column], value: dict[str, Column], value_name: str) -> DataFrame:
    """Rows with at least one hit, then one output row per hit cell."""
    if not tests:
        return None
    any_hit = reduce(lambda a, b: a | b, tests.values())
    items = [F.when(F.coalesce(t, F.lit(False)), F.struct(F.lit(c).alias("column_name"), value[c].alias(value_name)))
             for c, t in tests.items()]
    hits = df.filter(any_hit).select(_row_key(df), F.filter(F.array(*items), lambda x: x.isNotNull()).alias("_c"))
    return hits.select(F.lit(table).alias("table_name"), "row_key", F.inline("_c"))


def find_value(tables: dict[str, DataFrame], needle: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Every cell equal to ``needle`` read as a value of the cell's type.

    Returns the hits (table_name, row_key, column_name, value) and the list
    columns that were skipped, as (table, column).
    """
    parts, skipped = [], []
    for name, df in tables.items():
        skipped += [(name, c) for c in list_columns(df)]
        tests, value = {}, {}
        for f in df.schema:
            t = _typed_equal(F.col(f.name), f.dataType, needle)
            if t is not None:
                tests[f.name] = t
                value[f.name] = value_text(F.col(f.name), f.dataType)
        part = _cells(df, name, tests, value, "value")
        if part is not None:
            parts.append(part)
    for t, c in skipped:
        log.warning("list column %s.%s skipped", t, c)
    return reduce(DataFrame.unionByName, parts), skipped


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def _occurrences(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle`` (already lower-cased) in lower(text)."""
    low = F.lower(text)
    return ((F.length(low) - F.length(F.replace(low, F.lit(needle), F.lit("")))) / F.lit(len(needle))).cast("int")


def find_contains(tables: dict[str, DataFrame], needle: str) -> DataFrame:
    """Every string cell containing ``needle``, case ignored, with its number of
    non-overlapping occurrences."""
    n = needle.lower()
    parts = []
    for name, df in tables.items():
        cols = _string_columns(df)
        tests = {c: F.lower(F.col(c)).contains(n) for c in cols}
        value = {c: _occurrences(F.col(c), n) for c in cols}
        part = _cells(df, name, tests, value, "hits")
        if part is not None:
            parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def find_regex(tables: dict[str, DataFrame], pattern: str) -> DataFrame:
    """Every string cell matching ``pattern`` anywhere, with its leftmost match."""
    parts = []
    for name, df in tables.items():
        cols = _string_columns(df)
        tests = {c: F.col(c).rlike(pattern) for c in cols}
        value = {c: F.regexp_extract(F.col(c), pattern, 0) for c in cols}
        part = _cells(df, name, tests, value, "first_match")
        if part is not None:
            parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def count_contains(tables: dict[str, DataFrame], needle: str) -> DataFrame:
    """Cells containing ``needle`` (case ignored) per table and string column;
    columns without a hit are left out. One aggregate per table."""
    n = needle.lower()
    parts = []
    for name, df in tables.items():
        cols = _string_columns(df)
        if not cols:
            continue
        wide = df.agg(*[F.count_if(F.lower(F.col(c)).contains(n)).alias(f"c{i}") for i, c in enumerate(cols)])
        parts.append(wide.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("cells"))
            for i, c in enumerate(cols)]))))
    return reduce(DataFrame.unionByName, parts).filter(F.col("cells") > 0)
