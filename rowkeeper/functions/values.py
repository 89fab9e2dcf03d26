"""Values as text, the same way in every report.

* strings as stored
* integers as decimal text
* doubles as plain decimal text with no exponent: 2830.15, -7.0, 10000000.0
* dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss (session zone UTC)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_double_text(c: Column) -> Column:
    """Shortest text of a double, written out without an exponent."""
    s = c.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = mant.startswith("-")
    unsigned = F.regexp_replace(mant, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    frac = F.rtrim(F.substring_index(unsigned, ".", -1), F.lit("0"))
    digits = F.concat(int_part, frac)
    width = exp + F.lit(1)
    n = F.length(digits)
    big = F.when(
        n <= width,
        F.concat(digits, F.repeat(F.lit("0"), width - n), F.lit(".0")),
    ).otherwise(F.concat(digits.substr(F.lit(1), width), F.lit("."), digits.substr(width + 1, F.lit(1 << 20))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    body = F.when(exp >= 0, big).otherwise(small)
    out = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(s.contains("E") & ~s.contains("Infinity"), out).otherwise(s)


def timestamp_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def timestamp_text_micros(c: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss plus .fraction when the microseconds are not zero."""
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    frac = F.rtrim(F.lpad(micros.cast("string"), 6, "0"), F.lit("0"))
    return F.concat(timestamp_text(c), F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac)))


def date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def value_text(c: Column, dtype: T.DataType, micros: bool = False) -> Column:
    """Text of a column value by its type; null stays null."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double_text(c.cast("double"))
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return timestamp_text_micros(c) if micros else timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return date_text(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")
