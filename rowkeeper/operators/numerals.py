"""Exact sums of numerals written in bases 2 to 36, per group.

Numbers of any length are cut into limbs (fixed-width chunks of digits in a
power of the base); limbs are summed position by position as DECIMAL(38,0)
aggregates, partially before the shuffle, and the carries are propagated per
group over a list as long as the longest number, not as the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions import numerals as N


def valid_numerals(df: DataFrame, numeral: str = "numeral", base: str = "base") -> DataFrame:
    """``df`` with ``reason``: 'ok' or why the numeral is not valid in its base."""
    return df.withColumn("reason", N.invalid_reason(F.col(numeral), F.col(base)))


def limb_sums(valid: DataFrame, by: list[str], numeral: str = "numeral", base: str = "base") -> DataFrame:
    """DECIMAL(38,0) sum of decimal limbs per group and limb position, over valid rows."""
    limbs = N.to_limbs(N.digit_values(F.col(numeral)), F.col(base), N.DECIMAL_LIMB)
    ex = valid.select(*by, F.posexplode(limbs).alias("pos", "limb"))
    return ex.groupBy(*by, "pos").agg(F.sum(F.col("limb").cast("decimal(38,0)")).alias("s"))


def limb_total(sums: Column) -> Column:
    """Base-10 text of an array of struct(pos, s) limb sums."""
    return N.limb_text(N.carry_limbs(sums, N.DECIMAL_LIMB[0]), N.DECIMAL_LIMB, 10)


def decimal_to_hex(text: Column) -> Column:
    """Base-16 text of a base-10 numeral of any length."""
    return N.limb_text(N.to_limbs(N.digit_values(text), F.lit(10), N.HEX_LIMB), N.HEX_LIMB, 16)


def sum_numerals(df: DataFrame, by: list[str], numeral: str = "numeral", base: str = "base") -> DataFrame:
    """Per group: rows, bad_rows (numerals not valid in their base, left out
    of the sum) and total, the exact sum of the valid numerals in base 10
    ('0' when there is none)."""
    j = valid_numerals(df, numeral, base)
    counts = j.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("reason") != "ok").alias("bad_rows"))
    sums = limb_sums(j.filter(F.col("reason") == "ok"), by, numeral, base)
    totals = sums.groupBy(*by).agg(limb_total(F.collect_list(F.struct("pos", "s"))).alias("total"))
    return counts.join(totals, by, "left").select(*by, "rows", "bad_rows",
                                                  F.coalesce("total", F.lit("0")).alias("total"))


def sum_digits(df: DataFrame, by: list[str], numeral: str, base: int) -> DataFrame:
    """Per group: rows and total, the sum of numerals of one ``base`` and any
    length, added digit position by digit position with carries and written
    in that base. Rows must hold valid numerals of that base."""
    digits = df.select(*by, F.posexplode(F.reverse(N.digit_values(F.col(numeral)))).alias("pos", "d"))
    sums = digits.groupBy(*by, "pos").agg(F.sum(F.col("d").cast("decimal(38,0)")).alias("s"))
    g = sums.groupBy(*by).agg(F.collect_list(F.struct("pos", "s")).alias("ps"))
    out_digits = N.carry_limbs(F.col("ps"), base, spare=40)
    text = F.regexp_replace(F.array_join(F.transform(F.reverse(out_digits), N.digit_char), ""), "^0+(?=.)", "")
    rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(g.select(*by, text.alias("total")), by)
