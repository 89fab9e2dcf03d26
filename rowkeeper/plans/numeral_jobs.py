"""Ledger numerals (numeral_rows): validation, values, base changes and exact sums.

Values and sums are exact at any length. Sums are taken limb position by
limb position as DECIMAL(38,0) aggregates (partial before the shuffle), and
the carries are propagated per group over a list as long as the longest
number, not as the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowkeeper.functions import numerals as N
from rowkeeper.operators import numerals as NS
from rowkeeper.plans.common import load
from rowkeeper.session import run_dir


def assessed(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger entries, each with 'ok' or why its numeral is invalid."""
    return NS.valid_numerals(load(spark, folder, "numeral_rows"))


def numeral_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's value in base 10, or why its numeral is invalid; invalid
    entries are also written to a quarantine table."""
    j = assessed(spark, folder)
    out = j.select("entry_id", "ledger", "base", "reason",
                   F.when(F.col("reason") == "ok", N.value_text(F.col("numeral"), F.col("base"), 10)).alias("value"),
                   F.length("numeral").cast("int").alias("digits"))
    path = run_dir(spark, "numeral_values")
    j.filter(F.col("reason") != "ok").write.parquet(f"{path}/quarantine")
    return out


def numeral_to_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid numeral rewritten in base 36 and in base 2."""
    j = assessed(spark, folder).filter(F.col("reason") == "ok")
    return j.select("entry_id", "base", "numeral",
                    N.value_text(F.col("numeral"), F.col("base"), 36).alias("value_b36"),
                    N.value_text(F.col("numeral"), F.col("base"), 2).alias("value_b2"))


def numeral_ledger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sums per ledger in base 10 and base 16, invalid entries set aside."""
    rows = load(spark, folder, "numeral_rows")
    out = run_dir(spark, "numeral_ledger_totals")
    NS.valid_numerals(rows).filter(F.col("reason") != "ok").write.parquet(f"{out}/quarantine")
    res = NS.sum_numerals(rows, ["ledger"]).withColumn("total_hex", NS.decimal_to_hex(F.col("total")))
    res.write.parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def numeral_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sums per ledger and day, with the running total of the ledger."""
    j = assessed(spark, folder).withColumn("day", F.to_date("entered_at"))
    days = j.groupBy("ledger", "day").agg(F.count(F.lit(1)).alias("entries"),
                                          F.count_if(F.col("reason") != "ok").alias("bad_entries"))
    sums = NS.limb_sums(j.filter(F.col("reason") == "ok"), ["ledger", "day"])
    width = sums.groupBy("ledger").agg(F.max("pos").alias("maxpos"))
    grid = (days.select("ledger", "day").join(width, "ledger")
            .select("ledger", "day", F.explode(F.sequence(F.lit(0), F.col("maxpos"))).alias("pos")))
    full = grid.join(sums, ["ledger", "day", "pos"], "left").withColumn(
        "s", F.coalesce(F.col("s"), F.lit(0).cast("decimal(38,0)")))
    w = Window.partitionBy("ledger", "pos").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("cum", F.sum("s").over(w).cast("decimal(38,0)"))
    g = full.groupBy("ledger", "day").agg(F.collect_list(F.struct("pos", "s")).alias("ps"),
                                          F.collect_list(F.struct("pos", F.col("cum").alias("s"))).alias("cs"))
    texts = g.select("ledger", "day", NS.limb_total(F.col("ps")).alias("total"),
                     NS.limb_total(F.col("cs")).alias("running"))
    res = days.join(texts, ["ledger", "day"], "left")
    # days before a ledger's first valid entry have no limbs yet
    return res.select("ledger", "day", "entries", "bad_entries", F.coalesce("total", F.lit("0")).alias("total"),
                      F.coalesce("running", F.lit("0")).alias("running_total"))


def hex_ledger_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Base-16 numerals of any length added digit position by digit position."""
    j = assessed(spark, folder).filter((F.col("reason") == "ok") & (F.col("base") == 16))
    return NS.sum_digits(j, ["ledger"], "numeral", 16).withColumnRenamed("total", "total_hex")


def _is_valid_sql() -> str:
    return ("numeral IS NOT NULL AND base BETWEEN 2 AND 36 AND numeral <> '' "
            "AND regexp_full_match(numeral, '[0-9a-zA-Z]+')")


NUMERAL_VALUES_SQL = """
WITH RECURSIVE d AS (
  SELECT entry_id, ledger, base, numeral,
    CASE WHEN numeral IS NULL THEN 'null_numeral' WHEN base IS NULL THEN 'null_base'
         WHEN base < 2 OR base > 36 THEN 'bad_base' WHEN numeral = '' THEN 'empty'
         WHEN NOT regexp_full_match(numeral, '[0-9a-zA-Z]+') THEN 'bad_char'
         WHEN list_max(list_transform(string_split(lower(numeral), ''),
              lambda c: CASE WHEN c <= '9' THEN unicode(c) - 48 ELSE unicode(c) - 87 END)) >= base
         THEN 'digit_not_below_base' ELSE 'ok' END AS reason
  FROM numeral_rows),
v AS (
  SELECT entry_id, ledger, base, reason, numeral,
    CASE WHEN reason = 'ok' AND length(numeral) <= 24 THEN
      CAST(list_reduce(list_prepend(0::HUGEINT, list_transform(string_split(lower(numeral), ''),
        lambda c: CASE WHEN c <= '9' THEN unicode(c) - 48 ELSE unicode(c) - 87 END)::HUGEINT[]),
        lambda a, x: a * base + x) AS VARCHAR) END AS value
  FROM d)
SELECT entry_id, ledger, base, reason, value, CAST(length(numeral) AS INT) AS digits FROM v
WHERE reason <> 'ok' OR length(numeral) <= 24
"""
