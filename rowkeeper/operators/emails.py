"""E-mail addresses in columns and in free text: normalise, pull out, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions import emails as E
from rowkeeper.functions import patterns as P
from rowkeeper.operators.people import email_groups


def normalize_emails(df: DataFrame, col: str, drop_tag: bool = False) -> DataFrame:
    """``df`` with email_norm (blanks cut, lower case), is_valid, local_part
    (without its +tag when ``drop_tag``), domain and email_out (local part @
    domain, null when not valid). Null input gives null and is_valid false."""
    norm = E.email_norm(F.col(col))
    local = E.untagged_local(norm) if drop_tag else E.local_part(norm)
    out = df.select("*", norm.alias("email_norm"), E.is_valid(norm).alias("is_valid"),
                    local.alias("local_part"), E.domain(norm).alias("domain"))
    return out.withColumn("email_out", F.when(F.col("is_valid"), F.concat("local_part", F.lit("@"), "domain")))


def extract_emails(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """keys..., pos (from 0), email: every address in ``text``, lower-cased,
    in order of occurrence. Rows without an @ are dropped before the text is
    searched."""
    hit = df.filter(F.col(text).contains("@"))
    found = hit.select(*keys, F.posexplode(F.regexp_extract_all(F.col(text), F.lit(P.EMAIL), 0)).alias("pos", "e"))
    return found.select(*keys, F.col("pos").cast("int"), F.lower("e").alias("email"))


def dedup_by_email(df: DataFrame, key: str, email: str = "email", created: str = "created_at") -> DataFrame:
    """One row per person address (the earliest created, then the smallest
    key), with dedup_address and variants = the rows it stands for; rows
    without a valid address all stay, with variants 1."""
    g = email_groups(df, key, email, created).select(key, "dedup_address", "keeper_id", "group_size")
    j = df.join(g, key)
    return j.filter(F.col("dedup_address").isNull() | (F.col(key) == F.col("keeper_id"))).select(
        *df.columns, "dedup_address", F.col("group_size").alias("variants"))
