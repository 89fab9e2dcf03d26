"""People behind accounts: one kept account per person address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions import emails as E


def email_groups(accounts: DataFrame, key: str = "account_id", email: str = "email",
                 created: str = "created_at") -> DataFrame:
    """Per account: email_norm, is_valid, local_part, domain, dedup_address,
    keeper_id (earliest created, then smallest key, among accounts of the
    same address) and group_size. Invalid addresses are groups of one.

    The groups are one aggregate per address joined back by address; a hot
    address is reduced before the shuffle, and its join side is split by
    adaptive skew handling.
    """
    norm = E.email_norm(F.col(email))
    base = accounts.select(key, created, norm.alias("email_norm")).select(
        key, created, "email_norm", E.is_valid(F.col("email_norm")).alias("is_valid"),
        E.local_part(F.col("email_norm")).alias("local_part"), E.domain(F.col("email_norm")).alias("domain"),
        E.dedup_address(F.col("email_norm")).alias("dedup_address"))
    groups = (base.filter(F.col("dedup_address").isNotNull()).groupBy("dedup_address")
              .agg(F.min_by(F.col(key), F.struct(F.col(created), F.col(key))).alias("keeper_id"),
                   F.count(F.lit(1)).alias("group_size")))
    j = base.join(groups, "dedup_address", "left")
    return j.select(key, "email_norm", "is_valid", "local_part", "domain", "dedup_address",
                    F.coalesce(F.col("keeper_id"), F.col(key)).alias("keeper_id"),
                    F.coalesce(F.col("group_size"), F.lit(1)).cast("bigint").alias("group_size"))
