"""Change feeds: checking changes against a context policy and applying them.

Applying a feed per key in sequence order needs no sequential scan: the
final row of a key is decided by its last change (by sequence) and by
whether any delete came before it. So a whole feed, or one micro-batch of
it, reduces to one aggregate row per key, and the aggregation takes partial
results before the shuffle, which keeps a hot key cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.keys import positions_in_key
from rowkeeper.session import bounded_broadcast

REASONS = ["ok", "no_context", "unknown_context", "op_not_allowed"]

# Most rows a policy table may hold to be sent whole to every task.
POLICY_BROADCAST_ROWS = 100_000


def guard_changes(changes: DataFrame, policy: DataFrame, context: str = "context", op: str = "op") -> DataFrame:
    """Add ``accepted`` and ``reason`` to every change.

    A change is accepted when (context, op) is a row of ``policy``, compared
    exactly. reason: ok, no_context (null context), unknown_context (a
    context the policy does not name) or op_not_allowed.
    """
    pairs = policy.select(F.col(context).alias("_pc"), F.col(op).alias("_po")).distinct()
    pairs = bounded_broadcast(pairs.withColumn("_pair", F.lit(True)), POLICY_BROADCAST_ROWS)
    ctxs = policy.select(F.col(context).alias("_cc")).distinct()
    ctxs = bounded_broadcast(ctxs.withColumn("_ctx", F.lit(True)), POLICY_BROADCAST_ROWS)
    j = (changes
         .join(pairs, (F.col(context) == F.col("_pc")) & (F.col(op) == F.col("_po")), "left")
         .join(ctxs, F.col(context) == F.col("_cc"), "left"))
    reason = (F.when(F.col("_pair").isNotNull(), "ok")
              .when(F.col(context).isNull(), "no_context")
              .when(F.col("_ctx").isNull(), "unknown_context")
              .otherwise("op_not_allowed"))
    return j.withColumn("reason", reason).withColumn("accepted", F.col("reason") == "ok").drop(
        "_pc", "_po", "_pair", "_cc", "_ctx")


def summarize_feed(changes: DataFrame, key: str, order: list[str], values: list[str], time_col: str,
                   op: str = "op") -> DataFrame:
    """One row per key: its last change (by ``order``) and whether it holds a delete.

    The result of several feeds (or micro-batches) combines with
    :func:`merge_summaries`, so a stream can keep it as its state.
    """
    last = F.struct(*[F.col(c) for c in [op, *values, time_col, *order]])
    rank = F.struct(*[F.col(c) for c in order])
    return changes.groupBy(key).agg(
        F.max_by(last, rank).alias("last"),
        F.max(F.col(op) == "delete").alias("had_delete"))


def merge_summaries(a: DataFrame, b: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Combine two per-key summaries: the later last change, deletes or-ed."""
    u = a.unionByName(b)
    rank = F.struct(*[F.col(f"last.{c}") for c in order])
    return u.groupBy(key).agg(F.max_by("last", rank).alias("last"), F.max("had_delete").alias("had_delete"))


def apply_summary(start: DataFrame, summary: DataFrame, key: str, values: list[str], updated_col: str,
                  time_col: str, keep_cols: list[str], stamp_col: str) -> DataFrame:
    """The table after the summarised changes.

    A key whose last change is a delete is gone. Otherwise its ``values`` come
    from the last change and ``updated_col`` is its time; the other columns
    stay from ``start`` when the row existed and was never deleted, else they
    are null. ``stamp_col`` stays on untouched rows and is null on changed ones.
    """
    s = start.withColumn("_in_start", F.lit(True))
    j = s.join(summary, key, "full_outer").filter(
        F.col("last").isNull() | (F.col("last.op") != "delete"))
    changed = F.col("last").isNotNull()
    kept_others = F.col("_in_start").isNotNull() & ~F.coalesce(F.col("had_delete"), F.lit(False))
    cols = []
    for c in start.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in values:
            cols.append(F.when(changed, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == updated_col:
            cols.append(F.when(changed, F.col(f"last.{time_col}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            cols.append(F.when(changed, F.lit(None)).otherwise(F.col(c)).cast(start.schema[c].dataType).alias(c))
        else:
            cols.append(F.when(~changed | kept_others, F.col(c)).alias(c))
    return j.select(*cols)


def version_history(start: DataFrame, changes: DataFrame, key: str, order: list[str], values: list[str],
                    start_time: str, time_col: str, id_col: str, op: str = "op") -> DataFrame:
    """Versions of every key with validity intervals.

    Version 0 is the start row (valid from ``start_time``); each insert or
    update makes the next version; a delete makes none but ends the current
    one. valid_to is the time of the next event of the key, or null.

    Events are numbered within their key by :func:`positions_in_key` and the
    next event is found by an equi-join on (key, position + 1), so a key with
    a large share of the changes is spread over many tasks, not sorted in one.
    """
    oc = [f"_o{i}" for i in range(len(order))]
    s = start.select(key, *values, F.col(start_time).alias("_t"),
                     F.lit(None).cast("bigint").alias(id_col), F.lit("start").alias("_op"),
                     F.lit(0).alias("_src"), *[F.lit(None).cast("bigint").alias(c) for c in oc])
    c = changes.select(key, *values, F.col(time_col).alias("_t"), F.col(id_col), F.col(op).alias("_op"),
                       F.lit(1).alias("_src"), *[F.col(o).alias(oc[i]) for i, o in enumerate(order)])
    ev = positions_in_key(s.unionByName(c), [key], ["_src", *oc])
    nxt = ev.select(F.col(key).alias("_nk"), (F.col("_pos") - 1).alias("_np"), F.col("_t").alias("valid_to"))
    ev = ev.join(nxt, (F.col(key) == F.col("_nk")) & (F.col("_pos") == F.col("_np")), "left")
    versions = ev.filter(F.col("_op") != "delete").select(key, *values, "_t", "valid_to", id_col, "_src", *oc)
    versions = positions_in_key(versions, [key], ["_src", *oc], "version")
    return versions.select(key, "version", *values, F.col("_t").alias("valid_from"), "valid_to", id_col)
