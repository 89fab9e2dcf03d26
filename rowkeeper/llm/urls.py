"""Judge URLs by rules for hosts with their subdomains and path prefixes.

A rule and a URL get canonical keys: the host's labels from right to left, a
question mark, the path. A URL has one key for each of its host's suffixes, so
a rule fits a URL if, and only if, its key is a prefix of one of these. All
keys that begin with a rule's key form an interval of the sorted keys, and
intervals are nested or apart: one sweep over the sorted keys, with a stack of
the rules that are active, finds the innermost rule of every key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both are empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("?"), path)


def _sweep(carried: dict[int, list[tuple[str, str, str]]]):
    """Match sorted keys of one partition; ``carried`` has the rules active at its start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(carried.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            rows, found = [], []
            for i, (key, rule, verdict) in enumerate(zip(*[batch.column(k).to_pylist() for k in range(3)])):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif stack:
                    rows.append(i)
                    found.append(stack[-1][1:])
            rules, verdicts = zip(*found) if found else ((), ())
            some = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*some.columns[3:], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                             ["id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """The host, path, rule and verdict of each URL; one row per input row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path begins with the rule's; the longest rule
    wins, of equally long ones that with the longer host, of equal rules
    ``block``. Without a rule, ``rule`` is null and the verdict ``otherwise``.
    Null URLs, and those without ``://``, have an empty host and path.
    """
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").where("host != '' AND verdict IS NOT NULL")
    # no rule sees more labels than the deepest has, nor characters behind the longest one's end
    deepest, longest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.length("host") + F.length("path") + 1)).first()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest or 1))),
                           lambda n: F.substr(_key(F.slice(labels, -n, n), F.col("path")), F.lit(1), F.lit(longest or 1)))
    no = F.lit(None).cast("string")
    keys = urls.where("host != ''").select(F.explode(suffixes).alias("key"), no.alias("rule"), no.alias("verdict"),
                                           "id", "host", "path")
    marks = rules.select(_key(labels, F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict",
                         F.lit(None).cast(pages.schema[key].dataType).alias("id"), "host", "path")
    # Ranges are cut by id as well, so that one much-visited host or URL spreads over many tasks.
    # They are stored, as what is carried into a partition must not depend on a second cut.
    order = ["key", F.col("rule").isNull(), "verdict", "id"]
    swept = cut_lineage(keys.unionByName(marks).repartitionByRange(*order).sortWithinPartitions(*order))
    firsts = swept.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("first"))
    starts = firsts.select("part", F.explode(F.transform(F.sequence(F.lit(1), F.length("first")),
                                                         lambda n: F.substr("first", F.lit(1), n))).alias("key"))
    placed = swept.where("rule IS NOT NULL").select("key", "rule", "verdict", F.spark_partition_id().alias("of"))
    carried: dict[int, list[tuple[str, str, str]]] = {}
    # as many rows as partitions times nested rules
    for r in starts.join(placed, "key").where("of < part").orderBy("part", "key", "verdict").toLocalIterator():
        carried.setdefault(r["part"], []).append((r["key"], r["rule"], r["verdict"]))

    kind = pages.schema[key].dataType.simpleString()
    matches = swept.select("key", "rule", "verdict", "id", "host", "path").mapInArrow(
        _sweep(carried), f"id {kind}, host string, path string, rule string, verdict string")
    host_length = F.length(F.substring_index("rule", "/", 1))
    best = matches.groupBy("id", "host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), host_length)).alias("best"))
    u, b = urls.alias("u"), best.alias("b")
    same = (F.col("u.id").eqNullSafe(F.col("b.id"))) & (F.col("u.host") == F.col("b.host")) & (F.col("u.path") == F.col("b.path"))
    return u.join(b, same, "left").select(F.col("u.id").alias(key), "u.host", "u.path", F.col("best.rule").alias("rule"),
                                          F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
