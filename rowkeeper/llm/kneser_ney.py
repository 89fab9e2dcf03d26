"""Perplexity of texts under a character model of trusted text, by language.

The model is an interpolated n-gram model with modified Kneser-Ney discounts.
Its counts are summed, discounted and joined by Spark; documents are then
scored in shards of one language, each joined with that language's table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.texts import text_slices
from rowkeeper.session import bounded_broadcast, cut_lineage

ORDER = 4
#: Characters are held in 16 bits; those beyond share codes.
BITS = 16
#: Bytes of text scored together, and n-grams in one row of a packed model.
SHARD_BYTES, CHUNK = 32 << 20, 1 << 16
#: Trusted keys that are sent to all executors; with more, trusted texts are found by a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000
#: The share of held-out trusted texts whose perplexity is up to the threshold of their language and length.
#: A looser one lets single odd texts set it; a tighter one costs clean texts in all languages alike.
QUANTILE = 0.99
#: Held-out trusted texts that a range of lengths needs for a threshold of its own.
MIN_HELD_OUT = 100


def ngrams(text: bytes) -> np.ndarray:
    """An integer for each character of a text, with the three before it; blanks stand before the first."""
    codes = np.full(ORDER - 1, 0x20)
    own = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.concatenate((codes, np.where(own < 1 << BITS, np.maximum(own, 1), own % ((1 << BITS) - 1) + 1)))
    out = np.zeros(len(own), np.int64)
    for k in range(ORDER):
        out = out << BITS | codes[k:k + len(own)]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed within a task before they move."""
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str, grams: np.ndarray, counts: np.ndarray) -> None:
        if lang in sums:
            grams, counts = np.append(sums[lang][0], grams), np.append(sums[lang][1], counts)
        found, at = np.unique(grams, return_inverse=True)
        sums[lang] = found, np.bincount(at, counts, len(found)).astype(np.int64)

    for batch in batches:
        langs = batch.column(1).to_pylist()
        for row, data, offsets in text_slices(batch.column(0)):
            by_lang: dict[str, list[np.ndarray]] = {}
            for i, lang in enumerate(langs[row:row + len(offsets) - 1]):
                by_lang.setdefault(lang, []).append(ngrams(data[offsets[i]:offsets[i + 1]].tobytes()))
            for lang, parts in by_lang.items():
                add(lang, *np.unique(np.concatenate(parts), return_counts=True))
    for lang, (grams, counts) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                         ["lang", "gram", "n"])


def _discounts(counts: DataFrame) -> DataFrame:
    """What is taken off counts of one, two, and more, from how many n-grams have counts of one to four."""
    n = [F.greatest(F.count_if(F.col("n") == k), F.lit(1)) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return counts.groupBy("lang").agg(*[
        F.least(F.greatest(k - (k + 1) * y * n[k] / n[k - 1], F.lit(0.1)), F.lit(k - 0.1)).alias(f"d{k}") for k in (1, 2, 3)])


def learn_model(trusted: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``p`` and ``rest`` from trusted ``text`` and ``lang``.

    ``p`` is the probability of an n-gram's last character after the others,
    ``rest`` the weight that it leaves, as a context, to shorter contexts.
    Shorter n-grams have zeros in front; the empty one holds ``p`` of a
    character never seen. Below the highest order, an n-gram counts as often
    as there are different characters before it.
    """
    orders = [cut_lineage(trusted.select("text", "lang").mapInArrow(_count, "lang string, gram bigint, n bigint")
                          .groupBy("lang", "gram").agg(F.sum("n").alias("n")))]
    for k in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1))
        orders.insert(0, orders[0].groupBy("lang", suffix.alias("gram")).agg(F.count("*").alias("n")))
    below = orders[0].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("p")).withColumn("gram", F.lit(0).cast("long"))
    parts = []
    for k, counts in enumerate(orders, 1):
        counts = counts.join(F.broadcast(_discounts(counts)), "lang")  # a row for each language
        off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        counts = counts.select("lang", "gram", F.shiftrightunsigned("gram", BITS).alias("context"),
                               F.col("gram").bitwiseAND(F.lit((1 << BITS * (k - 1)) - 1)).alias("suffix"), "n", off.alias("off"))
        contexts = counts.groupBy("lang", "context").agg(F.sum("n").alias("all"), (F.sum("off") / F.sum("n")).alias("rest"))
        # the order below is complete once it is known how much each of its n-grams leaves as a context
        parts.append(below.join(contexts.select("lang", F.col("context").alias("gram"), "rest"), ["lang", "gram"], "left"))
        below = cut_lineage(counts.join(contexts, ["lang", "context"])
                            .join(below.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("shorter")), ["lang", "suffix"])
                            .select("lang", "gram", ((F.col("n") - F.col("off")) / F.col("all") + F.col("rest") * F.col("shorter")).alias("p")))
    parts.append(below.withColumn("rest", F.lit(None).cast("double")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return model.withColumn("rest", F.coalesce("rest", F.lit(1.0)))


def _log_p(grams: np.ndarray, keys: np.ndarray, p: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Log probabilities; what the table lacks is taken from shorter contexts."""
    out, todo, weight = np.zeros(len(grams)), np.arange(len(grams)), np.zeros(len(grams))
    for k in range(ORDER, -1, -1):
        own = grams[todo] & ((1 << BITS * k) - 1) if k < ORDER else grams[todo]
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        known = keys[at] == own
        out[todo[known]] = weight[todo[known]] + p[at[known]]
        todo, own = todo[~known], own[~known]
        if not len(todo):
            break
        context = own >> BITS & ((1 << BITS * (ORDER - 1)) - 1)
        at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
        weight[todo] += np.where(keys[at] == context, rest[at], 0.0)
    return out


def _score(model: pa.Table, docs: pa.Table) -> pa.Table:
    """Number and mean log probability of the characters of each text in a shard."""
    codec = pa.Codec("zstd")
    keys, p, rest = [np.concatenate([np.frombuffer(b.as_py(), kind) for b in model[c]] or [np.zeros(0, kind)])
                     for c, kind in (("grams", np.int64), ("p", np.float64), ("rest", np.float64))]
    order = np.argsort(keys)
    keys, p, rest = keys[order], np.log(p[order]), np.log(rest[order])
    means: list[float | None] = []
    sizes: list[int] = []
    for text, size in zip(docs["packed"], docs["size"].to_pylist()):
        grams = ngrams(codec.decompress(text.as_py(), size, asbytes=True)) if size else np.zeros(0, np.int64)
        sizes.append(len(grams))
        means.append(float(_log_p(grams, keys, p, rest).mean()) if len(grams) and len(keys) else None)
    return pa.table({"key": docs["key"], "lang": docs["lang"], "trusted": docs["trusted"],
                     "n_chars": pa.array(sizes, pa.int64()), "log_p": pa.array(means, pa.float64())})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [(t.as_py() or "").encode() for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array([len(t) for t in texts], pa.int64()),
             pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
            ["key", "lang", "trusted", "shard", "size", "packed"])


def score_texts(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``log_p``, the mean log probability of a character, for each row of ``key``, ``text``, ``lang``, ``trusted``.

    It is null for texts without characters and languages without a model.
    ``n_chars`` is the number of characters.
    """
    sizes = {r[0]: r[1] for r in docs.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()}
    shards = F.lit(0)
    for lang, size in sizes.items():
        shards = F.when(F.col("lang") == lang, math.ceil((size or 0) / SHARD_BYTES)).otherwise(shards)
    shards = F.greatest(shards, F.lit(1)).cast("long")
    kind = docs.schema["key"].dataType.simpleString()
    packed = docs.select("text", "key", "lang", "trusted", F.pmod(F.xxhash64("key"), shards).alias("shard")).mapInArrow(
        _pack, f"key {kind}, lang string, trusted boolean, shard bigint, size bigint, packed binary")

    def chunks(table: pa.Table) -> pa.Table:
        packed = [pa.array([table[c].to_numpy().tobytes()], pa.binary()) for c in ("gram", "p", "rest")]
        return pa.table([table["lang"][:1], *packed], ["lang", "grams", "p", "rest"])

    parts = model.groupBy("lang", F.pmod(F.xxhash64("gram"), F.lit(max(1, model.count() // CHUNK))).alias("part")).applyInArrow(
        chunks, "lang string, grams binary, p binary, rest binary")
    copies = parts.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)))
    return copies.groupBy("lang", "shard").cogroup(packed.groupBy("lang", "shard")).applyInArrow(
        _score, f"key {kind}, lang string, trusted boolean, n_chars bigint, log_p double")


def length_ranges(counts: dict[int, int]) -> dict[int, int]:
    """For each length in bits, the range of lengths that it belongs to.

    ``counts`` has the number of texts by length in bits. From the longest
    down, lengths are put together until a range has ``MIN_HELD_OUT`` texts;
    what is left at the short end joins the last range. Lengths that no text
    has belong to the range around them.
    """
    ranges: dict[int, int] = {}
    label = n = 0
    for bits in range(63, -1, -1):
        ranges[bits] = label
        n += counts.get(bits, 0)
        left = sum(k for c, k in counts.items() if c < bits)
        if n >= MIN_HELD_OUT and left >= MIN_HELD_OUT:
            label, n = label + 1, 0
    return ranges


def _thresholds(held_out: DataFrame, quantile: float) -> DataFrame:
    """``threshold`` by ``lang`` and ``bits``, the length in bits."""
    counts: dict[str, dict[int, int]] = {}
    for lang, bits, n in held_out.groupBy("lang", "bits").count().collect():  # at most 64 rows for each language
        counts.setdefault(lang, {})[bits] = n
    ranges = F.broadcast(held_out.sparkSession.createDataFrame(
        [(lang, bits, r) for lang, own in counts.items() for bits, r in length_ranges(own).items()],
        "lang string, bits int, range int"))
    limits = held_out.join(ranges, ["lang", "bits"]).groupBy("lang", "range").agg(
        F.percentile_approx("perplexity", F.lit(quantile), F.lit(100_000)).alias("threshold"))
    return limits.join(ranges, ["lang", "range"]).select("lang", "bits", "threshold")


def judge_perplexity(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     quantile: float = QUANTILE) -> DataFrame:
    """The perplexity of each document, the threshold of its language and length, and whether it is kept.

    ``trusted`` has the keys of trusted documents. Half of these, by a hash,
    teach the model; the thresholds are quantiles of the others, so that they
    hold for texts not learned from. Short texts vary more than long ones, so
    each range of lengths has its own. A document is kept up to its threshold,
    and where its language has no threshold, or no model and so no perplexity.
    One without characters is not kept. A null language is one of its own.
    """
    keys = bounded_broadcast(trusted.select(F.col(key).alias("own")).distinct(), MAX_BROADCAST_KEYS)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    rows = rows.join(keys, F.col("key") == F.col("own"), "left").withColumn("trusted", F.col("own").isNotNull()).drop("own")
    teaches: Column = F.pmod(F.xxhash64("key"), F.lit(2)) == 0
    model = cut_lineage(learn_model(rows.where(F.col("trusted") & teaches & F.col("text").isNotNull())))
    scores = cut_lineage(score_texts(rows, model).withColumn("perplexity", F.exp(-F.col("log_p")))
                         .withColumn("bits", F.length(F.bin("n_chars"))))
    limits = _thresholds(scores.where(F.col("trusted") & ~teaches & F.col("perplexity").isNotNull()), quantile)
    out = scores.join(F.broadcast(limits), ["lang", "bits"], "left")  # 64 rows for each language
    kept = (F.col("n_chars") > 0) & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return out.select(F.col("key").alias(key), F.col("lang").alias(lang), "perplexity", "threshold", kept.alias("kept"))
