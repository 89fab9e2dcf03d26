"""Mix documents of several sources so that each gives its target of words.

Every document has a fixed place on a hash scale. A source that gives part of
its words gives the documents below a threshold on that scale. Thresholds come
from histograms: words are summed by source and hash bucket, the bucket in
which the target is reached is found, and only that bucket is divided further.
Nothing is sorted, and no document moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.session import bounded_broadcast, cut_lineage

#: Bits of the hash scale, and those that one histogram looks at.
SCALE_BITS, BUCKET_BITS = 60, 10
#: Sources whose thresholds are sent to all executors; with more, they are joined by shuffle.
MAX_BROADCAST_SOURCES = 100_000
#: A source gives each document at most so many times.
MAX_REPEATS = 3


def count_words(text: str = "text") -> Column:
    """Number of words: runs of characters other than blank and ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: a share of all words by weight.

    Weights go to the sources in order, null last, and repeat. No target
    exceeds ``max_repeats`` times its source's size; what is cut off goes to
    the others by weight. All sources below their limit then have the same
    target per weight: the largest of the levels that result when the sources
    that reach their limit first are taken out one after another.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return sources.withColumn("weight", weight).withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))) \
        .drop("level", "weight")


def _bucket(level: int) -> Column:
    return F.shiftright("place", SCALE_BITS - BUCKET_BITS * (level + 1))


def mix_sources(docs: DataFrame, weights: list[float], key: str = "doc_id", source: str = "source",
                text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` and
    ``times``, then the columns of ``docs`` named in ``carry``, so that rows
    need not be found again by a key that may be null or repeat. A source first gives all its documents as often as they fit
    whole into its target, then those below its threshold once more, and one
    further document whose size comes closest to what is still missing. A null
    source is a source; documents without words have size 0. Reruns agree, as
    places depend on ``key`` alone; rows of equal key go together.
    """
    figures = [F.col(key).alias("key"), F.col(source).alias("source"), count_words(text).alias("size"),
               F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - SCALE_BITS).alias("place")]
    sizes = cut_lineage(docs.select(*figures))
    sources = share_out(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(sources.withColumn("all", times)
                       .withColumn("missing", F.col("target") - F.col("all") * F.col("source_size"))
                       .withColumn("below", F.lit(0).cast("long")))

    # Each round fixes BUCKET_BITS more bits of the thresholds. "below" is the start of the bucket
    # in which the target is reached, "missing" what the buckets before it leave.
    inside = sizes.where("size > 0")
    for level in range(SCALE_BITS // BUCKET_BITS):
        found = _with_plan(inside, plan.select("source", "missing", "below"))
        if level:
            found = found.where(_bucket(level - 1) == F.shiftright("below", SCALE_BITS - BUCKET_BITS * level))
        sums = found.groupBy("source", "missing", _bucket(level).alias("bucket")) \
            .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        hit = sums.withColumn("upto", upto).where(F.col("upto") > F.col("missing")).groupBy("source").agg(
            F.min_by(F.struct("bucket", (F.col("missing") - F.col("upto") + F.col("words")).alias("left"), "rows"),
                     "bucket").alias("hit"))
        plan = cut_lineage(plan.alias("p").join(hit.alias("h"), F.col("p.source").eqNullSafe(F.col("h.source")), "left")
                           .select("p.source", "source_size", "target", "all",
                                   F.coalesce("hit.left", "missing").alias("missing"),
                                   F.coalesce(F.shiftleft("hit.bucket", SCALE_BITS - BUCKET_BITS * (level + 1)),
                                              "below").alias("below"), F.col("hit.rows").alias("rows")))
        if (plan.agg(F.max("rows")).first()[0] or 0) <= 1:
            break

    # of the documents above the threshold, one may come closer to the target than none
    rest = _with_plan(inside, plan.select("source", "missing", "below")).where(F.col("place") >= F.col("below"))
    off = F.abs(F.col("size") - F.col("missing"))
    last = rest.where(off < F.col("missing")).groupBy("source").agg(F.min_by("place", F.struct(off, "place")).alias("last"))
    plan = cut_lineage(plan.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
                       .select("p.source", "source_size", "target", "all", "below", "last"))
    once_more = (F.col("place") < F.col("below")) | F.coalesce(F.col("place") == F.col("last"), F.lit(False))
    if carry:  # words are counted again, as that costs less than storing the carried columns
        sizes = docs.select(*figures, F.struct(*carry).alias("carried"))
    return _with_plan(sizes, plan).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("all") + once_more.cast("long")).alias("times"),
        *[F.col("carried")[c].alias(c) for c in carry])


def _with_plan(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    plan = bounded_broadcast(plan.withColumnRenamed("source", "of"), MAX_BROADCAST_SOURCES)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
