"""Vectors, URLs, source mixes, chats and the pipeline on small tables built here."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rowkeeper.llm import ann, mixing, urls
from rowkeeper.llm.chat import format_preferences
from rowkeeper.llm.ship import ship_library


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    own = rng.normal(size=(400, 8)).astype(np.float32)
    own[100:300] = own[100]  # many equal vectors
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] + [0.0] * 6), (1004, [1.0, 2.0]),
           (1020, [float("inf")] * 8)]
    table = ship_library(spark).createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(own)] + odd,
                                                "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in sorted(ann.nearest_vectors(table, F.col("vec_id") % 20 == 0, 20).collect()):
        got[r["query_id"]].append(r["vec_id"])
    same, own = 0, own.astype(np.float64)
    for i in range(0, 400, 20):
        scores = (own * own[i]).sum(axis=1)
        same += len(set(got[i]) & set(sorted((j for j in range(400) if j != i), key=lambda j: (-scores[j], j))[:20]))
    assert len(got) == 20 and same >= 0.95 * 400
    assert ann.nearest_vectors(table.limit(0), F.lit(True), 20).count() == 0


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules_equal_trying_each(spark):
    rng = random.Random(5)
    host = lambda most: ".".join(rng.choices(["a", "b", "com", "example"], k=rng.randint(1, most)))
    rules = list({(host(3), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4))), rng.choice(["allow", "block"])) for _ in range(150)})
    found = [None, "", "no", "http://", "://com/x", "http://COM?x", "http://a..com//", "https://.com/"]
    found += [f"http://{host(5)}" + rng.choice(["", "/" + "".join(rng.choices("xy/?#", k=5))]) for _ in range(3_000)]
    pages = ship_library(spark).createDataFrame([*enumerate(found), (7, found[7])], "page_id long, url string").repartition(5)
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(found) + 1
    assert all(tuple(r)[1:] == plain_verdict(found[r["page_id"]], rules) for r in got)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert urls.judge_urls(pages, none).where("rule IS NULL AND verdict = 'allow'").count() == len(got)


def test_very_long_urls(spark):
    texts = ["http://a.org/" + "x" * 1_000_000, "http://" + "a." * 50_000 + "org/es/", "http://a.net/" + "y" * 1_000_000]
    rules = [("org", "/", "allow"), ("org", "/es/", "block")]
    pages = ship_library(spark).createDataFrame(list(enumerate(texts)), "page_id long, url string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), otherwise="none")
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {0: "allow", 1: "block", 2: "none"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a"] * 20 + ["b"] * 5 + ["c", "d", None]), "w " * rng.randint(0, 60)) for i in range(5_000)]
    docs = spark.createDataFrame(rows + [(5_001, "empty", None)], "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, [5, 2, 1]).collect()
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in got:
        source = rows[r["doc_id"]][1] if r["doc_id"] < 5_000 else "empty"
        sizes[source] += r["size"]
        targets[source] = r["target"]
        taken[source] += r["size"] * r["times"]
        assert 0 <= r["times"] <= 3
    order = ["a", "b", "c", "d", "empty", None]
    weights = dict(zip(order, [5, 2, 1] * 2))
    want, open_, left = {}, set(order), sum(sizes.values())
    while open_:  # deal out, take out those above their limit, deal again
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]} or open_
        for s in full:
            want[s] = min(share[s], 3 * sizes[s])
            left -= want[s]
        open_ = open_ - full
    for s in order:
        assert abs(targets[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - want[s]) <= 2
    assert mixing.mix_sources(docs.limit(0), [5, 2, 1]).count() == 0


def test_preferences_share_their_prompt(spark):
    # made-up chats
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "rejected", 0, "user", "hi"),
             (1, "rejected", 1, "assistant", "no"), (1, "rejected", 2, "user", None), (2, "chosen", 0, "user", "x"),
             (3, "chosen", 0, "user", "same"), (3, "rejected", 0, "user", "same")]
    got = {r["pair_id"]: r for r in format_preferences(
        spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n"
    assert [tuple(t) for t in got[1]["chosen"]] == [("<|assistant|>\nhello<|end|>\n", True)]
    assert [tuple(t) for t in got[1]["rejected"]] == [("<|assistant|>\nno<|end|>\n", True), ("<|user|>\n<|end|>\n", False)]
    assert got[2]["prompt"] == "" and got[2]["rejected"] == [] and len(got[2]["chosen"]) == 1
    assert got[3]["prompt_turns"] == 1 and got[3]["chosen"] == got[3]["rejected"] == []


def test_mixed_documents_may_lack_an_id_or_share_one(spark):
    rows = [(None, "a b c", "en", "web", 5), (None, "d e f", "en", "web", 5), (7, "g h i", "en", "web", 5), (7, "j k l", "en", "web", 5)]
    docs = ship_library(spark).createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert sorted(r["text"] for r in got) == ["a b c", "d e f", "g h i", "j k l"]


def test_pipeline_keeps_clean_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf).cache()
        assert docs.columns == corpus_pipeline.COLUMNS
        assert docs.count() >= 0.8 * before, name
    odd = docs.limit(30).union(docs.limit(5)).unionByName(docs.limit(3).withColumn("text", F.lit(None).cast("string")))
    odd = odd.withColumn("lang_pred", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES:
        odd = stage(spark, odd, sf).checkpoint()
    assert odd.count() > 0 and "n_tokens" in odd.columns
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, sf)
    assert empty.count() == 0
