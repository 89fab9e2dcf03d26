"""Operators on texts against plain Python, on small texts built here; odd ones included."""

import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowkeeper.llm import bpe, kneser_ney, langid, neardup, neardup_sets, pii, rules
from rowkeeper.llm.ship import ship_library

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "long " * 60_000


def table(spark, texts, **more):
    rows = [(i, t, *[v[i % len(v)] for v in more.values()]) for i, t in enumerate(texts)]
    return ship_library(spark).createDataFrame(rows, ", ".join(["doc_id long, text string", *[f"{k} string" for k in more]])).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, tokenizer):
    rng = random.Random(3)
    parts = ["a", "aa", "b", "the", "ing", "Σ", "İ", "é", "é", "'s", "'re", "12", "½", "中", "🎉", " ", "\n", "\x1c", "\x85",
             " ", "​", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "\0", "ß", "<|", "ﬁ"]
    texts = [None, "", " ", LONG, "x" * 3_000] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2_000)]
    library = Tokenizer.from_file(tokenizer)
    got = bpe.encode_texts(table(spark, texts), tokenizer, with_text=True).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_every_letter_and_number_splits_as_in_the_library(tokenizer):
    """All characters of the planes that hold letters, each between a letter and a digit."""
    with open(tokenizer, encoding="utf-8") as f:
        encoder = bpe.TextEncoder(json.load(f))
    texts = [f"a{chr(c)}b{chr(c)}1" for c in range(0x34000) if not 0xD800 <= c < 0xE000]
    wanted = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert not [hex(ord(t[1])) for t, w in zip(texts, wanted) if encoder.encode(t)[1] != " ".join(map(str, w.ids))]


def test_words_seen_before_are_neither_encoded_nor_decoded_again(tokenizer):
    with open(tokenizer, encoding="utf-8") as f:
        encoder = bpe.TextEncoder(json.load(f))
    encoder.encode("Naïve words, 7")
    encoder.words = encoder.shown = None
    library, text = Tokenizer.from_file(tokenizer), "WORDS,words naïve , 7words"
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_a_single_token_word_is_its_token(tokenizer):
    with open(tokenizer, encoding="utf-8") as f:
        spec = json.load(f)
    words = bpe.WordEncoder(spec)
    whole = [(t[:-4], i) for t, i in spec["model"]["vocab"].items() if t.endswith("</w>") and len(t) > 4]
    assert all(words.encode(t) == [i] for t, i in whole[::7])


def counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            inside.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(inside))


def test_quality_counts(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "é\n", "# ", "\n", "\r\n", "x y\n", "  ", "a b a b a b a b a b a b\n"]
    texts = [None, "", LONG] + ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1_000)]
    got = rules.count_figures(table(spark, texts)).collect()
    assert len(got) == len(texts)
    assert all(tuple(r[c] for c in rules.COUNTS) == counts(texts[r["doc_id"]]) for r in got)


def test_cutoffs_reject_few_good_texts_and_many_bad_ones(spark):
    bad = "a # b $ c % d & e * f | " * 5
    # every 2,000th good text looks bad; labels are made up for the test
    texts = [bad if i % 2 or i % 2_000 == 0 else " ".join(f"w{i * j}" for j in range(25)) for i in range(20_000)]
    docs = table(spark, texts, lang=["en"])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20_000)], "doc_id long, quality int")
    kept = {r[0]: r[1] for r in rules.judge_quality(docs, labels).select("doc_id", "kept").collect()}
    assert sum(not kept[i] for i in range(0, 20_000, 2)) <= 0.01 * 10_000
    assert not any(kept[i] for i in range(1, 20_000, 2))
    assert rules.binomial_below(0, 10, 0.5) == pytest.approx(0.5 ** 10)
    assert rules.binomial_below(10, 10, 0.5) == 1


def test_small_languages_have_cutoffs_too(spark):
    bad = "a # b $ c % d & e * f | " * 5
    langs = ["en"] * 5 + ["fr"] * 2 + ["de", "es", None]
    # every eleventh text looks bad; labels are made up for the test
    texts = [" ".join(f"w{i * j}" for j in range(25)) if i % 11 else bad for i in range(2_750)]
    labels = spark.createDataFrame([(i, int(i % 11 > 0)) for i in range(2_750)], "doc_id long, quality int")
    got = rules.judge_quality(table(spark, texts, lang=langs), labels).collect()
    assert len(got) == 2_750 and all(r["kept"] == (r["doc_id"] % 11 > 0) for r in got)
    assert rules.pool_strata({"en": 2_013, "fr": 490, "de": 488, "es": 311}) == [["es", "de"], ["fr"], ["en"]]
    assert rules.pool_strata({"en": 200, None: 50}) == []


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and pii.passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_personal_data(spark):
    # made-up addresses and numbers
    rng = random.Random(1)
    parts = ["a", "1", "23", "@", ".", "b.c", "-", " ", "+", "(", ")", "4111111111111111", "555", "x@y.test", "256", "_", "é"]
    texts = [None, "", LONG, "7" * 100_000, "x" * 500_000] + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3_000)]
    texts += [f"word {w} word" for w in ("x@y.test", "1.2.3.4", "4111111111111111", "+1 (504) 555-2652")] * 20
    docs = table(spark, texts)
    field = pii.learn_field(pii.labelled_examples(docs))
    for row in pii.find_personal_data(docs, field).collect():
        text = texts[row["doc_id"]] or ""
        if len(text) < 1_000:
            assert row["base_spans"] == pii.written(plain_spans(text))
        assert set(filter(None, row["base_spans"].split(","))) <= set(row["spans"].split(","))
    masked = {r[0]: r[1] for r in pii.mask_personal_data(docs, field).collect()}
    assert masked[len(texts) - 4] == "word [email] word" and masked[0] is None
    assert pii.find_personal_data(docs.limit(0), pii.learn_field(pii.labelled_examples(docs.limit(0)))).count() == 0


def test_the_field_adds_no_card_that_fails_its_check():
    text = "card 4111 1111 1111 1112 or 4111 1111 1111 1111"
    assert pii._field_spans(text, [(2, 5, 24), (2, 28, 47)], []) == [(2, 28, 47)]


def test_languages_of_held_out_documents(spark, sf):
    docs = ship_library(spark).read.parquet(f"{sf}/documents.parquet").withColumn("held_out", langid.held_out())
    found = langid.predict_languages(docs, langid.learn_profiles(docs.where("NOT held_out"))).where("held_out")
    right, rows = found.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * rows
    odd = table(spark, [None, "", "123 !?", "the and of the", LONG], lang=["en", None])
    got = {r["doc_id"]: r["lang_pred"] for r in langid.predict_languages(odd, langid.learn_profiles(odd)).collect()}
    assert [got[i] for i in range(5)] == ["und", "und", "und", "en", "en"]
    assert langid.predict_languages(odd, langid.learn_profiles(odd.limit(0))).where("lang_pred != 'und'").count() == 0


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def plain_groups(texts):
    sets, holders, parent = [shingles(t) for t in texts], defaultdict(list), list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        for j, n in Counter(j for s in own for j in holders[s]).items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in own:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=3)) for _ in range(n)]
    shared, texts = words(60), [None, "", " ", "a", "A", "a b c", LONG]
    for family in range(120):
        base = words(rng.choice([1, 2, 3, 4, 5, 6, 7, 9, 12, 20, 40, 90, 200, 600]))
        base = base[:20] + shared + base[20:] if rng.random() < 0.4 else base
        for _ in range(60 if family % 40 == 0 else rng.choice([1, 1, 2, 5])):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 35))):
                at = rng.randrange(len(own)) if own else 0
                own[at:at + rng.randint(0, 1)] = words(rng.randint(0, 2))
            texts.append(" ".join(own))
    got = {r[0]: (r[1], r[2]) for r in neardup.near_duplicates(table(spark, texts)).collect()}
    assert got == plain_groups(texts)


def test_frequent_shingles_are_counted_in_all_texts(spark):
    texts = [f"words that stand in some texts {i} {i + 1} {i + 2}" if i % 50 == 0 else f"{i} {i + 1} {i + 2} {i + 3} {i + 4}" for i in range(6_000)]
    docs = table(spark, texts).withColumnRenamed("doc_id", "key")
    data = np.frombuffer(b"words that stand in some texts", np.uint8)
    want = np.sort(neardup_sets.shingle_sets(data, np.array([0, len(data)]))[0])
    described = neardup._describe(docs).cache()
    assert neardup._frequent_shingles(described).tolist() == want.tolist()
    assert described.where("held IS NOT NULL").count() <= described.rdd.getNumPartitions()
    assert described.where("held IS NULL").count() == 6_000


def test_counts_in_bounded_memory_keep_what_is_frequent():
    rng, counted, whole = np.random.default_rng(3), neardup_sets.FrequentShingles(1_000), Counter()
    for _ in range(200):
        some = np.concatenate((rng.integers(100, 1 << 60, 90, dtype=np.uint64), rng.integers(0, 10, 10, dtype=np.uint64)))
        counted.add(some)
        whole.update(some.tolist())
    found = dict(zip(*map(np.ndarray.tolist, counted.result(50))))
    assert found.keys() == set(range(10))
    assert all(whole[k] - 2 * whole.total() // 1_000 <= n <= whole[k] for k, n in found.items())


def test_signatures_move_in_few_bytes(spark):
    rng = random.Random(9)
    texts = [" ".join(str(rng.randrange(10_000)) for _ in range(300)) for _ in range(400)]
    rows = neardup._signatures(table(spark, texts).coalesce(1), np.zeros(0, np.uint64), 256).collect()
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    shingles, first = sets_of = neardup_sets.shingle_sets(np.concatenate(data), np.cumsum([0, *map(len, data)]))
    found, owner = neardup_sets.signatures(*sets_of, np.zeros(0, np.uint64))
    marks = neardup_sets.sums_of(neardup.mix(shingles), first) >> np.uint64(32)
    want = sorted(zip((found >> np.uint64(24)).tolist(), marks[owner].tolist()))
    got = [(r[0] << 32 | x >> 32, x & 0xFFFFFFFF) for r in rows for x in neardup._unpack(pa.scalar(bytes(r[1]), pa.binary())).tolist()]
    assert sorted(got) == want
    assert sum(len(r[1]) for r in rows) == 8 * len(want) and len(rows) <= 256


def test_holders_of_a_long_range_meet_before_it_is_complete(monkeypatch):
    rng = np.random.default_rng(4)
    place, mark = rng.integers(0, 300, 4_000), rng.integers(0, 1 << 32, 4_000)
    place[::2] = 7  # one signature with very many holders
    parts = [neardup._pack([(((5 << 32 | place[k::20]) << 24).astype(np.uint64), mark[k::20].astype(np.uint64))], 256) for k in range(20)]

    def met():
        rows = [r for b in neardup._neighbours(iter(parts)) for r in b.to_pylist()]
        return {(r["signature"], r["a"]) for r in rows if r["many"]}, {(r["a"], r["b"]) for r in rows if not r["many"]}

    many, pairs = met()
    monkeypatch.setattr(neardup, "HELD", 500)
    assert met()[0] == many and len(many) > 2_000
    holders = {}
    for p, m in zip(place.tolist(), mark.tolist()):
        holders.setdefault(p, set()).add(m)
    few = {(a, b) for h in holders.values() if len(h) <= neardup.FEW for a in h for b in h if a < b}
    assert few and few <= pairs and few <= met()[1]


def test_texts_of_a_batch_are_compared_together(monkeypatch):
    words = [f"w{i}" for i in range(104)]
    texts = {0: words, 1: [*words[:-5], "x"], 2: words[:50], 10: words[::-1], 11: ["y", *words[::-1]]}
    rows = [(at, k, " ".join(texts[k]).encode()) for at, k in [(0, 0), (0, 1), (0, 2), (10, 10), (10, 11), (12, 2)]]
    columns = zip(*[(at, k, len(t), pa.compress(t, "zstd", asbytes=True)) for at, k, t in rows])
    calls, one = [], neardup_sets.shingle_sets
    monkeypatch.setattr(neardup_sets, "shingle_sets", lambda *args: calls.append(1) or one(*args))
    batch = pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["at", "set", "size", "packed"])
    assert [tuple(r.values()) for b in neardup._compare(iter([batch])) for r in b.to_pylist()] == [(0, 1), (10, 11)]
    assert len(calls) == 1


def test_pairs_within_a_group_are_not_compared_again(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4), (5, 6)], "a long, b long")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "set long, label long")
    assert sorted(map(tuple, neardup._across_groups(pairs, labels).collect())) == [(3, 4), (5, 6)]


def test_texts_that_share_an_id_keep_their_links(spark):
    one, two = (" ".join(f"{mark}{i}" for i in range(60)) for mark in "ab")
    rows = [(1, one), (1, two), (1, two), (2, two + " end"), (3, one + " end"), (4, "alone"), (0, one + " end more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.struct("doc_id", F.xxhash64("text")))
    got = sorted((r[0], r[2]) for r in neardup.near_duplicates(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 1), (1, 1), (2, 1), (3, 0), (4, 4)]
    by_row = neardup.near_duplicates(docs, key="row").where("row = component_id").select("row.doc_id").distinct()
    assert sorted(r[0] for r in by_row.collect()) == [0, 1, 4]


def test_perplexity_tells_noise_from_trusted_text(spark):
    rng = random.Random(5)
    speak = lambda: " ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat", "and", "slept"], k=40))
    noise = lambda: "".join(rng.choices("xqzjkvw#%$ 0123", k=150))
    texts = [noise() if i % 4 == 3 else speak() for i in range(800)] + [None, ""]
    docs = table(spark, texts, lang=["en", "en", None, "en"])
    trusted = spark.range(0, 800).where("id % 4 != 3 AND id % 5 != 0").withColumnRenamed("id", "doc_id")
    got = {r["doc_id"]: r for r in kneser_ney.judge_perplexity(docs, trusted).collect()}
    assert len(got) == 802 and got[800]["perplexity"] is None and not got[801]["kept"]
    assert not any(got[i]["kept"] for i in range(3, 800, 4))
    assert sum(got[i]["kept"] for i in range(800) if i % 4 != 3) >= 0.97 * 600


def test_odd_short_texts_leave_the_threshold_of_long_ones(spark):
    rng = random.Random(7)
    speak = lambda words, k: " ".join(rng.choices(words, k=k))
    usual, other = ["the", "cat", "sat", "on", "a", "mat", "and", "slept"], ["dogs", "bark", "loud", "while", "mice", "hide"]
    # made up for the test: every 20th short text is trusted noise; every 10th long one is in other words and not trusted
    texts = [("xq#zj%" if i % 20 == 0 else speak(usual, 4)) if i < 600 else
             speak(usual, 300) + " " + speak(other, 40 if i % 10 == 0 else 0) for i in range(1_200)]
    trusted = spark.range(0, 1_200).where("id < 600 OR id % 10 != 0").withColumnRenamed("id", "doc_id")
    got = {r["doc_id"]: r for r in kneser_ney.judge_perplexity(table(spark, texts, lang=["en"]), trusted).collect()}
    assert not any(got[i]["kept"] for i in range(600, 1_200, 10))
    assert sum(got[i]["kept"] for i in range(600, 1_200) if i % 10) >= 0.97 * 540
    assert len(set(kneser_ney.length_ranges({3: 40, 5: 70, 9: 120, 12: 30}).values())) == 2
    assert len(set(kneser_ney.length_ranges({3: 40, 9: 120, 12: 30}).values())) == 1


def test_languages_without_trusted_text_are_kept(spark):
    docs = table(spark, ["the cat sat on a mat", "der Hund schläft", "no language", None, "", ""], lang=["en", "de", None])
    for trusted in (spark.range(0, 1), spark.range(0)):
        got = kneser_ney.judge_perplexity(docs, trusted.withColumnRenamed("id", "doc_id")).collect()
        assert {r["doc_id"]: r["kept"] for r in got} == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_model_probabilities_sum_to_one(spark):
    docs = table(spark, ["abab abba baab", "aaab b", "ba ab"] * 3, lang=["en"])
    model = kneser_ney.learn_model(docs)
    rows = {r["gram"]: r for r in model.collect()}
    letters = [g for g in rows if 0 < g < 1 << kneser_ney.BITS]
    context = ord("a")
    total = sum(rows[g]["p"] for g in rows if g >> kneser_ney.BITS == context)
    seen = {g & 0xFFFF for g in rows if g >> kneser_ney.BITS == context}
    total += rows[context]["rest"] * (sum(rows[g]["p"] for g in letters if g not in seen) + rows[0]["rest"] * rows[0]["p"])
    assert total == pytest.approx(1)
