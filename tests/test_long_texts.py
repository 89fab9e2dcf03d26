"""Patterns and character counts on very long texts, and against plain Python on short ones."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rowkeeper.functions.patterns import EMAIL, mask_text
from rowkeeper.operators.chars import column_alphabet

PLAIN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")


def test_addresses_equal_the_plain_pattern(spark):
    rng = random.Random(8)
    parts = ["a", "b1", "-", ".", ".", "..", "@", "@", "com", "co", "x", "1", " ", "é", "+t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 16))) for _ in range(20_000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, found in df.select("t", F.regexp_extract_all("t", F.lit(EMAIL), F.lit(0))).collect():
        assert found == [m[0] for m in PLAIN.finditer(t)]


def test_very_long_domains_are_masked(spark):
    n = 100_000
    texts = ["x a@" + "ab." * n + "com!", "a@" + "1." * n + "com", "a@" + "1." * n + "1", "a@b.cc" + ".1" * n, "a" * 300_000 + "@"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    masked, emails, _ = mask_text(F.col("t"))
    got = {r.i: (r.m, r.n) for r in df.select("i", masked.alias("m"), emails.alias("n")).collect()}
    assert got[0] == ("x [email]!", 1) and got[1] == ("[email]", 1) and got[4] == (texts[4], 0)
    assert got[2][1] == 0 and got[3][1] == 1 and got[3][0].startswith("[email].1")


def test_alphabet_of_long_and_odd_texts(spark):
    texts = [None, "", "aAa\n\n", "é🎉🎉e", "".join(map(chr, range(0x4e00, 0x8e00))), "z" * 200_000, "\0.*\\"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    n, rows = Counter("".join(t or "" for t in texts)), Counter(c for t in texts for c in set(t or ""))
    assert {tuple(r) for r in column_alphabet(df, "t").collect()} == {(c, ord(c), n[c], rows[c]) for c in n}
