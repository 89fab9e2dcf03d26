"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one last token in its encoding. A token
that ends at a position is that last token if, and only if, it is compatible
with the last token of the prefix before it: encoding the two joined strings
gives just these two tokens. So one automaton pass finds all tokens ending at
each position, a pair test picks the right one, and the back-pointers spell
the exact ids, whatever the length of the word.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

#: Lower-case chunks between blanks whose ids and tokens a Python worker keeps: up to twice so many.
CACHE_CHUNKS = 250_000
#: Longer ones aren't kept.
LONG_KEY = 64

_END = "￿"  # stands for the mark at a word's end; no byte is written so
_CLOSE = "\n"  # no token is written with it
_NEVER = 1 << 60


@functools.cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes single words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        mark = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not mark:
            raise ValueError("a BPE vocabulary with a mark at word ends is needed")
        own = lambda t: t[:-len(mark)] + _END if t.endswith(mark) else t
        self.ids = {own(t): i for t, i in model["vocab"].items()}
        self.shown = {i: t for t, i in model["vocab"].items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.made: dict[str, tuple[int, str, str]] = {}  # token -> its merge
        for k, pair in enumerate(model["merges"]):
            a, b = map(own, pair.split(" ") if isinstance(pair, str) else pair)
            self.rank[a, b] = k
            self.made.setdefault(a + b, (k, a, b))
        self.automaton = ahocorasick.Automaton()
        for t in self.ids:
            self.automaton.add_word(t, t)
        self.automaton.make_automaton()
        self.compatible = functools.lru_cache(1 << 17)(self._compatible)

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border while both sides are being built.

        Merges are undone from the last to the first. In between, the pieces
        at the border merge with each other if that merge comes before the
        ones that use them up; of equal merges the leftmost comes first.
        """
        used_left = used_right = _NEVER
        while True:
            cross = self.rank.get((left, right))
            if cross is not None and cross < used_left and cross <= used_right:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                used_left, left = a[0], a[2]
            else:
                used_right, right = b[0], b[1]

    def encode(self, word: str) -> list[int]:
        """The ids of one word, given in byte letters."""
        word += _END
        n, compatible = len(word), self.compatible
        last: list[str | None] = [None] * n  # by the position of its last letter
        for end, token in self.automaton.iter(word):
            if last[end] is None:
                start = end - len(token)
                if start < 0 or (before := last[start]) is not None and compatible(before, token):
                    last[end] = token
        out, at = [], n - 1
        while at >= 0:
            token = last[at]
            out.append(self.ids[token])
            at -= len(token)
        return out[::-1]


#: White space of Unicode.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


#: Letters and numbers that Unicode 16 added, by general category. Python's tables may be older.
NEWER = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B "
         "1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D "
         "16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
#: Capitals that Unicode 16 and 17 added: first, last, and the small letter of the first.
NEWER_CAPITALS = [
    (0x1C89, 0x1C89, 0x1C8A), (0xA7CB, 0xA7CB, 0x264), (0xA7CC, 0xA7CC, 0xA7CD), (0xA7CE, 0xA7CE, 0xA7CF),
    (0xA7D2, 0xA7D2, 0xA7D3), (0xA7D4, 0xA7D4, 0xA7D5), (0xA7DA, 0xA7DA, 0xA7DB), (0xA7DC, 0xA7DC, 0x19B),
    (0x10D50, 0x10D65, 0x10D70), (0x16EA0, 0x16EB8, 0x16EBB),
]
_SMALL = {c: small + c - first for first, last, small in NEWER_CAPITALS for c in range(first, last + 1)}
_CAPITAL = re.compile("[" + "".join(map(chr, _SMALL)) + "]")


@functools.cache
def _class(major: str) -> str:
    """All characters of a general category (L, N), as ranges for a pattern."""
    inside = [unicodedata.category(chr(c))[0] == major for c in range(0x110000)]
    edges = [c for c in range(1, 0x110000) if inside[c] != inside[c - 1]]
    newer = ["-".join(chr(int(end, 16)) for end in span.split("-")) for span in NEWER[major].split()]
    return "".join([*(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2])), *newer])


class Recent(dict):
    """What ``make`` gave for the texts used lately; of bounded size, and never empty after it was full."""

    def __init__(self, most: int, make: Callable[[str], str]):
        super().__init__()
        self.most, self.make, self.older = most, make, {}

    def __missing__(self, key: str) -> str:
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(key) < LONG_KEY:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class TextEncoder:
    """Encodes and decodes whole texts: normal form, lower case, words, ids.

    What is found for a chunk between blanks is its ids and these ids
    decoded, each joined by blanks and closed by ``_CLOSE``. A word that stands
    alone between blanks is a chunk, too.
    """

    def __init__(self, spec: dict):
        self.words = WordEncoder(spec)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for mark, chars in ((r"\s", WHITE), (r"\p{L}", _class("L")), (r"\p{N}", _class("N"))):
            split = split.replace(mark, chars)
        self.split = re.compile(split)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.shown = {str(i): t for i, t in self.words.shown.items()} | {str(i): t for t, i in self.special.items()}
        self.chunks = re.compile(f"[^{WHITE}]+")
        self.forget()

    def forget(self) -> None:
        """Let go of all words seen."""
        self.seen = Recent(CACHE_CHUNKS, self._chunk)
        self.words.compatible.cache_clear()

    def decode(self, ids: list[str]) -> str:
        """Tokens as the vocabulary writes them, joined by blanks."""
        return " ".join(map(self.shown.__getitem__, ids))

    def _found(self, ids: list[int]) -> str:
        texts = [*map(str, ids)]
        return f"{' '.join(texts)}{_CLOSE}{self.decode(texts)}{_CLOSE}"

    def _chunk(self, chunk: str) -> str:
        if not chunk.isascii() and _CAPITAL.search(chunk):
            chunk = chunk.translate(_SMALL)
        if not chunk.isalpha() and len(words := self.split.findall(chunk)) > 1:
            parts = "".join(map(self.seen.__getitem__, words)).split(_CLOSE)
            return f"{' '.join(parts[:-1:2])}{_CLOSE}{' '.join(parts[1::2])}{_CLOSE}"
        if not (chunk.isascii() and chunk.isalpha()):  # those letters stand for themselves
            letters = byte_letters()
            chunk = "".join([letters[b] for b in chunk.encode()])
        return self._found(self.words.encode(chunk))

    def encode(self, text: str) -> tuple[int, str, str]:
        """How many tokens a text has, their ids and the decoded text."""
        found = []
        for k, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if k % 2:
                found.append(self._found([self.special[part]]))
            else:
                # a capital sigma, wherever it stands, becomes the same small letter
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # split() cuts at four control characters that aren't white space here
                chunks = self.chunks.findall(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
                found += map(self.seen.__getitem__, chunks)
        parts = "".join(found).split(_CLOSE)
        ids = " ".join(parts[:-1:2])
        return ids.count(" ") + 1 if ids else 0, ids, " ".join(parts[1::2])


@functools.cache
def _encoder(name: str) -> TextEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return TextEncoder(json.load(f))


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 with_text: bool = False, keep_words: bool = True) -> DataFrame:
    """Encode every text, decode the ids again, and give counts and digests of both.

    ``tokenizer`` is the path of a tokenizer file on the driver; Spark sends
    it to the executors. Returns one row per input row: the key, ``n_tokens``,
    ``ids_sha256`` of the decimal ids joined by one blank and
    ``decoded_sha256`` of the decoded text; ``with_text`` adds ``ids`` (array)
    and ``decoded``. A null or empty text has no tokens; a text with lone
    special tokens has just those. Other columns are not read. Python workers
    keep the ids of words for their next task; without ``keep_words`` they let
    go of them, which leaves more memory to other steps of the same session.
    """
    spark = docs.sparkSession
    name = _send(spark, tokenizer)
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if with_text:
        schema += ", ids array<bigint>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                n, ids, shown = encoder.encode(value.as_py() or "")
                row = n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(shown.encode()).hexdigest()
                rows.append((*row, [*map(int, ids.split())], shown) if with_text else row)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else \
                [pa.array([], t) for t in kinds[:5 if with_text else 3]]
            names = [key, "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names[:len(columns) + 1])
        if not keep_words:
            encoder.forget()

    return docs.select(key, text).mapInArrow(run, schema)


def _send(spark: SparkSession, tokenizer: str) -> str:
    """Give the executors the tokenizer file; returns its name there."""
    spark.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]
