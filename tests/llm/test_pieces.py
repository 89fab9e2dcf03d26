"""Piece encoding against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rowkeeper.llm.pieces import PieceEncoder, encode_pieces
from rowkeeper.llm.ship import ship_library


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, model):
    rng = random.Random(5)
    parts = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "\r", ";\r", "▁", "é", "é", "中", "🎉", "x", "er", "\0", ".", "².", "<s>", "<0x0A>", "1"]
    texts = [None, "", " ", "x" * 3_000, " " * 1_000 + "a", "ab" * 5_000, "long text " * 50_000, "中" * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2_000)]
    texts += ["".join(rng.choices("abcdeinrst ▁", k=rng.randint(0, 40))) for _ in range(2_000)]
    df = ship_library(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    library = SentencePieceProcessor(model_file=model)
    got = encode_pieces(df, model, with_text=True).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (ids, len(ids), library.decode(ids))


def test_new_words_are_looked_up_together(model, monkeypatch):
    with open(model, "rb") as f:
        encoder = PieceEncoder(f.read())
    alone = []
    split = encoder.split
    monkeypatch.setattr(encoder, "split", lambda word: alone.append(word) or split(word))
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdeinrst", k=rng.randint(1, 30))) for _ in range(50)) for _ in range(100)]
    texts += ["", "x" * 100]
    library = SentencePieceProcessor(model_file=model)
    got = [memoryview(ids).cast("I").tolist() for ids in encoder.encode(texts)]
    assert got == library.encode(texts, add_bos=True, add_eos=True)
    assert alone == [" " + "x" * 100]


def test_other_kinds_of_models_are_refused(model):
    with open(model, "rb") as f:
        data = f.read()
    with pytest.raises(ValueError):
        PieceEncoder(data + b"\x1a\x03\x12\x01x")  # a table that changes characters
