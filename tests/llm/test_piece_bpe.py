"""Piece encoding against the sentencepiece library over made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from bidlens.llm import piece_bpe

RNG = random.Random(4)
PARTS = [
    "the", " ", "  ", "\n", "▁", "a", "é", "ß", "漢", "字", "\U0001f600", "1", "23", ".", "'", "<s>", "<0x41>",
    "ing", "\t", "\r", "\xa0", "ａ", "\x00", "x" * 30, "lo" * 40, "THE", "Der", " und", "́", "​",
]
TEXTS = ["".join(RNG.choices(PARTS, k=RNG.randint(0, 14))) for _ in range(4000)]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model):
    encoder = piece_bpe.PieceEncoder(model)
    ids, counts, agrees = encoder([t.encode() for t in TEXTS])
    theirs = encoder.library.encode(TEXTS, num_threads=1)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == theirs
    assert encoder.decode(pa.array(ids), counts) == encoder.library.decode(theirs)
    assert agrees.all()


def test_both_agendas_give_the_same_ids(model):
    encoder = piece_bpe.PieceEncoder(model)
    words = ["".join(RNG.choices("▁theaoningé漢", k=12)) for _ in range(3000)]
    symbols = np.array([[encoder.symbol_of[ord(c)] for c in w] for w in words])
    rows, lengths = encoder._join_many(symbols)
    assert [r[:n].tolist() for r, n in zip(rows, lengths, strict=True)] == [encoder._join_one(s.tolist()) for s in symbols]


def test_forgetting_words_changes_nothing(model, monkeypatch):
    encoder = piece_bpe.PieceEncoder(model)
    texts = [t.encode() for t in TEXTS[:300]]
    first = encoder(texts)[0].tolist()
    monkeypatch.setattr(piece_bpe, "REMEMBERED_WORDS", 10)
    assert encoder(texts)[0].tolist() == first


def test_tables_with_odd_rows(spark, model):
    long_text = " ".join(RNG.choices(["lorem", "ipsum", "dolor", "sit"], k=40_000)) + "x" * 50_000
    rows = [(1, None), (2, ""), (3, " "), (4, "Two  words\n"), (4, "Two  words\n"), (None, "no id"), (5, long_text)]
    frame = spark.createDataFrame([(i, t, 0, "own") for i, t in rows], "doc_id long, text string, ids int, decoded string")
    library = piece_bpe.piece_encoder(model).library
    key = lambda r: str(r[:2])
    got = piece_bpe.encode(frame, model, decoded=True)
    want = [(i, library.encode(t or ""), True, t or "") for i, t in rows]
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)
    again = piece_bpe.decode(got.drop("decoded"), model)
    assert sorted((tuple(r) for r in again.collect()), key=key) == sorted(want, key=key)
    assert piece_bpe.encode(frame.limit(0), model).count() == 0
