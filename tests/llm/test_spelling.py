"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from bidlens.llm import spelling

RNG = random.Random(8)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def forms_by_brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    best = {w: min(own, key=lambda o: (-counts[o], o)) for w, own in near.items() if own}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_forms_equal_brute_force(spark, out_dir):
    # Short words over few letters, so that most have neighbours; one of 3,000 letters with a variant; chains of forms.
    words = {"".join(RNG.choices("abcé", k=RNG.randint(5, 7))): RNG.randint(3, 40) for _ in range(500)}
    long_word = "".join(RNG.choices("abcdefg", k=3000))
    words |= {long_word: 9, long_word[:1500] + long_word[1501:]: 3, "zzzzza": 3, "zzzzzab": 6, "zzzzzabc": 12, "zzzzzabcd": 24, "zzzzzabcde": 48}
    spark.createDataFrame(list(words.items()), "word string, n long").write.parquet(f"{out_dir}/words")
    stored = spark.read.parquet(f"{out_dir}/words")
    got = spelling.spelling_forms(stored).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len(words)
    assert {tuple(r) for r in got} == forms_by_brute_force(words)
    assert spelling.spelling_forms(stored.limit(0)).count() == 0


def test_word_counts_cover_whole_texts(spark):
    vocabulary = ["Straße", "ÉTUDE", "étude", "words", "Words", "other", "x", "naïve", "a" * 9000]
    texts = [(i % 900, " 1".join(RNG.choices(vocabulary[:-1], k=40))) for i in range(1000)]
    texts += [(1, None), (2, ""), (None, "words other"), (3, (vocabulary[-1] + " ") * 3), (4, "words " * 50_000)]
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = h % len(run) if h % 97 == 0 else len(run)
            want[run[:at] + run[at + 1 :]] += 1
    frame = spark.createDataFrame([(i, t, 5) for i, t in texts], "doc_id long, text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(frame).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert spelling.word_counts(frame.limit(0)).count() == 0
