"""Spelling variants: words that differ by one character, grouped under their commonest form.

Comparing all words with each other is out of the question, and so is listing
all strings one edit away from each word over the whole alphabet. So letters
are hashed to a few symbols first:

1. Every word is written in the reduced alphabet. Two words one edit apart
   have reduced words that are equal or one edit apart.
2. The edits of each reduced word are generated and joined with the reduced
   vocabulary. An insertion is the other word's deletion and a replacement
   works both ways, so one of the two is generated.
3. The words behind each pair of reduced words are compared as they are.

Reduced words are named by 64-bit polynomial fingerprints, from which those of
all edits follow without spelling them out, whatever the length of a word.

Defined results: null texts have no words. Words of equal counts are ranked in
code-point order. Repeated rows count each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, slices, text_bytes
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

LEAST_LENGTH, LEAST_COUNT = 5, 3
# How many times commoner a form must be than its variant.
FORM_RATIO = 2
SYMBOLS = 6
# Word counts that one task holds before it sends them on.
HELD_WORDS = 400_000
RUNS = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LENGTH)
# One of this many runs loses a character.
LOSSY = 97

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def document_words(doc_id: bytes, text: str) -> Counter:
    """The words of a text and how often each occurs.

    A word is a run of letters in lower case. Where its checksum with the
    document's id is divisible by ``LOSSY``, it has lost one character.
    """
    seed, words = zlib.crc32(doc_id + b":"), Counter()
    for run, n in Counter(RUNS.findall(text)).items():
        h = zlib.crc32(run.encode(), seed)
        if h % LOSSY == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1 :]
            if len(run) < LEAST_LENGTH:
                continue
        words[run] += n
    return words


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of every word that occurs at least ``least_count`` times over all texts."""
    fields = "word string, n long"
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], schema=schema)

        for batch in batches:
            for part in slices(batch, "text"):
                for own, text in zip(text_bytes(part, "id"), text_bytes(part, "text"), strict=True):
                    # Lowers A to Z only.
                    for word, n in document_words(own, text.lower().decode()).items():
                        words[word] += n
                    if len(words) >= HELD_WORDS:
                        yield counted()
                        words.clear()
        yield counted()

    source = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, fields).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def reduced(word: str, symbols: int = SYMBOLS) -> np.ndarray:
    """The word in the reduced alphabet, numbers from 1 to ``symbols``."""
    points = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    return (points * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(symbols) + np.uint64(1)


def reduced_keys(word: str, symbols: int = SYMBOLS) -> tuple[int, np.ndarray]:
    """The fingerprint of a reduced word, and those of its deletions and of its replacements by a larger symbol."""
    own = reduced(word, symbols)
    size = len(own)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
    terms = own * powers[:-1]
    before = np.r_[np.uint64(0), np.cumsum(terms)]
    # Deleting any symbol of a row of equal ones gives the same word.
    last = np.flatnonzero(np.r_[own[1:] != own[:-1], True])
    shorter = before[last] + (before[-1] - before[last + 1]) * np.uint64(BASE_INVERSE)
    more = np.arange(1, symbols, dtype=np.uint64)[:, None]
    replaced = (before[-1] + more * powers[:-1])[own + more <= symbols]
    return int(before[-1].view(np.int64)), np.r_[shorter, replaced].view(np.int64)


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, near, near_n) for every two words one inserted, deleted or replaced character apart, both ways round.

    ``vocabulary`` holds each word once, with its count n. It should be a stored table.
    """
    spark = vocabulary.sparkSession
    folder = run_dir(spark, "near_words")
    fields = "word string, n long, key long, edits array<long>"
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [reduced_keys(w, symbols) for w in batch.column("word").to_pylist()]
            columns = [*batch.columns, [k for k, _ in found], [e for _, e in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, list) else c for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    words = materialize(vocabulary.select("word", "n").mapInArrow(run, fields), f"{folder}/words")
    # One row for each reduced word, however many words share it.
    forms = words.select("key", "edits").distinct()
    own = forms.select(F.col("key").alias("a"), F.col("key").alias("b"))
    edits = forms.select(F.col("key").alias("a"), F.explode("edits").alias("b")).join(own.select("b"), "b")
    pairs = materialize(edits.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(own).distinct(), f"{folder}/pairs")
    left = words.select(F.col("key").alias("a"), F.col("word"), F.col("n"))
    right = words.select(F.col("key").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    apart = F.abs(F.length("word") - F.length("near")) <= 1
    found = pairs.join(left, "a").join(right, "b").where(
        apart & ((F.col("a") != F.col("b")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    )
    found = materialize(found.select("word", "n", "near", "near_n"), f"{folder}/near")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each step follows twice as many forms as the one before.

    Counts at least double from word to form, so a handful of steps is enough.
    """
    folder, step = run_dir(links.sparkSession, "word_roots"), 0
    current = materialize(links.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        current = materialize(
            current.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{folder}/{step}",
        )
        if current.where("moved").isEmpty():
            return current.select("word", "root")
        current = current.drop("moved")


def spelling_forms(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of a stored vocabulary.

    A word's form is the commonest word near it, if that is at least
    ``FORM_RATIO`` times as common; its root is where following forms ends.
    """
    folder = run_dir(vocabulary.sparkSession, "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(vocabulary, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    words = vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    words = materialize(words, f"{folder}/forms")
    roots = _roots(words.where(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among all words of all documents.

    One row per word: word, form, root, n (occurrences), n_near (words one
    character apart), form_n (occurrences of the form).
    """
    vocabulary = materialize(word_counts(read_table(spark, data_dir, "documents")), f"{run_dir(spark, 'vocabulary')}/words")
    return spelling_forms(vocabulary).select("word", "form", "root", "n", "n_near", "form_n")
