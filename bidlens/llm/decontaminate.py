"""Benchmark passages in training documents, found through suffix arrays of the training text.

Each task sorts the suffixes of its own documents (one shard per few megabytes
of text) and binary-searches every suffix of every benchmark item in them, cut
to the window length. Adjacent hits join into the longest verbatim matches,
given as word positions. Words outside the benchmark can't take part in a
match, so only suffixes that start with enough benchmark words are sorted.

Documents are never shuffled. The benchmark reaches the tasks in blocks of at
most ``BLOCK_WORDS`` words, so neither the driver nor a task holds more of it;
a benchmark beyond one block takes one further pass for each block.

Defined results: a null or empty text has no words and no hits. An item with
fewer words than a window is one window by itself; an item without words
matches nothing. Repeated documents get equal results, and items that share
an id count as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import with_computed
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

WINDOW_WORDS = 10
BLOCK_WORDS = 2_000_000

# Lower-cases ASCII letters; every other ASCII byte but digits and letters separates words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

MATCH_FIELDS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def passage_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text, in order."""
    return text.translate(_FOLD).split()


@dataclass
class BenchmarkBlock:
    """The distinct windows of some benchmark items, ready for binary search in a suffix array."""

    vocabulary: dict[bytes, int]
    low: np.ndarray  # each window's key
    high: np.ndarray  # the least key behind all suffixes that start with the window
    lengths: np.ndarray
    items: list[list[str]]
    window: int


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    width = numbers.shape[1]
    return np.ascontiguousarray(numbers, dtype=">u4").view(f"S{4 * width}").ravel()


def index_block(items: list[tuple[str, bytes]], window: int = WINDOW_WORDS) -> BenchmarkBlock:
    """Numbers the words of the items and lists their distinct windows with the items that hold them."""
    vocabulary: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in passage_words(text)]
        for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
            holders[tuple(numbers[start : start + window])].add(item_id)
    windows = sorted(holders)
    low = np.zeros((len(windows), window), np.uint32)
    high = low.copy()
    lengths = np.array([len(w) for w in windows], int)
    for i, w in enumerate(windows):
        low[i, : len(w)] = high[i, : len(w)] = w
        high[i, len(w) - 1] += 1
    return BenchmarkBlock(vocabulary, _keys(low), _keys(high), lengths, [sorted(holders[w]) for w in windows], window)


def benchmark_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[BenchmarkBlock]:
    """The benchmark, block by block; the driver holds one block and one partition at a time."""
    rows: list[tuple[str, bytes]] = []
    size = 0
    source = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
    for item_id, text in source.where(F.col("item_id").isNotNull()).toLocalIterator():
        rows.append((item_id, text.encode()))
        size += len(passage_words(rows[-1][1]))
        if size >= block_words:
            yield index_block(rows, window)
            rows, size = [], 0
    if rows:
        yield index_block(rows, window)


def search_shard(texts: list[bytes], block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Searches all windows of a block in the suffix array of some texts.

    Returns the position of each text's first word in the shard (texts are one
    word apart), the number of words of each text, and for each occurrence its
    position and its window.
    """
    words = [passage_words(t) for t in texts]
    counts = np.array([len(w) for w in words], int)
    starts = np.concatenate([[0], np.cumsum(counts + 1)])[:-1]
    total = int((counts + 1).sum()) + block.window
    shard = np.zeros(total, np.uint32)
    number = block.vocabulary.get
    for start, own in zip(starts.tolist(), words, strict=True):
        shard[start : start + len(own)] = np.fromiter(map(number, own, repeat(0)), np.uint32, len(own))
    none = np.empty(0, int)
    if not len(block.lengths):
        return starts, counts, none, none
    unknown = np.flatnonzero(shard == 0)
    reach = unknown[np.searchsorted(unknown, np.arange(total - block.window))] - np.arange(total - block.window)
    suffixes = np.flatnonzero(reach >= block.lengths.min())
    keys = _keys(shard[suffixes[:, None] + np.arange(block.window)])
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    first, last = np.searchsorted(keys, block.low), np.searchsorted(keys, block.high)
    found = last - first
    which = np.repeat(np.arange(len(found)), found)
    offset = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return starts, counts, suffixes[first[which] + offset], which


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def matches(texts: list[bytes], block: BenchmarkBlock) -> list[list]:
    """Per text: its number of words, the matched word spans, and the ids of the items found in it."""
    starts, counts, positions, windows = search_shard(texts, block)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    owners = np.searchsorted(starts, positions, side="right") - 1
    for owner, start, window in zip(owners.tolist(), (positions - starts[owners]).tolist(), windows.tolist(), strict=True):
        spans[owner].append((start, start + int(block.lengths[window])))
        items[owner].update(block.items[window])
    return [counts.tolist(), [_merge(s) for s in spans], [sorted(i) for i in items]]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS, keep: list[str] | None = None,
) -> DataFrame:
    """The documents with their longest verbatim matches with benchmark items.

    Adds n_words, spans (word positions, end exclusive, in order) and items
    (sorted ids of the items that share a window with the text).
    """
    spark = docs.sparkSession
    own = docs.columns if keep is None else keep
    source = docs.select(F.struct(*own).alias("_own"), F.col(text_column).alias("_body"))

    def one_pass(table: DataFrame, block: BenchmarkBlock) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)
        return with_computed(table, "_body", lambda texts: matches(texts, shared.value), MATCH_FIELDS)

    found = None
    for block in benchmark_blocks(benchmark, window, block_words):
        if found is None:
            found = one_pass(source, block)
            continue
        # A further block: the matches so far are stored, searched on, and joined per row.
        stored = materialize(found, run_dir(spark, "benchmark_passages"))
        earlier = stored.select(F.struct("_own", F.col("spans").alias("s"), F.col("items").alias("i")).alias("_own"), "_body")
        merged = one_pass(earlier, block)
        found = merged.select(
            F.col("_own._own").alias("_own"), "_body", "n_words",
            joined_spans(F.concat("_own.s", "spans")).alias("spans"),
            F.array_sort(F.array_union("_own.i", "items")).alias("items"),
        )
    if found is None:
        found = one_pass(source, index_block([], window))
    return found.select("_own.*", "n_words", "spans", "items")


def joined_spans(spans):
    """Overlapping or touching spans of an array joined, in order."""
    last = F.element_at
    return F.aggregate(
        F.array_sort(spans),
        F.slice(spans, 1, 0),
        lambda out, s: F.when(
            (F.size(out) > 0) & (s["start"] <= F.coalesce(F.try_element_at(out, F.lit(-1))["end"], F.lit(-1))),
            F.concat(
                F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))),
                F.array(F.struct(last(out, F.lit(-1))["start"].alias("start"), F.greatest(last(out, F.lit(-1))["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(out, F.array(s))),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text.

    One row per document: doc_id, n_words, n_hit (words inside a shared
    window), n_items, items_sha256 (of the comma-joined item ids), contaminated.
    """
    docs = read_table(spark, data_dir, "documents")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that share no window of words with a benchmark item, with their columns unchanged."""
    columns = docs.columns
    found = find_benchmark_passages(docs.select(F.struct(*columns).alias("doc"), "text"), read_table(spark, data_dir, "benchmark"), keep=["doc"])
    return found.where(F.size("items") == 0).select("doc.*")
