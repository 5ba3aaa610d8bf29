"""Passages that repeat across documents, by content-cut paragraphs that are equal or alike.

A passage may stand anywhere, also within a line, so paragraphs are cut by
content: wherever a word pair has the smallest hash of its surroundings, a
paragraph of ``PARAGRAPH_WORDS`` words begins. Any shared run of
``PARAGRAPH_WORDS`` + ``ANCHOR_WINDOW`` words holds a whole paragraph that
begins at the same word in every copy.

Equal paragraphs share a digest. Two others are alike from a Jaccard similarity
of 80 % of their word shingles on, repeated ones counted as often as they
stand: of 20 shingles each, 18 must be common. As shingles overlap, those 18
follow each other in both, unless words repeat within the paragraph. So a
paragraph gets one key for each run of 18 shingles, and one with such a repeat
a key for each choice of 18. Alike paragraphs are those that share a
key, so no pair is left out, however many variants a passage has, and none has
to be compared. Runs come first, as choices are many: only paragraphs that may
be like one of another component get them. Components of alike paragraphs form clusters; a cluster stays
in the first document that holds it and is a removal in all others.

Defined results: null and short texts have no paragraphs. Repeated rows with
one id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, slices, text_bytes, with_computed
from bidlens.llm.decontaminate import joined_spans
from bidlens.operators.graph import component_roots
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

PARAGRAPH_WORDS = 24
ANCHOR_WINDOW = 26
SHINGLE_WORDS = 5
SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
# Common shingles of two paragraphs at a similarity of 80 %: 18 / 22 is above it, 17 / 23 below.
COMMON = 18
# Values between texts that are cut into paragraphs together.
TEXT_GAP = ANCHOR_WINDOW - PARAGRAPH_WORDS
# So many choice keys, some 20 MB, are never taken in parts.
KEYS_AT_ONCE = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _runs(own: np.ndarray, length: int) -> np.ndarray:
    """A digest of every run of ``length`` items along the first axis."""
    out = np.zeros((len(own) - length + 1, *own.shape[1:]), np.uint64)
    for i in range(length):
        out = _mixed(out) + own[i : i + len(out)]
    return _mixed(out)


def paragraph_starts(hashes: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The words at which paragraphs begin: smallest pair hashes of each window, the last of equals.

    ``hashes`` holds many texts, each at its place in ``firsts``, with at least
    ``TEXT_GAP`` other values behind each, so that no window reaches the next text.
    """
    places = lengths - PARAGRAPH_WORDS + 1
    firsts, places = firsts[places > 0], places[places > 0]
    if not len(firsts):
        return np.zeros(0, int)

    def each(counts: np.ndarray) -> np.ndarray:
        return np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)

    inside = each(places)
    least = np.full(len(hashes) + ANCHOR_WINDOW, np.iinfo(np.uint64).max)
    least[inside] = _mixed(hashes[inside] * _MIX + hashes[inside + 1])
    at, width = np.arange(len(least)), 1
    while width < ANCHOR_WINDOW:
        # Two windows side by side, or overlapping at last, make a longer one.
        step = min(width, ANCHOR_WINDOW - width)
        later = least[step:] <= least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    return np.unique(at[each(np.maximum(places - ANCHOR_WINDOW, 0) + 1)])


def paragraph_keys(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each paragraph: a digest of its words, one of each run of COMMON shingles, and the shingles if words repeat in it, else zeros.

    Common shingles can stand in another order or distance only where the two
    shingles at a break hold the same words: three or more, or two if both
    other shingles stand at that break. Such a pair repeats one or two words
    further on, or from one end of the paragraph to the other.
    """

    def own(length: int) -> np.ndarray:
        return _runs(hashes, length)[np.arange(PARAGRAPH_WORDS - length + 1)[:, None] + starts]

    shingles, pairs, triples = own(SHINGLE_WORDS), own(2), np.sort(own(3).T, axis=1)
    repeats = (triples[:, 1:] == triples[:, :-1]).any(1)
    for distance in (1, 2, *range(SHINGLES, len(pairs))):
        repeats |= (pairs[distance:] == pairs[:-distance]).any(0)
    digests, runs = _runs(shingles, SHINGLES)[0], np.ascontiguousarray(_runs(shingles, COMMON).T)
    return digests.view(np.int64), runs.view(np.int64), np.where(repeats[:, None], shingles.T, np.uint64(0)).view(np.int64)


def choice_keys(own: np.ndarray, smallest: int, dropped: int = SHINGLES - COMMON) -> np.ndarray:
    """For each row, a key for every choice of all but ``dropped`` of its ``smallest`` shingles.

    Rows with COMMON shingles in common share a key: at most ``dropped`` of
    their smallest ones are not common. Repeated shingles are numbered first.
    """
    own = np.sort(own.view(np.uint64), axis=1)
    place = np.arange(own.shape[1])
    new = np.c_[np.ones(len(own), bool), own[:, 1:] != own[:, :-1]]
    nth = place - np.maximum.accumulate(np.where(new, place, 0), axis=1)
    own = np.sort(_mixed(own + nth.astype(np.uint64) * _MIX), axis=1)[:, :smallest]
    without = np.array(list(combinations(range(smallest), dropped)))
    return _mixed(own.sum(1)[:, None] - own[:, without].sum(2)).view(np.int64)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """One row per paragraph: doc_id, start, digest, runs, shingles (empty unless words repeat)."""
    fields = "doc_id long, start int, digest long, runs array<long>, shingles array<long>"
    schema = arrow_schema(fields)

    def lists(values: np.ndarray, filled: np.ndarray, kind: pa.DataType) -> pa.Array:
        offsets = np.r_[0, np.cumsum(filled * values.shape[1])].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[filled].ravel())).cast(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                words, lengths = [], []
                for text in text_bytes(part, "text"):
                    own = text.lower().split()
                    lengths.append(len(own))
                    words += own
                    words += [b""] * TEXT_GAP
                hashes, lengths = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.array(lengths)
                firsts = np.cumsum(lengths + TEXT_GAP) - lengths - TEXT_GAP
                starts = paragraph_starts(hashes, firsts, lengths)
                if len(starts):
                    digests, runs, shingles = paragraph_keys(hashes, starts)
                    row = np.searchsorted(firsts, starts, "right") - 1
                    columns = [part.column("doc_id").take(pa.array(row)), pa.array((starts - firsts[row]).astype(np.int32)), pa.array(digests)]
                    columns += [lists(runs, np.ones(len(runs), bool), schema.types[3]), lists(shingles, shingles.any(1), schema.types[4])]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.where("doc_id is not null").mapInArrow(run, fields)


def _choices(paragraphs: DataFrame, smallest: int, part: int = 0, parts: int = 1) -> DataFrame:
    """A row with the other columns for each choice key of paragraphs with their shingles: those of one of ``parts`` equal parts of all keys."""
    others = [c for c in paragraphs.columns if c != "shingles"]
    fields = ", ".join(f"{c} long" for c in [*others, "key"])
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                rows = batch.slice(at, 2_000)
                keys = choice_keys(rows.column("shingles").flatten().to_numpy().reshape(-1, SHINGLES), smallest)
                row, place = np.nonzero(keys.view(np.uint64) % np.uint64(parts) == np.uint64(part))
                columns = [pa.array(rows.column(c).to_numpy()[row]) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(keys[row, place])], schema=schema)

    return paragraphs.mapInArrow(run, fields)


def _shared(keys: DataFrame, path: str) -> DataFrame:
    """The keys that several roots have, with lo, the smallest of them."""
    # Stored before the join, so that a very common key can be split.
    shared = keys.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("most")).where("lo != most")
    return keys.join(materialize(shared.select("key", "lo"), path), "key")


def key_parts(paragraphs: int, close: int) -> int:
    """In how many parts to take the choice keys of ``close`` paragraphs, so that none has many more keys than all paragraphs have runs."""
    runs = SHINGLES - COMMON + 1
    return max(1, ceil(close * comb(SHINGLES, COMMON) / max(KEYS_AT_ONCE, paragraphs * runs)))


def _roots(paragraphs: DataFrame, folder: str) -> DataFrame:
    """(digest, root) for the paragraphs that are tied to one with a smaller digest, root being the smallest in their cluster."""

    def links(keys: DataFrame, name: str) -> DataFrame:
        pairs = _shared(keys, f"{folder}/{name}").where("root != lo").select(F.col("root").alias("hi"), "lo")
        return materialize(pairs.distinct(), f"{folder}/{name}_links")

    by_runs = component_roots(links(paragraphs.select(F.col("digest").alias("root"), F.explode("runs").alias("key")), "runs"))
    by_runs = by_runs.select(F.col("hi").alias("digest"), F.col("lo").alias("root"))
    close = paragraphs.where("size(shingles) > 0").select("digest", "shingles").dropDuplicates(["digest"])
    close = close.join(by_runs, "digest", "left").select("digest", F.coalesce("root", "digest").alias("root"), "shingles")
    close = materialize(close, f"{folder}/repeats")
    # Only alike ones that runs have not tied together yet need a further key. They share such keys of their smallest
    # shingles too. Where few others do, few get all their keys.
    for smallest in (4, 8):
        others = _shared(_choices(close, smallest), f"{folder}/keys{smallest}").select("digest").distinct()
        close = materialize(close.join(others, "digest"), f"{folder}/close{smallest}")
    # All keys at once could take many times the size of the texts.
    parts = key_parts(paragraphs.count(), close.count())
    found = [links(_choices(close.select("root", "shingles"), SHINGLES, part, parts), f"choices{part}") for part in range(parts)]
    by_choices = component_roots(reduce(DataFrame.unionByName, found)).select(F.col("hi").alias("root"), F.col("lo").alias("last"))
    # Clusters that only choices tie together: the root of one is a paragraph of the other.
    tied = by_runs.join(by_choices, "root", "left").select("digest", F.coalesce("last", "root").alias("root"))
    return tied.unionByName(by_choices.select(F.col("root").alias("digest"), F.col("last").alias("root")))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with passages of an earlier document: doc_id, spans (word positions, end exclusive), first_doc_ids.

    ``first_doc_ids`` are the documents that hold the first occurrences, which stay.
    """
    folder = run_dir(docs.sparkSession, "repeated_passages")
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    paragraphs = materialize(_paragraphs(source), f"{folder}/paragraphs")
    clusters = paragraphs.join(_roots(paragraphs, folder), "digest", "left").select("doc_id", "start", F.coalesce("root", "digest").alias("cluster"))
    clusters = materialize(clusters, f"{folder}/clusters")
    # Stored before the join, so that a very common passage can be split.
    firsts = clusters.groupBy("cluster").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last"))
    firsts = materialize(firsts.where("kept != last").select("cluster", "kept"), f"{folder}/firsts")
    removed = clusters.join(firsts, "cluster").where("doc_id != kept")
    by_doc = removed.groupBy("doc_id").agg(F.collect_set("start").alias("starts"), F.collect_set("kept").alias("first_doc_ids"))
    spans = F.transform("starts", lambda start: F.struct(start.alias("start"), (start + PARAGRAPH_WORDS).alias("end")))
    return by_doc.select("doc_id", joined_spans(spans).alias("spans"), F.array_sort("first_doc_ids").alias("first_doc_ids"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a passage of an earlier document.

    One row per such document: doc_id, n_words (in repeated passages), spans, first_doc_ids.
    """
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    n_words = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", n_words.alias("n_words"), "spans", "first_doc_ids")
