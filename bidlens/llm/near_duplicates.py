"""Near-duplicate documents by one-permutation MinHash, with links confirmed on whole shingle sets.

1. Every text becomes its set of word shingles. Documents with equal sets form
   one class, so exact copies cost one row each from then on.
2. A class gets a one-permutation signature (Li, Owen and Zhang, 2012): one
   hash per shingle, the smallest in each bin, empty bins filled by optimal
   densification (Shrivastava, 2017). Bands of bins put it into buckets.
3. Within a bucket, candidate edges form a star around the member that shares
   most buckets with others, not all pairs. A document first tries its
   heaviest centre, and later those that still lie in other components. A
   candidate is confirmed by the exact Jaccard similarity of both texts.
4. A bucket whose members end up in several components may still hide a link
   between two members that aren't like the centre. Small ones are compared
   pair by pair across components; members of large ones go through a further
   level of longer bands, which keep like texts together and part others.
5. What is still open then are families of texts whose similarities lie on
   both sides of the threshold. Their sets are compared exactly, block by
   block over many tasks, and only links between components leave a task.

Defined results: texts without words have an empty set, link with nothing and
stay. Texts shorter than a shingle form a single one. Rows that share an id
count as one document. Null ids are in no link and stay.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, with_computed
from bidlens.operators.graph import component_roots
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Bins per band and number of bands. A pair at 80 % similarity misses all of a level's buckets in about 1 of
# 14,000 and 5,000 cases.
LEVELS = ((5, 24), (12, 120))
PAIRED_BUCKET = 16
# Shingles in one block of a family.
BLOCK_SHINGLES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_known_words = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_known_words.__getitem__, words), np.uint64, len(words))


def text_shingles(text: bytes, size: int) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes; ASCII letters count as lower case."""
    words = text.lower().split()
    hashes = word_hashes(words)
    if not len(words):
        return hashes
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[i : len(words) - size + 1 + i]
    out = (out ^ (out >> np.uint64(32))) * _MIX
    return np.unique(out ^ (out >> np.uint64(29)))


@lru_cache(maxsize=8)
def _probes(bins: int) -> np.ndarray:
    return np.random.default_rng(bins).integers(0, bins, (4096, bins))


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest shingle hash of each bin; an empty bin takes that of the first filled bin it probes."""
    place = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    out, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[place[first]], filled[place[first]] = shingles[first], True
    empty, probes, at = np.flatnonzero(~filled), _probes(bins), 0
    while len(empty):
        tried = probes[at % len(probes) : at % len(probes) + 32, empty]
        hits = filled[tried]
        done = hits.any(0)
        out[empty[done]] = out[tried[hits.argmax(0), np.arange(len(empty))][done]]
        empty, at = empty[~done], at + 32
        if at > 16 * len(probes):
            out[empty] = shingles[0]
            break
    return out


def buckets(shingles: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """One bucket number per band."""
    own = signature(shingles, rows * bands).reshape(bands, rows)
    out = np.arange(1, bands + 1, dtype=np.uint64) * _MIX
    for i in range(rows):
        out = ((out ^ (out >> np.uint64(31))) + own[:, i]) * _MIX
    return out.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test: 100 * intersection >= percent * union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def _classes(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of its set, and its first-level buckets."""
    rows, bands = LEVELS[0]

    def compute(texts: list[bytes]) -> list[list]:
        sets = [text_shingles(t, size) for t in texts]
        return [
            [len(s) for s in sets],
            [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
            [buckets(s, rows, bands) if len(s) else None for s in sets],
        ]

    return with_computed(docs, "text", compute, "n_shingles long, digest binary, buckets array<long>", keep=["doc_id"])


def _confirmed(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs (hi, lo) whose texts are alike. Both joins are on plain shuffles, so hubs can be split."""
    left = candidates.join(texts.select(F.col("doc_id").alias("hi"), F.col("text").alias("text")), "hi")
    both = left.join(texts.select(F.col("doc_id").alias("lo"), F.col("text").alias("other")), "lo")
    hubs: dict[bytes, np.ndarray] = {}

    def compute(pairs: list[bytes]) -> list[list]:
        out = []
        for pair in pairs:
            cut = int.from_bytes(pair[:8], "big")
            other = pair[8 + cut :]
            if other not in hubs:
                if len(hubs) >= 64:
                    hubs.clear()
                hubs[other] = text_shingles(other, size)
            out.append(similar(text_shingles(pair[8 : 8 + cut], size), hubs[other], percent))
        return [out]

    # Both texts travel as one value: the length of the first, then both.
    length = F.unhex(F.lpad(F.hex(F.octet_length("text").cast("long")), 16, "0"))
    joined = F.concat(length, F.col("text").cast("binary"), F.col("other").cast("binary"))
    pairs = both.select("hi", "lo", joined.alias("pair"))
    return with_computed(pairs, "pair", compute, "alike boolean", keep=["hi", "lo"]).where("alike").select("hi", "lo")


def _ordered(a, b) -> list:
    return [F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")]


def _members(hashed: DataFrame) -> DataFrame:
    """(bucket, node, size) for the members of buckets that hold more than one node."""
    exploded = hashed.distinct().select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket"))
    shared = exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return exploded.join(shared, "bucket")


def _stars(members: DataFrame) -> DataFrame:
    """(node, centre, weight): each bucket's members with the one that meets most others over all its buckets."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = (
        members.join(weights, "node")
        .groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("minus"))).alias("top"))
        .select("bucket", (-F.col("top.minus")).alias("centre"), F.col("top.weight").alias("weight"))
    )
    return members.join(centres, "bucket").where("node != centre").select("node", "centre", "weight").distinct()


def _first_centres(stars: DataFrame) -> DataFrame:
    """For each node, the heaviest of its centres."""
    best = stars.groupBy("node").agg(F.max(F.struct("weight", (-F.col("centre")).alias("minus"))).alias("top"))
    return best.select(*_ordered(F.col("node"), -F.col("top.minus"))).distinct()


def _between(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (hi, lo) whose ends lie in different components, with those components a and b."""
    of_hi, of_lo = roots.select("hi", F.col("lo").alias("a")), roots.select(F.col("hi").alias("lo"), F.col("lo").alias("b"))
    found = pairs.join(of_hi, "hi", "left").join(of_lo, "lo", "left")
    return found.select("hi", "lo", F.coalesce("a", "hi").alias("a"), F.coalesce("b", "lo").alias("b")).where("a != b")


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    return _between(pairs, roots).select("hi", "lo")


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that still lie in several components, with their component."""
    found = members.join(roots.select(F.col("hi").alias("node"), "lo"), "node", "left").select(
        "bucket", "node", "size", F.coalesce("lo", "node").alias("root")
    )
    split = found.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("bucket")
    return found.join(split, "bucket")


def _cross_pairs(open_members: DataFrame) -> DataFrame:
    """Pairs across components within buckets of at most PAIRED_BUCKET members."""
    small = open_members.where(F.col("size") <= PAIRED_BUCKET)
    a, b = small.select("bucket", "node", "root"), small.select("bucket", F.col("node").alias("n2"), F.col("root").alias("r2"))
    return a.join(b, "bucket").where("root != r2 and node > n2").select(F.col("node").alias("hi"), F.col("n2").alias("lo"))


def _joined(roots: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """The components after further links. Only components that a link joins go through the rounds again."""
    merged = component_roots(_between(links, roots).select(*_ordered(F.col("a"), F.col("b"))))
    moved = merged.select(F.col("hi").alias("lo"), F.col("lo").alias("new"))
    followed = roots.join(moved, "lo", "left").select("hi", F.coalesce("new", "lo").alias("lo"))
    return materialize(followed.unionByName(merged), path)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What all sets hold adds the same to every pair, and what one holds adds nothing.
    out = np.full((len(left), len(right)), (holders == len(sets)).sum(), np.int64)
    some = (holders > 1) & (holders < len(sets))
    place = np.where(some, np.cumsum(some) - 1, -1)[column]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(some.sum()), 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[a:b], place[a:b] - start] = 1
        out += (present[: len(left)] @ present[len(left) :].T).astype(np.int64)
    return out


def _family_links(open_members: DataFrame, texts: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """Links (hi, lo) between components, found by comparing all members of open buckets that hang together."""
    first = open_members.groupBy("bucket").agg(F.min("node").alias("lo"))
    edges = open_members.join(first, "bucket").where("node != lo").select(F.col("node").alias("hi"), "lo").distinct()
    families = component_roots(edges).select(F.col("hi").alias("doc_id"), F.col("lo").alias("family"))
    nodes = open_members.select(F.col("node").alias("doc_id"), "root").distinct().join(families, "doc_id", "left")
    sets = materialize(with_computed(
        texts.join(nodes.withColumn("family", F.coalesce("family", "doc_id")), "doc_id"), "text",
        lambda batch: [[text_shingles(t, size).view(np.int64) for t in batch]], "shingles array<long>", keep=["doc_id", "root", "family"],
    ), path)
    blocks = sets.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = sets.join(blocks, "family").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(table: pa.Table) -> pa.Table:
        ids, roots, own, other = (table[c].to_numpy() for c in ("doc_id", "root", "own", "other"))
        shingles = [np.array(s.values, np.int64) for s in table["shingles"]]
        lower = min(own.min(), other.min())
        left = np.flatnonzero(own == lower)
        right = np.flatnonzero(own != lower) if (own != other).any() else left
        if not len(left) or not len(right):
            return pa.table({"hi": [], "lo": []}, schema=schema)
        lengths = np.array([len(s) for s in shingles])
        both = common_counts([shingles[i] for i in left], [shingles[i] for i in right])
        union = lengths[left][:, None] + lengths[right] - both
        a, b = np.nonzero((both > 0) & (100 * both >= percent * union) & (roots[left][:, None] != roots[right]))
        a, b = left[a], right[b]
        # One link for each two components is enough.
        ends = np.sort(np.stack([roots[a], roots[b]], 1), 1)
        a, b = (x[np.unique(ends, axis=0, return_index=True)[1]] for x in (a, b))
        return pa.table({"hi": np.maximum(ids[a], ids[b]), "lo": np.minimum(ids[a], ids[b])}, schema=schema)

    schema = arrow_schema("hi long, lo long")
    pair = [F.col("family"), F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")]
    return placed.groupBy(*pair).applyInArrow(compare, "hi long, lo long")


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per row of the documents: doc_id, n_shingles, component_id (the smallest id reachable over links)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sets = materialize(_classes(source, shingle_words), f"{folder}/sets")
    usable = sets.where("doc_id is not null and digest is not null")
    # The smallest id of a class stands for it. Equal sets have equal buckets.
    first = usable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    classes = materialize(usable.select("doc_id", "digest").join(first, "digest").select("doc_id", "node"), f"{folder}/classes")
    nodes = classes.where("doc_id = node").select("doc_id").distinct()
    # An id on several rows ties their classes together.
    several = classes.groupBy("doc_id").agg(F.min("node").alias("lo"), F.max("node").alias("most")).where("lo != most")
    ties = classes.join(several, "doc_id").where("node != lo").select(F.col("node").alias("hi"), "lo")
    roots = component_roots(ties)

    hashed = usable.select("doc_id", "buckets").join(nodes, "doc_id")
    for level in range(len(LEVELS)):
        at = f"{folder}/level{level}"
        members = materialize(_members(hashed), f"{at}/members")
        if members.isEmpty():
            break
        stars = materialize(_stars(members), f"{at}/stars")
        # Only texts of candidates are shuffled again from here on.
        wanted = members.select(F.col("node").alias("doc_id")).distinct()
        texts = materialize(source.join(wanted, "doc_id"), f"{at}/texts")
        tried = materialize(_apart(_first_centres(stars), roots), f"{at}/first_candidates")
        roots = _joined(roots, materialize(_confirmed(texts, tried, shingle_words, percent), f"{at}/first_links"), f"{at}/first_roots")
        # Most members now share a component, so few star edges and pairs are left to try.
        others = _apart(stars.select(*_ordered(F.col("node"), F.col("centre"))), roots)
        pairs = others.unionByName(_cross_pairs(_open_members(members, roots))).distinct().join(tried, ["hi", "lo"], "left_anti")
        rest = materialize(pairs, f"{at}/candidates")
        roots = _joined(roots, materialize(_confirmed(texts, rest, shingle_words, percent), f"{at}/links"), f"{at}/roots")
        still_open = _open_members(members.where(F.col("size") > PAIRED_BUCKET), roots)
        if level + 1 == len(LEVELS):
            still_open = materialize(still_open, f"{at}/open")
            if not still_open.isEmpty():
                links = _family_links(still_open, texts, shingle_words, percent, f"{at}/families")
                roots = _joined(roots, materialize(links, f"{at}/family_links"), f"{at}/family_roots")
            break
        large = still_open.select(F.col("node").alias("doc_id")).distinct()
        rows, bands = LEVELS[level + 1]
        hashed = with_computed(
            texts.join(large, "doc_id"), "text",
            lambda batch, r=rows, b=bands: [[buckets(text_shingles(t, shingle_words), r, b) for t in batch]],
            "buckets array<long>", keep=["doc_id"],
        )
    # Only classes went through the rounds; their copies follow them here.
    of_class = roots.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    of_doc = classes.join(of_class, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("root"))
    return sets.join(of_doc, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over four-word shingles.

    One row per document: doc_id, n_shingles, component_id, kept (true for the
    document with the smallest id of its group).
    """
    found = near_duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged.

    Of repeated rows with one id, one stays; rows without an id all stay.
    """
    found = near_duplicate_components(docs)
    removed = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
