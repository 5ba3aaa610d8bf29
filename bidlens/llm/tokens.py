"""Token-id files: one concatenated id array per block with Elias-Fano document boundaries.

A token file is a Parquet dataset whose rows are blocks of consecutive
documents: the ids of all of them as one little-endian array (16 bits an id
where the vocabulary allows, else 32), and where each document ends as an
Elias-Fano code. The code splits an end position into low bits, stored as they
are, and high bits, stored in unary: about two bits plus the low bits for each
document, instead of 64. Its select directory gives any document's offsets
without unpacking the others. Parquet carries the blocks because Spark then
commits them once, whatever tasks or executors are lost, to any shared store.

Documents are range-partitioned by id and sorted, so blocks follow one another
in id order, and no task holds more than a block and one document.

Defined results: a null text is empty, an empty text is only the end id,
repeated rows are stored each, and a null id sorts first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, slices, text_bytes
from bidlens.sources.tables import read_table
from bidlens.workspace import run_dir

END_ID = 0
BLOCK_IDS = 1 << 20
SELECT_EVERY = 64
CACHED_PIECES = 400_000
# How byte-level vocabularies write a space.
SPACE = "\u0120"

PIECES_AT_ONCE = 200

BLOCK_SCHEMA = (
    "shard int, block int, n_ids long, doc_ids array<long>, width int, ids binary, "
    "low_bits int, low binary, high binary, directory binary"
)


@dataclass
class EliasFano:
    """A sorted list of integers in near-minimal space, with access by position."""

    count: int
    low_bits: int
    low: np.ndarray  # packed bits
    high: np.ndarray  # packed bits: a one for each value, a zero for each step of the high part
    directory: np.ndarray  # the byte of every SELECT_EVERY-th one and the ones before that byte

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel()
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        bytes_of = ones[::SELECT_EVERY] // 8
        before = np.searchsorted(ones, bytes_of * 8)
        return cls(n, low_bits, np.packbits(low), np.packbits(high), np.stack([bytes_of, before], 1).astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th value, read from its own bits and at most a few bytes before them."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        byte, seen = (int(x) for x in self.directory[i // SELECT_EVERY])
        while seen + (ones := int(self.high[byte]).bit_count()) <= i:
            seen, byte = seen + ones, byte + 1
        place = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1]))[i - seen]
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8])[first % 8 :][: self.low_bits]
        return ((byte * 8 + int(place) - i) << self.low_bits) | int(bits @ (1 << np.arange(self.low_bits)))

    def decode(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.count]
        bits = np.unpackbits(self.low)[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return ((ones - np.arange(self.count)) << self.low_bits) | (bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64)))


class TextEncoder:
    """Ids of whole texts from a tokenizers file, with the ids of frequent pieces remembered.

    Byte-level tokenizers start a new word at every space between two visible
    characters, so a text may be cut there and each distinct piece encoded
    once. A text with a space after other white space is encoded in one go.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}
        # What was known before the last change of tables. Pieces still in use move on, the others go with the next change.
        self.earlier: dict[bytes, bytes] = {}
        # Pieces that end in white space. Tokenizers may join it with a space after it.
        self.open_ended: set[bytes] = set()
        words = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts_piece = np.zeros(max(words.values()) + 1, bool)
        self.starts_piece[[i for word, i in words.items() if word.startswith(SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}") for e in found]

    def _learn(self, pieces: list[bytes]) -> None:
        """Remembers the ids of new pieces. Most are encoded many at once and told apart by their leading spaces."""
        alone, together = [], []
        for piece in pieces:
            # The first piece of a text has no space before it; a mark that no UTF-8 text holds tells it apart.
            shown = piece[1:].decode() if piece[:1] == b"\xff" else " " + piece.decode()
            if shown[-1:].isspace():
                self.open_ended.add(piece)
            (together if shown[:1] == " " and not shown[-1:].isspace() else alone).append((piece, shown))
        runs = [together[k : k + PIECES_AT_ONCE] for k in range(0, len(together), PIECES_AT_ONCE)]
        for run, ids in zip(runs, self._encode(["".join(shown for _, shown in run) for run in runs]), strict=True):
            starts = (np.flatnonzero(self.starts_piece[ids]) * self.width).tolist()
            if len(starts) != len(run):
                alone += run
                continue
            data = ids.tobytes()
            for (piece, _), start, end in zip(run, starts, [*starts[1:], len(data)], strict=True):
                self.known[piece] = data[start:end]
        for (piece, _), ids in zip(alone, self._encode([shown for _, shown in alone]), strict=True):
            self.known[piece] = ids.tobytes()

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as a little-endian array."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.earlier = {}, self.known
            self.open_ended.intersection_update(self.earlier)
        known, earlier = self.known, self.earlier
        cut = [(b"\xff" + t).split(b" ") for t in texts]
        missing = set().union(*cut).difference(known)
        again = missing.intersection(earlier)
        known.update(zip(again, map(earlier.__getitem__, again), strict=True))
        self._learn(list(missing - again))
        return [
            b"".join(map(known.__getitem__, pieces)) if self.open_ended.isdisjoint(pieces[:-1])
            else self._encode([text.decode()])[0].tobytes()
            for text, pieces in zip(texts, cut, strict=True)
        ]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizers file; a Python worker keeps it, and what it remembers, between tasks."""
    return TextEncoder(path)


def _pack(shard: int, block: int, width: int, doc_ids: list, ids: list[bytes]) -> dict:
    ends = np.cumsum([len(x) // width for x in ids])
    code = EliasFano.encode(ends)
    return {
        "shard": shard, "block": block, "n_ids": int(ends[-1]), "doc_ids": doc_ids, "width": width, "ids": b"".join(ids),
        "low_bits": code.low_bits, "low": code.low.tobytes(), "high": code.high.tobytes(), "directory": code.directory.tobytes(),
    }


def boundaries(block: dict) -> EliasFano:
    """The code of where each document of a stored block ends, in ids."""
    return EliasFano(
        len(block["doc_ids"]), block["low_bits"], np.frombuffer(block["low"], np.uint8), np.frombuffer(block["high"], np.uint8),
        np.frombuffer(block["directory"], "<u4").reshape(-1, 2),
    )


def document_ids(block: dict, i: int) -> np.ndarray:
    """The ids of one document of a stored block, end id included, found through the select directory."""
    ends = boundaries(block)
    start = ends.select(i - 1) if i else 0
    return np.frombuffer(block["ids"], f"<u{block['width']}", ends.select(i) - start, start * block["width"])


def write_token_file(
    docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
    end_id: int = END_ID, block_ids: int = BLOCK_IDS,
) -> None:
    """Encodes whole texts and writes their ids, each document followed by ``end_id``, in ascending id order."""
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )

    schema = arrow_schema(BLOCK_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        end = np.array([end_id], f"<u{encode.width}").tobytes()
        shard, block, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for key, own in zip(part.column("doc_id").to_pylist(), encode(text_bytes(part, "text")), strict=True):
                    keys.append(key)
                    ids.append(own + end)
                    size += len(ids[-1]) // encode.width
                    if size >= block_ids:
                        yield pa.RecordBatch.from_pylist([_pack(shard, block, encode.width, keys, ids)], schema)
                        block, keys, ids, size = block + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_pack(shard, block, encode.width, keys, ids)], schema)

    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``first_id``: how many ids all blocks before them hold."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    return blocks.join(_block_starts(blocks), ["shard", "block"])


def _block_starts(blocks: DataFrame) -> DataFrame:
    # Blocks are summed within their shard first, so only one row a shard meets in one place.
    sizes = blocks.select("shard", "block", "n_ids")
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_shard_start")
    )
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(shards, "shard").select(
        "shard", "block", (F.col("_shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("first_id")
    )


def document_table(spark: SparkSession, path: str) -> DataFrame:
    """What a token file holds, by document: doc_id, start (ids before it), n_tokens, ids_crc32."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    fields = "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long"

    schema = arrow_schema(fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                ends = boundaries(block).decode()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                columns = [np.full(n, block["shard"], np.int32), np.full(n, block["block"], np.int32), pa.array(block["doc_ids"], pa.int64()), starts, ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    found = blocks.mapInArrow(read, fields).join(_block_starts(blocks), ["shard", "block"])
    return found.select("doc_id", (F.col("first_id") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to a token file and reports, from the file, where each one lies.

    One row per document: doc_id, start, n_tokens, ids_crc32 (of its ids as
    little-endian 32-bit integers).
    """
    path = run_dir(spark, "token_file")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_file(read_table(spark, data_dir, "documents"), path, tokenizer)
    return document_table(spark, path)
