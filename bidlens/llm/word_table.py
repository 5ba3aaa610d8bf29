"""BPE encoding over a distinct-word table: each word of a corpus is encoded once.

1. Texts are cut at white space, block by block. A block keeps its words'
   numbers in text order, and the list of its distinct words.
2. The distinct words of all blocks meet by word, where each is encoded once.
3. The ids return to their block and take the words' places.

Only distinct words and compressed word numbers are shuffled, never texts or
single occurrences, so a very frequent word costs one entry per block. Word
lists travel in ``WORD_PARTS`` parts by a hash of the word.

This suits tokenizers that never join characters across white space. Decoding
looks every id up in the vocabulary's id-to-piece table, whose size is fixed.

Blocks live in shuffles only. A lost part of one is made again from the
documents, so these must come from a stored table, which gives the same rows
in the same order each time.

Defined results: null and empty texts have no ids and decode to the empty
text. Repeated rows each get a result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, slices, text_bytes, with_computed
from bidlens.sources.tables import read_table

BLOCK_BYTES = 32 << 20
WORD_PARTS = 256
REMEMBERED_WORDS = 200_000
# Words or ids handled at once where a text may hold any number of them.
RUN = 1 << 19

# part -1 holds a block's documents and word numbers, part 0 and up its words and later their ids.
BLOCK_SCHEMA = "block long, part int, doc_ids array<long>, counts binary, data binary"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def _squeezed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte plane by byte plane."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), 3)


def _restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _WordNumbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def pack_block(block: int, doc_ids: list[int | None], texts: list[np.ndarray], words: dict[bytes, int], parts: int) -> Iterator[dict]:
    """The rows of one block, whose texts are given as numbers of ``words``.

    Stored word number n is word n // parts of part n % parts, frequent words first.
    """
    numbers = np.concatenate(texts)
    by_number, lists = list(words), {}
    stored = np.zeros(len(words), np.uint32)
    for old in np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable").tolist():
        part = zlib.crc32(by_number[old]) % parts
        own = lists.setdefault(part, [])
        stored[old] = len(own) * parts + part
        own.append(by_number[old])
    counts = np.array([len(t) for t in texts])
    yield {"block": block, "part": -1, "doc_ids": doc_ids, "counts": _squeezed(counts), "data": _squeezed(stored[numbers])}
    for part, own in lists.items():
        yield {"block": block, "part": part, "doc_ids": None, "counts": None, "data": zstandard.compress(b" ".join(own), 3)}


def _split_blocks(docs: DataFrame, block_bytes: int, parts: int) -> DataFrame:
    schema = arrow_schema(BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, words, size = TaskContext.get().partitionId() << 32, [], [], _WordNumbers(), 0
        for batch in batches:
            for piece in slices(batch, "text"):
                ids += piece.column("doc_id").to_pylist()
                # bytes.split() cuts at ASCII white space only; tokenizers see any other as part of a word.
                for own in map(bytes.split, text_bytes(piece, "text")):
                    texts.append(np.fromiter(map(words.__getitem__, own), np.uint32, len(own)))
                size += piece.column("text").nbytes
                if size >= block_bytes:
                    yield pa.RecordBatch.from_pylist(list(pack_block(block, ids, texts, words, parts)), schema)
                    block, ids, texts, words, size = block + 1, [], [], _WordNumbers(), 0
        if ids:
            yield pa.RecordBatch.from_pylist(list(pack_block(block, ids, texts, words, parts)), schema)

    return docs.mapInArrow(run, BLOCK_SCHEMA)


def _encode_words(blocks: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replaces the words of each part by their ids. All blocks' lists of one part meet in one task.

    The rows with word numbers pass unchanged.
    """
    schema = arrow_schema(BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(tokenizer_path), {}
        for batch in batches:
            for k in range(batch.num_rows):
                if batch.column("part")[k].as_py() < 0:
                    yield batch.slice(k, 1)
                    continue
                row = batch.slice(k, 1).to_pylist()[0]
                own = zstandard.decompress(row["data"]).split(b" ")
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = [w for w in own if w not in known]
                found = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                known.update(zip(new, (np.array(e.ids, "<u4").tobytes() for e in found), strict=True))
                ids = [known[w] for w in own]
                row["counts"] = _squeezed(np.array([len(i) // 4 for i in ids]))
                row["data"] = _squeezed(np.frombuffer(b"".join(ids), "<u4"))
                yield pa.RecordBatch.from_pylist([row], schema)

    # Word numbers are spread by block, words by part.
    place = F.when(F.col("part") < 0, -1 - F.col("block")).otherwise(F.col("part"))
    return blocks.repartition(place).sortWithinPartitions("part").mapInArrow(run, BLOCK_SCHEMA)


class _WordIds:
    """The ids of a block's words, by stored word number."""

    def __init__(self, lists: dict[int, tuple[np.ndarray, np.ndarray]], parts: int):
        size = parts * max((len(counts) for counts, _ in lists.values()), default=0)
        self.lengths, self.starts, at = np.zeros(size, np.int64), np.zeros(size, np.int64), 0
        for part, (counts, ids) in lists.items():
            places = slice(part, part + parts * len(counts), parts)
            self.lengths[places] = counts
            self.starts[places] = at + np.cumsum(counts, dtype=np.int64) - counts
            at += len(ids)
        self.ids = np.concatenate([np.zeros(0, "<u4"), *(ids for _, ids in lists.values())])

    def of(self, words: np.ndarray) -> bytes:
        """The ids of some words in a row, as little-endian 32-bit integers."""
        out = []
        for k in range(0, len(words), RUN):
            own = self.lengths[words[k : k + RUN]]
            ends = np.cumsum(own)
            first = self.starts[words[k : k + RUN]] - ends + own
            out.append(self.ids[np.repeat(first, own) + np.arange(ends[-1])].tobytes())
        return b"".join(out)


def _documents(head: dict, words: _WordIds) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """The documents of a block with their ids, some at a time."""
    numbers, ends = _restored(head["data"]), np.cumsum(_restored(head["counts"]), dtype=np.int64)
    first, at = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, at + RUN, "right")))
        own = numbers[at : ends[last - 1]]
        cuts = 4 * np.r_[0, np.cumsum(words.lengths[own])][np.r_[at, ends[first:last]] - at]
        ids = words.of(own)
        yield head["doc_ids"][first:last], [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        first, at = last, int(ends[last - 1])


def _place_ids(blocks: DataFrame, parts: int, pieces: Broadcast | None) -> DataFrame:
    """Puts the ids in the places of the words. A block's rows arrive together, its word numbers first."""
    fields = "doc_id long, ids binary" + (", decoded string" if pieces else "")
    schema = arrow_schema(fields)

    def placed(head: dict, lists: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in _documents(head, _WordIds(lists, parts)):
            columns = [doc_ids, ids] + ([[_text_of(own, pieces.value) for own in ids]] if pieces else [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, lists = None, {}
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["part"] >= 0:
                    lists[row["part"]] = (_restored(row["counts"]), _restored(row["data"]))
                    continue
                if head:
                    yield from placed(head, lists)
                head, lists = row, {}
        if head:
            yield from placed(head, lists)

    return blocks.repartition("block").sortWithinPartitions("block", "part").mapInArrow(run, fields)


def _pieces(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """The piece of every id of the vocabulary. Its size doesn't depend on the data."""
    tokenizer = _tokenizer(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder of their own are supported")
    vocabulary = {i: piece.encode() for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return spark.sparkContext.broadcast([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)])


def _text_of(ids: bytes, pieces: list[bytes]) -> str:
    """The pieces of some ids, joined by spaces as tokenizers without a decoder do."""
    numbers = np.frombuffer(ids, "<u4")
    runs = (numbers[k : k + RUN].tolist() for k in range(0, len(numbers), RUN))
    return b" ".join(b" ".join(map(pieces.__getitem__, run)) for run in runs).decode()


def encode(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
    block_bytes: int = BLOCK_BYTES, parts: int = WORD_PARTS, decoded: bool = False,
) -> DataFrame:
    """(doc_id, ids) for every row: the ids of the whole text as little-endian 32-bit integers.

    With ``decoded``, the tasks that put the ids together decode them as well.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = _pieces(docs.sparkSession, tokenizer_path) if decoded else None
    return _place_ids(_encode_words(_split_blocks(source, block_bytes, parts), tokenizer_path), parts, pieces)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows with ``decoded``, the text of their ids."""
    pieces = _pieces(encoded.sparkSession, tokenizer_path)
    return with_computed(encoded, "ids", lambda ids: [[_text_of(own, pieces.value) for own in ids]], "decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its ids and of the text they decode to."""
    return encode(docs, tokenizer_path, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document.

    One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    return round_trip(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, n_tokens, ids, and the text that the ids decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(docs, path, decoded=True).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")
