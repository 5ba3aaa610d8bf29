"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text becomes symbols, at first its characters. An agenda holds the adjacent
pairs that spell a piece of the vocabulary, ordered by the piece's score, the
leftmost first among equals. The best pair is joined and its neighbours enter
the agenda anew, until no pair is left.

No piece of such a vocabulary has a space after another character, so a text
may be cut before its spaces, and each distinct word is encoded once by a
Python worker. Words of a few characters are encoded many at once: every round
takes the first entry of each word's agenda. Longer ones, such as text without
spaces, have an agenda of their own in a heap.

Every new word of an Arrow batch is also encoded by the sentencepiece library.
``agrees`` tells whether all words of a text gave the same ids there.

Defined results: null and empty texts have no ids and decode to the empty
text. Repeated rows each get a result. Ids that don't spell UTF-8 decode to
replacement characters.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, slices, text_bytes, with_computed
from bidlens.sources.tables import read_table

# How the vocabulary writes a space.
SPACE = "▁"
# Symbols from here on are characters that are no piece; the rest is the code point.
CHARACTERS = 1 << 20
NO_PAIR = np.iinfo(np.int32).max
# Words of more characters get an agenda of their own.
LONG_WORD = 24
REMEMBERED_WORDS = 400_000


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


class PieceEncoder:
    """Ids of whole texts under a SentencePiece model of merge type with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        ids = range(lib.get_piece_size())
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i) for i in ids]
        self.pieces = {lib.id_to_piece(i): i for i in ids if not special[i]}
        self.byte_ids = np.array([i for i in ids if lib.is_byte(i)])
        longer = [p for p in self.pieces if len(p) > 1]
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in longer):
            raise ValueError("only models with byte fallback and spaces at the start of pieces are supported")
        if lib.normalize("ａ  b") != f"{SPACE}ａ{SPACE}{SPACE}b":
            raise ValueError("only models that leave texts as they are and put a space before them are supported")

        self.symbol_of = np.arange(0x110000, dtype=np.int32) + CHARACTERS
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self._list_pairs(longer)
        # ASCII characters that no longer piece holds stand alone: they never join another character.
        self.alone = "".join(chr(c) for c in range(128) if chr(c) not in set("".join(longer)) | {" "})
        if not self.alone:
            raise ValueError("only models with a character that is in no longer piece are supported")
        self.words = re.compile(b"[%b]| *[^ %b]+| +" % ((re.escape(self.alone).encode(),) * 2))

        # What each id spells; special pieces spell nothing.
        spelled = [b"" if special[i] else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids.tolist()):
            spelled[i] = bytes([byte])
        self.spelled = pa.array(spelled, pa.binary())
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.agreed = np.zeros(0, bool)

    def _symbol(self, part: str) -> int | None:
        return int(self.symbol_of[ord(part)]) if len(part) == 1 else self.pieces.get(part)

    def _list_pairs(self, longer: list[str]) -> None:
        """Every pair of symbols that spells a piece: its key, the piece, and the rank of the piece's score."""
        scores = np.array([self.library.get_score(self.pieces[p]) for p in longer])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self.pairs = {}
        for piece, rank in zip(longer, ranks, strict=True):
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = (rank, self.pieces[piece])
        keys = np.array(sorted(self.pairs), np.int64)
        found = np.array([self.pairs[k] for k in keys.tolist()], np.int32).reshape(-1, 2)
        # A last entry that no pair has, for keys beyond the end.
        self.pair_keys = np.append(keys, -1)
        self.pair_ranks, self.pair_pieces = np.append(found[:, 0], NO_PAIR), np.append(found[:, 1], -1)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; NO_PAIR where a pair spells no piece."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR), self.pair_pieces[at]

    def _join_many(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joins the symbols of many words of one length, a row each. Returns the rows, padded, and their lengths."""
        count, width = symbols.shape
        out, lengths = np.zeros((count, width), np.int32), np.ones(count, np.int64)
        rows, symbols = np.arange(count), symbols.copy()
        ranks, pieces = self._look_up(symbols[:, :-1], symbols[:, 1:])
        while width > 1 and len(rows):
            each, best = np.arange(len(rows)), ranks.argmin(1)
            open_ = ranks[each, best] != NO_PAIR
            if not open_.all():
                out[rows[~open_], :width], lengths[rows[~open_]] = symbols[~open_], width
                rows, symbols, ranks, pieces, best = (x[open_] for x in (rows, symbols, ranks, pieces, best))
                each = np.arange(len(rows))
            symbols[each, best] = pieces[each, best]
            column, at = np.arange(width - 1), best[:, None]
            symbols = np.take_along_axis(symbols, column + (column > at), 1)
            width -= 1
            later = column[:-1] + (column[:-1] >= at)
            ranks, pieces = np.take_along_axis(ranks, later, 1), np.take_along_axis(pieces, later, 1)
            for side in (best - 1, best):
                near = np.flatnonzero((side >= 0) & (side < width - 1))
                pair = side[near]
                ranks[near, pair], pieces[near, pair] = self._look_up(symbols[near, pair], symbols[near, pair + 1])
        out[rows, :width], lengths[rows] = symbols, width
        return out, lengths

    def _join_one(self, symbols: list[int]) -> list[int]:
        """Joins the symbols of one word of any length."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def enter(left: int) -> None:
            right = after[left] if left >= 0 else len(symbols)
            if right < len(symbols) and (found := self.pairs.get(symbols[left] << 32 | symbols[right])):
                heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right], found[1]))

        for place in range(len(symbols) - 1):
            enter(place)
        while agenda:
            _, left, first, second, piece = heapq.heappop(agenda)
            right = after[left]
            # Entries whose symbols have been joined with others since are out of date.
            if symbols[left] != first or right >= len(symbols) or symbols[right] != second:
                continue
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            enter(before[left])
            enter(left)
        return [s for s in symbols if s >= 0]

    def _with_bytes(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spells characters that are no piece by their bytes."""
        unknown = np.flatnonzero(symbols >= CHARACTERS)
        if not len(unknown):
            return symbols, lengths
        spelled = [self.byte_ids[list(chr(c).encode())] for c in (symbols[unknown] - CHARACTERS).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = [len(s) for s in spelled]
        out = np.repeat(symbols, sizes)
        out[np.repeat(symbols >= CHARACTERS, sizes)] = np.concatenate(spelled)
        ends = np.cumsum(sizes)[np.cumsum(lengths) - 1]
        return out, np.diff(ends, prepend=0)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has. Words are not empty and write spaces as the model does."""
        sizes = np.array([len(w) for w in words])
        found, lengths = [np.zeros(0, np.int32)] * len(words), np.zeros(len(words), np.int64)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            points = np.frombuffer("".join([words[i] for i in own.tolist()]).encode("utf-32-le"), "<u4").reshape(-1, size)
            symbols = self.symbol_of[points]
            if size > LONG_WORD:
                for i, row in zip(own.tolist(), symbols.tolist(), strict=True):
                    found[i] = np.array(self._join_one(row), np.int32)
                    lengths[i] = len(found[i])
                continue
            joined, lengths[own] = self._join_many(symbols)
            for i, row, n in zip(own.tolist(), joined, lengths[own].tolist(), strict=True):
                found[i] = row[:n]
        return self._with_bytes(np.concatenate(found), lengths)

    def _agreement(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which words the library encodes alike, behind a character that joins none of theirs."""
        lead = self.library.encode(self.alone[0])
        theirs = self.library.encode([self.alone[0] + w for w in words], num_threads=1)
        own, ends = ids.tolist(), np.cumsum(lengths).tolist()
        return np.array([lead + own[a:b] == other for a, b, other in zip([0, *ends], ends, theirs, strict=False)], bool)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in a row, how many each has, and whether the library agrees on each."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        known, before = self.known, len(self.known)
        space = SPACE.encode()
        cut = [self.words.findall(b" " + t.replace(space, b" ")) if t else [] for t in texts]
        counts = np.array([len(c) for c in cut], np.int64)
        numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        if len(known) > before:
            new = [w.decode().replace(" ", SPACE) for w in list(known)[before:]]
            ids, lengths = self.encode_words(new)
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.agreed = np.concatenate([self.agreed, self._agreement(new, ids, lengths)])
        lengths = (self.starts[1:] - self.starts[:-1])[numbers]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        text_ends = np.cumsum(counts)
        sums = np.diff(np.append(0, ends)[text_ends], prepend=0)
        wrong = np.append(0, np.cumsum(~self.agreed[numbers]))[text_ends]
        return ids, sums, np.diff(wrong, prepend=0) == 0

    def decode(self, ids: pa.Array, counts: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space that the encoder puts before a text."""
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.spelled.take(ids)), b"")
        return [t[t[:1] == b" " :].decode(errors="replace") for t in joined.to_pylist()]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file; a Python worker keeps it, and what it remembers, between tasks."""
    return PieceEncoder(path)


def encode(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """(doc_id, ids, agrees) for every row; with ``decoded`` also the text that the ids decode to."""
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    fields = "doc_id long, ids array<int>, agrees boolean" + (", decoded string" if decoded else "")
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts, agrees = encoder(text_bytes(part, "text"))
                flat = pa.array(ids, pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), flat)
                columns = [part.column("doc_id"), lists, pa.array(agrees)]
                if decoded:
                    columns.append(pa.array(encoder.decode(flat, counts), pa.string()))
                yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return source.mapInArrow(run, fields)


def decode(encoded: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """The rows with ``decoded``, the text of their ids. Null ids decode to the empty text."""
    # Packed as bytes, so that the rows' other columns may have any type.
    packed = encoded.withColumn("_ids", F.concat_ws(" ", F.col(ids_column).cast("array<string>")))

    def texts(rows: list[bytes]) -> list[list[str]]:
        runs = [np.array(r.split(), np.int32) for r in rows]
        flat = np.concatenate([np.zeros(0, np.int32), *runs])
        return [piece_encoder(model_path).decode(pa.array(flat), np.array([len(r) for r in runs], np.int64))]

    return with_computed(packed, "_ids", texts, "decoded string", keep=encoded.columns)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document into pieces and decodes the ids again.

    One row per document: doc_id, n_tokens, ids_sha256 (of the ids as decimal
    numbers joined by commas), decoded_sha256, agrees.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode(read_table(spark, data_dir, "documents"), model, decoded=True)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees",
    )
