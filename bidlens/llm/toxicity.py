"""Toxicity scores from a non-negative positive-unlabelled classifier.

Only texts confirmed as toxic are trusted as labels; every other training text
counts as unlabelled, since unreported insults are common. A linear model over
words and word beginnings is fitted with the class-prior-corrected risk of
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(NeurIPS 2017): unlabelled texts stand for the whole mix, the known share of
toxic texts is taken out of their loss, and the remainder is kept from going
below zero. Word beginnings let the model recognise unseen inflections.

Fitting happens on two bounded samples, of confirmed toxic texts and of the
others (``max_rows`` each), so rare toxic texts are not lost. The share of toxic
texts among the unlabelled ones is estimated from the samples, after Elkan and
Noto, "Learning Classifiers from Only Positive and Unlabeled Data" (KDD 2008).
Scoring reads every whole text once, in the tasks, without a shuffle.

Defined results: a null text is scored as an empty one; an empty text gets the
score of a text without any known sign. Without a single confirmed toxic text
every score is 0. Repeated rows are scored alike, each on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema, slices, text_bytes, with_computed
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

TRAINING_ROWS = 12_000
PREFIX_BYTES = (4, 5, 6)
MIN_TEXTS = 5
TRAINING_SIGNS = 20_000
HELD_OUT_MODULUS = 5

# Lower-cases ASCII letters and turns ASCII punctuation and white space into spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def text_words(text: bytes) -> set[bytes]:
    """The distinct lower-cased words of a text."""
    return set(text.translate(_FOLD).split())


def word_signs(word: bytes) -> set[bytes]:
    """A word's features: the word itself (marked by a trailing space) and its beginnings."""
    return {word + b" "} | {word[:n] for n in PREFIX_BYTES if len(word) >= n}


@dataclass
class ToxicityModel:
    """Weight per sign, and the score (in log-odds) of a text without signs."""

    weights: dict[bytes, float]
    bias: float

    def scorer(self):
        """A function from texts to scores; remembers the signs of words it has met."""
        known: dict[bytes, tuple[bytes, ...]] = {}

        def signs(word: bytes) -> tuple[bytes, ...]:
            found = known.get(word)
            if found is None:
                if len(known) > 200_000:
                    known.clear()
                found = known[word] = tuple(s for s in word_signs(word) if s in self.weights)
            return found

        def score(texts: list[bytes]) -> np.ndarray:
            sums = np.empty(len(texts))
            for i, text in enumerate(texts):
                present = {s for word in text_words(text) for s in signs(word)}
                sums[i] = self.bias + sum(self.weights[s] for s in sorted(present))
            return np.where(np.isneginf(sums), 0.0, 1 / (1 + np.exp(-np.clip(sums, -500, 500))))

        return score


def fit_non_negative_pu(
    rows: np.ndarray, columns: np.ndarray, n_columns: int, positive: np.ndarray, prior: float, steps: int = 300, l2: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model under the non-negative positive-unlabelled risk.

    ``rows`` and ``columns`` list the features present in each text. Texts that
    are not ``positive`` are unlabelled; ``prior`` is the toxic share among them.
    The penalty on weights follows it, or rare toxic texts could not outweigh it.
    """
    n = len(positive)
    p = positive / max(1, positive.sum())
    u = ~positive / max(1, (~positive).sum())
    w, b = np.zeros(n_columns + 1), np.log(prior / (1 - prior))
    w[-1] = b
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[columns], n) + w[-1]
        toxic = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        as_clean = np.logaddexp(0, z)
        clean_risk = u @ as_clean - prior * (p @ as_clean)
        slope_clean = (u - prior * p) * toxic
        # Below zero the clean risk is only overfitting: step back out of it instead of following it.
        slope = prior * p * (toxic - 1) + slope_clean if clean_risk >= 0 else -slope_clean
        gradient = np.append(np.bincount(columns, slope[rows], n_columns) + l2 * prior * w[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def toxic_share(rows: np.ndarray, columns: np.ndarray, n_columns: int, positive: np.ndarray) -> float:
    """The estimated share of toxic texts among the unlabelled ones.

    A plain classifier learns to tell confirmed from unlabelled texts. Where it
    is surest, hardly a text is clean, so the rates at which unlabelled and
    confirmed texts lie there differ by that share. Each half of the texts is
    judged by the other half's model.
    """
    half = np.where(positive, np.cumsum(positive), np.cumsum(~positive)) % 2 == 0
    odds = np.zeros(len(positive))
    for own in (half, ~half):
        weight = np.where(positive, 1 / max(1, (positive & own).sum()), 1 / max(1, (~positive & own).sum())) * own / 2
        w, b = np.zeros(n_columns), 0.0
        first, second = np.zeros(n_columns + 1), np.zeros(n_columns + 1)
        for step in range(1, 301):
            z = np.bincount(rows, w[columns], len(positive)) + b
            slope = weight * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - positive)
            gradient = np.append(np.bincount(columns, slope[rows], n_columns) + 1e-4 * w, slope.sum())
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
            move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            w, b = w - move[:-1], b - move[-1]
        z = np.bincount(rows, w[columns], len(positive)) + b
        odds[~own] = z[~own]
    level = np.median(odds[positive])
    return float((odds[~positive] >= level).mean() / (odds[positive] >= level).mean()) if (~positive).any() else 1.0


def _sampled_texts(docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str) -> DataFrame:
    """(key, toxic, text) of the training texts, stored. Of rows that share an id, the smallest text counts."""
    ids = docs.where(F.col(id_column).isNotNull()).select(id_column)
    confirmed = labels.where("toxic = 1").select(id_column).distinct()

    def sample(found: DataFrame, toxic: bool) -> DataFrame:
        # At most max_rows ids, so sending them to every task is safe at any corpus size.
        chosen = found.distinct().orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
        texts = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
        return texts.groupBy(F.col(id_column).cast("string").alias("key")).agg(F.lit(toxic).alias("toxic"), F.min(text_column).alias("text"))

    texts = sample(ids.join(confirmed, id_column, "left_semi"), True).unionByName(sample(ids.join(confirmed, id_column, "left_anti"), False))
    return materialize(texts, f"{run_dir(docs.sparkSession, 'toxicity')}/texts")


def _text_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bool], list[str], list[set[bytes]]]]:
    """Whether each text is toxic, its key, and its signs, some texts at a time."""
    of_word: dict[bytes, set[bytes]] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            if len(of_word) > 200_000:
                of_word.clear()
            signs = []
            for text in text_bytes(part, "text"):
                words = text_words(text)
                of_word.update((w, word_signs(w)) for w in words if w not in of_word)
                signs.append(set().union(*map(of_word.__getitem__, words)))
            yield part.column("toxic").to_pylist(), part.column("key").to_pylist(), signs


def _telling_signs(texts: DataFrame, n_toxic: int, n_other: int, most: int) -> list[bytes]:
    """Signs that toxic texts hold at least twice as often as others, by more than chance (three standard errors)."""
    fields = "sign binary, texts long, toxic long"
    schema = arrow_schema(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, _, signs in _text_signs(batches):
            in_texts = Counter(chain.from_iterable(signs))
            in_toxic = Counter(chain.from_iterable(compress(signs, toxic)))
            columns = list(in_texts), list(in_texts.values()), [in_toxic[s] for s in in_texts]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    counts = texts.mapInArrow(count, fields).groupBy("sign").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    own, other = F.col("toxic") / n_toxic, (F.col("texts") - F.col("toxic")) / n_other
    least = min(MIN_TEXTS, (n_toxic + n_other) // 10 + 1)
    telling = (F.col("texts") >= least) & (own > 2 * other + 3 * F.sqrt((other + 1 / n_other) / n_toxic))
    found = counts.where(telling).orderBy((2 * other - own), "sign").limit(most)
    return [bytes(row.sign) for row in found.select("sign").collect()]


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_signs: int = TRAINING_SIGNS,
    id_column: str = "doc_id", text_column: str = "text",
) -> ToxicityModel:
    """Fits the classifier on at most ``max_rows`` confirmed toxic and as many other documents, chosen by a hash of their id.

    Labels other than toxic are not read: such documents count as unlabelled,
    like those without a label. The model has at most ``max_signs`` features,
    those that tell toxic texts best. The tasks look for them and turn the
    texts into their numbers; the driver gets nothing else.
    """
    texts = _sampled_texts(docs, labels, max_rows, id_column, text_column)
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return ToxicityModel({}, -np.inf)
    signs = _telling_signs(texts, sizes[True], max(1, sizes.get(False, 0)), max_signs)
    place = {s: k for k, s in enumerate(signs)}
    fields = "toxic boolean, key string, signs array<int>"
    schema = arrow_schema(fields)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, keys, found in _text_signs(batches):
            own = [sorted(place[s] for s in f if s in place) for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((toxic, keys, own), schema.types, strict=True)], schema=schema)

    found = texts.mapInArrow(number, fields).toArrow().sort_by("key").combine_chunks()
    positive = found["toxic"].to_numpy()
    rows = np.repeat(np.arange(len(positive)), pc.list_value_length(found["signs"]).to_numpy())
    features = rows, pc.list_flatten(found["signs"]).to_numpy(), len(place), positive
    # None among n texts still allows for a share of about 1 / n.
    prior = min(max(toxic_share(*features), 1 / (sizes.get(False, 0) + 1)), 0.95)
    weights, bias = fit_non_negative_pu(*features, prior)
    return ToxicityModel({s: float(weights[k]) for s, k in place.items()}, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text", keep: list[str] | None = None, score_column: str = "score"
) -> DataFrame:
    """The documents with a column ``score``: the model's probability that the whole text is toxic."""

    scorer: list = []

    def compute(texts: list[bytes]) -> list[list]:
        if not scorer:
            scorer.append(model.scorer())
        return [scorer[0](texts).tolist()]

    return with_computed(docs, text_column, compute, f"`{score_column}` double", keep)


def held_out(id_column: str = "doc_id"):
    """True for the fifth of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % HELD_OUT_MODULUS == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of documents that are not held out.

    One row per document: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5 on).
    """
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()), read_table(spark, data_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier does not judge toxic, with their columns unchanged."""
    model = train(docs.where(~held_out()), read_table(spark, data_dir, "labels").where(~held_out()))
    # Longer than any column's name, so that it replaces none.
    name = "score" + "_" * max(map(len, docs.columns))
    return score_toxicity(docs, model, score_column=name).where(F.col(name) < 0.5).select(*docs.columns)
