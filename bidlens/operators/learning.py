"""Models learnt from the log with Spark's own learners: clicks, user segments and app recommendations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.workspace import materialize, run_dir

SEGMENTS, STARTS = 10, 6
FACTORS, APPS_SUGGESTED = 10, 10
USERS_AT_ONCE = 1024


# ---------------------------------------------------------------- clicks

@dataclass
class ClickModel:
    """Chance of a click from an event's tags. ``pipeline`` is None where clicks are certain or never come."""

    pipeline: PipelineModel | None
    share: float

    def weights(self, spark) -> DataFrame:
        """(tag, weight); the row without a tag holds the constant part b."""
        if self.pipeline is None:
            constant = float("inf") if self.share else float("-inf")
            return spark.createDataFrame([(None, constant)], "tag string, weight double")
        words, model = self.pipeline.stages
        rows = [(None, model.intercept), *zip(words.vocabulary, model.coefficients.toArray().tolist(), strict=True)]
        return spark.createDataFrame(rows, "tag string, weight double")

    def score(self, events: DataFrame) -> DataFrame:
        """The events with ``click_probability``."""
        if self.pipeline is None:
            return events.withColumn("click_probability", F.lit(self.share))
        chance = vector_to_array("probability")[1]
        return self.pipeline.transform(events).select(*events.columns, chance.alias("click_probability"))


def fit_click_model(exposures: DataFrame, tags: str = "tags", clicked: str = "clicked") -> ClickModel | None:
    """Logistic regression with one weight per tag, penalised by half the sum of squared weights.

    ``exposures`` should be a stored table. Without any row there is no model.
    """
    total, clicks = exposures.agg(F.count(F.lit(1)), F.count_if(clicked)).first()
    if not total:
        return None
    if clicks in (0, total):
        return ClickModel(None, float(clicks > 0))
    vocabulary = exposures.select(F.explode(tags)).distinct().count()
    words = CountVectorizer(inputCol=tags, outputCol="features", vocabSize=max(1, vocabulary), binary=True).fit(exposures)
    labelled = words.transform(exposures).select("features", F.col(clicked).cast("double").alias("label"))
    # The learner minimises the mean loss, so the penalty is divided by the number of rows too.
    learner = LogisticRegression(regParam=1 / total, standardization=False, maxIter=1000, tol=1e-10)
    return ClickModel(PipelineModel([words, learner.fit(labelled)]), clicks / total)


# ---------------------------------------------------------------- segments

_sparse_vector = F.udf(lambda size, entries: SparseVector(size, [(e.place, e.value) for e in entries]), VectorUDT(), useArrow=False)


def segment_users(profiles: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """(user_id, segment, distance) from profile rows (user_id, tag, weight).

    Profiles are scaled to length 1 and clustered from several starts; the
    division with the smallest squared distances stays. Distances are measured
    to the means of the final segments. ``profiles`` should be a stored table.
    """
    folder = run_dir(profiles.sparkSession, "user_segments")
    lengths = profiles.groupBy("user_id").agg(F.sqrt(F.sum(F.col("weight").cast("double") ** 2)).alias("length"))
    in_order = Window.orderBy("tag")
    tags = materialize(profiles.select("tag").distinct().withColumn("place", F.row_number().over(in_order) - 1), f"{folder}/tags")
    scaled = materialize(
        profiles.join(lengths, "user_id").join(tags, "tag").select("user_id", "place", (F.col("weight") / F.col("length")).alias("value")),
        f"{folder}/scaled",
    )
    entries = F.array_sort(F.collect_list(F.struct("place", "value")))
    users = materialize(scaled.groupBy("user_id").agg(entries.alias("entries")), f"{folder}/users")
    # Equal profiles may differ in their last digits.
    shape = F.transform("entries", lambda e: F.struct(e["place"], F.round(e["value"], 12)))
    if users.select(shape).distinct().limit(segments + 1).count() <= segments:
        own = users.select("user_id", F.dense_rank().over(Window.orderBy(shape)).alias("segment"))
        return own.withColumn("distance", F.lit(0.0))

    vectors = users.select("user_id", _sparse_vector(F.lit(tags.count()), "entries").alias("features")).persist()
    found = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6).fit(vectors) for seed in range(starts)]
    best = min(found, key=lambda model: model.summary.trainingCost)
    division = materialize(best.transform(vectors).select("user_id", (F.col("prediction") + 1).alias("segment")), f"{folder}/division")
    vectors.unpersist()

    sizes = division.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    means = (
        scaled.join(division, "user_id").groupBy("segment", "place").agg(F.sum("value").alias("total"))
        .join(sizes, "segment").select("segment", "place", (F.col("total") / F.col("users")).alias("mean"))
    )
    means = materialize(means, f"{folder}/means")
    squares = means.groupBy("segment").agg(F.sum(F.col("mean") ** 2).alias("square"))
    products = scaled.join(division, "user_id").join(means, ["segment", "place"]).groupBy("user_id", "segment").agg(
        F.sum(F.col("value") * F.col("mean")).alias("product")
    )
    # Users have length 1.
    distance = F.sqrt(F.greatest(1 + F.col("square") - 2 * F.col("product"), F.lit(0.0)))
    return products.join(squares, "segment").select("user_id", "segment", distance.alias("distance"))


# ---------------------------------------------------------------- recommendations

def _numbered(values: DataFrame, column: str, path: str) -> DataFrame:
    """The distinct values with numbers from 0 without gaps, which the learner needs. Sorted and numbered in parts."""
    parts = materialize(
        values.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column).withColumn("_id", F.monotonically_increasing_id()),
        path,
    ).withColumn("_part", F.shiftright("_id", 33))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_start"))
    number = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return parts.join(starts, "_part").select(column, number.cast("int").alias(f"{column}_number"))


def largest(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of each row's ``count`` largest scores, largest first, the first of equals first. Sorts no others."""
    rest = scores.shape[1] - count
    if rest <= 0:
        return np.argsort(-scores, 1, kind="stable")
    least = np.partition(scores, rest, 1)[:, rest]
    order = np.empty((len(scores), count), int)
    for places, row, bound in zip(order, scores, least, strict=True):
        near = np.flatnonzero(row >= bound)
        places[:] = near[np.argsort(-row[near], kind="stable")[:count]]
    return order


@dataclass
class AppTaste:
    """Vectors of users (user_id, vector, used: the numbers of their apps) and apps (appid, appid_number, vector)."""

    users: DataFrame
    apps: DataFrame

    def recommend(self, count: int = APPS_SUGGESTED) -> DataFrame:
        """(user_id, vector, apps, scores): for each user the apps not used yet with the largest products."""
        apps = self.apps.select("appid", "appid_number", "vector").toPandas()
        names, numbers = apps["appid"].to_numpy(), apps["appid_number"].to_numpy()
        place = np.full(int(numbers.max()) + 1, -1) if len(apps) else np.zeros(0, int)
        place[numbers] = np.arange(len(apps))
        factors = np.array(apps["vector"].tolist(), float).reshape(len(apps), -1)
        shared = self.users.sparkSession.sparkContext.broadcast((names, place, factors))

        def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, place, factors = shared.value
            for frame in frames:
                for at in range(0, len(frame), USERS_AT_ONCE):
                    part = frame.iloc[at : at + USERS_AT_ONCE]
                    scores = np.array(part["vector"].tolist(), float) @ factors.T
                    for row, used in zip(scores, part["used"], strict=True):
                        row[place[np.asarray(used)]] = -np.inf
                    order = largest(scores, count)
                    top = np.take_along_axis(scores, order, 1)
                    yield pd.DataFrame({
                        "user_id": part["user_id"], "vector": part["vector"],
                        "apps": [names[o[np.isfinite(s)]].tolist() for o, s in zip(order, top, strict=True)],
                        "scores": [s[np.isfinite(s)].tolist() for s in top],
                    })

        return self.users.mapInPandas(best, "user_id string, vector array<double>, apps array<string>, scores array<double>")


def _app_vectors(rated: DataFrame, users: DataFrame, factors: int, penalty: float) -> DataFrame:
    """(appid, appid_number, vector): the vectors that suit the users' vectors best.

    They solve one small linear system per app, whose sums Spark adds up.
    """
    x = [F.col("vector")[i] for i in range(factors)]
    pairs = [(i, j) for i in range(factors) for j in range(i, factors)]
    everyone = users.agg(*[F.sum(x[i] * x[j]) for i, j in pairs]).first()
    sums = rated.join(users.select("user_id", "vector"), "user_id").groupBy("appid", "appid_number").agg(
        F.count(F.lit(1)).alias("users"), F.array(*[F.sum(F.col("n") * x[i] * x[j]) for i, j in pairs]).alias("squares"),
        F.array(*[F.sum((1 + F.col("n")) * v) for v in x]).alias("wanted"),
    )
    upper = tuple(np.array(pairs).T)
    base = np.array([v or 0.0 for v in everyone], float)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            system = np.zeros((len(frame), factors, factors))
            for row, squares, count in zip(system, frame["squares"], frame["users"], strict=True):
                row[upper] = base + squares
                row += np.triu(row, 1).T + penalty * count * np.eye(factors)
            wanted = np.array(frame["wanted"].tolist(), float).reshape(len(frame), factors, 1)
            yield frame[["appid", "appid_number"]].assign(vector=list(np.linalg.solve(system, wanted)[..., 0]))

    return sums.mapInPandas(solve, "appid string, appid_number int, vector array<double>")


def fit_app_taste(visits: DataFrame, factors: int = FACTORS, penalty: float = 0.1, rounds: int = 25) -> AppTaste:
    """Factorises which users use which apps, from (user_id, appid, n). Unused pairs count as weak dislike.

    ``visits`` should be a stored table. The apps' vectors are sent to every
    task later, so their number must stay within what a task can hold.
    """
    folder = run_dir(visits.sparkSession, "app_taste")
    users, apps = _numbered(visits, "user_id", f"{folder}/user_ids"), _numbered(visits, "appid", f"{folder}/app_ids")
    rated = materialize(visits.join(users, "user_id").join(apps, "appid"), f"{folder}/visits")
    learner = ALS(
        rank=factors, maxIter=rounds, regParam=penalty, implicitPrefs=True, alpha=1.0, seed=7, checkpointInterval=5,
        userCol="user_id_number", itemCol="appid_number", ratingCol="n",
    )
    model = learner.fit(rated)
    vector = F.col("features").cast("array<double>").alias("vector")
    used = rated.groupBy("user_id_number", "user_id").agg(F.collect_set("appid_number").alias("used"))
    of_users = used.join(model.userFactors.select(F.col("id").alias("user_id_number"), vector), "user_id_number").select("user_id", "vector", "used")
    stored = materialize(of_users, f"{folder}/users")
    return AppTaste(stored, materialize(_app_vectors(rated, stored, factors, penalty), f"{folder}/apps"))
