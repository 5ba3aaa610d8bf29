"""The learnt reports against plain numpy and brute force."""

from __future__ import annotations

import itertools
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from bidlens.operators import learning, patterns
from bidlens.plans import learning as jobs
from bidlens.plans import profiles


def test_click_chances_are_the_penalised_optimum(spark, sf001, out_dir):
    got = jobs.click_probability(spark, sf001, f"{out_dir}/model").collect()
    rows = spark.read.parquet(f"{out_dir}/model/exposures").collect()
    assert Counter((r.sessionid, r.clicked) for r in got) == Counter((r.sessionid, r.clicked) for r in rows)
    place = {t: i for i, t in enumerate(sorted({t for r in rows for t in r.tags}))}
    x, y = np.zeros((len(rows), len(place) + 1)), np.array([r.clicked for r in rows], float)
    x[:, -1] = 1
    for i, r in enumerate(rows):
        x[i, [place[t] for t in r.tags]] = 1
    penalty = np.r_[np.ones(len(place)), 0]
    w = np.zeros(len(place) + 1)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    p = 1 / (1 + np.exp(-x @ w))
    assert np.allclose(sorted(r.click_probability for r in got), sorted(p), rtol=0.005)
    stored = {r.tag: r.weight for r in spark.read.parquet(f"{out_dir}/model/weights").collect()}
    assert np.allclose([stored[t] for t in place] + [stored[None]], w, atol=0.01)


@pytest.mark.parametrize("clicks", [0, 4])
def test_clicks_that_are_certain(spark, clicks):
    exposures = spark.createDataFrame([(["a"], i < clicks) for i in range(4)], "tags array<string>, clicked boolean")
    model = learning.fit_click_model(exposures)
    assert {r.click_probability for r in model.score(exposures).collect()} == {clicks / 4}
    assert learning.fit_click_model(exposures.limit(0)) is None


def squared_distances(vectors: np.ndarray, division: np.ndarray, segments: int) -> np.ndarray:
    means = np.array([vectors[division == s].mean(0) if (division == s).any() else np.full(vectors.shape[1], 9.0) for s in range(segments)])
    return ((vectors**2).sum(1)[:, None] - 2 * vectors @ means.T + (means**2).sum(1)).clip(0)


def test_segments_are_as_tight_as_many_starts_find(spark, sf001):
    weights = profiles.identified_profile_counts(spark, sf001).collect()
    users = {u: i for i, u in enumerate(sorted({r.user_id for r in weights}))}
    tags = {t: i for i, t in enumerate(sorted({r.tag for r in weights}))}
    vectors = np.zeros((len(users), len(tags)))
    for r in weights:
        vectors[users[r.user_id], tags[r.tag]] = r.weight
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = jobs.user_segments(spark, sf001).collect()
    assert sorted(r.user_id for r in got) == sorted(users)
    division, distance = np.zeros(len(users), int), np.zeros(len(users))
    for r in got:
        division[users[r.user_id]], distance[users[r.user_id]] = r.segment - 1, r.distance
    to_all = squared_distances(vectors, division, 10)
    own = to_all[np.arange(len(users)), division]
    assert np.allclose(distance, np.sqrt(own), atol=1e-6)
    assert (own > to_all.min(1) + 1e-9).mean() <= 0.01

    best, rng = np.inf, np.random.default_rng(0)
    for _ in range(30):
        other = squared_distances(vectors, np.r_[np.arange(10), np.full(len(users) - 10, 10)][rng.permutation(len(users))], 10).argmin(1)
        for _ in range(60):
            other = squared_distances(vectors, other, 10).argmin(1)
        best = min(best, squared_distances(vectors, other, 10).min(1).sum())
    assert own.sum() <= 1.05 * best


def test_few_different_profiles_are_segments_of_their_own(spark, out_dir):
    rows = [(f"u{i}", tag, (i % 3 + 1) * (i + 1)) for i in range(12) for tag in ("a", f"t{i % 3}")]
    spark.createDataFrame(rows, "user_id string, tag string, weight long").write.parquet(f"{out_dir}/profiles")
    got = learning.segment_users(spark.read.parquet(f"{out_dir}/profiles")).collect()
    assert {(int(r.user_id[1:]) % 3, r.segment, r.distance) for r in got} == {(k, s, 0.0) for k, s in {(int(r.user_id[1:]) % 3, r.segment) for r in got}}
    assert len({r.segment for r in got}) == 3


def test_recommended_apps_suit_vectors_near_the_smallest_loss(spark, sf001):
    got = jobs.app_recommendations(spark, sf001).collect()
    log = spark.read.parquet(f"{sf001}/ad_events.parquet")
    visits = defaultdict(Counter)
    users = jobs.identity.with_user(jobs.filter_has_app(jobs.identity.filter_identified(log)))
    for r in users.select("user_id", "appid").collect():
        visits[r.user_id][r.appid] += 1
    apps = sorted({a for own in visits.values() for a in own})
    counts = np.array([[visits[r.user_id][a] for a in apps] for r in got], float)
    assert sorted(visits) == sorted(r.user_id for r in got)

    def suited(other: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The vectors of each column of n that suit the vectors of its rows best."""
        gram, out = other.T @ other, np.zeros((n.shape[1], other.shape[1]))
        for j in range(n.shape[1]):
            seen = n[:, j] > 0
            side = other[seen]
            out[j] = np.linalg.solve(gram + (side.T * n[seen, j]) @ side + 0.1 * seen.sum() * np.eye(other.shape[1]), side.T @ (1 + n[seen, j]))
        return out

    def loss(x: np.ndarray, y: np.ndarray) -> float:
        used = counts > 0
        return (((1 + counts) * (used - x @ y.T) ** 2).sum() + 0.1 * ((used.sum(1) * (x**2).sum(1)).sum() + (used.sum(0) * (y**2).sum(1)).sum()))

    x = np.array([r.vector for r in got])
    y = suited(x, counts)
    least = np.inf
    for seed in range(2):
        b = np.random.default_rng(seed).normal(size=(len(apps), 10)) / 3
        for _ in range(25):
            a = suited(b, counts.T)
            b = suited(a, counts)
        least = min(least, loss(a, b))
    assert loss(x, y) <= 1.03 * least
    scores = np.where(counts > 0, -np.inf, x @ y.T)
    for r, own in zip(got, scores, strict=True):
        assert len(r.apps) == len(set(r.apps)) == 10
        assert np.allclose([own[apps.index(a)] for a in r.apps], r.scores, atol=0.01)
        assert np.allclose(r.scores, np.sort(own)[::-1][:10], atol=0.01)


def test_keyword_sets_equal_brute_force(spark):
    rng = random.Random(2)
    baskets = [sorted(set(rng.choices("abcdefg", weights=[9, 7, 5, 3, 2, 1, 1], k=4)) | ({"x", "y"} if i % 4 == 0 else set())) for i in range(700)]
    occurs = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))
    frequent = {s: n for s, n in occurs.items() if n >= 7}
    want = {s: n for s, n in frequent.items() if not any(n == m and set(s) < set(t) for t, m in frequent.items())}
    got = patterns.closed_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>")).collect()
    assert {tuple(r["items"]): r.event_count for r in got} == want
    for r in got:
        assert math.isclose(r.lift, (r.event_count / 700) / math.prod(occurs[(i,)] / 700 for i in r["items"]), rel_tol=1e-9)


def test_audience_overlap_is_near_the_exact_counts(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_events.parquet").where("requestmode = 2 and iseffective = 1 and advertisersid is not null")
    users = jobs.identity.with_user(jobs.identity.filter_identified(log))
    audience = defaultdict(set)
    for r in users.select("advertisersid", "user_id").collect():
        audience[r.advertisersid].add(r.user_id)
    got = jobs.audience_overlap(spark, sf001).collect()
    assert len(got) == math.comb(len(audience), 2)
    for r in got:
        a, b = audience[r.advertiser_a], audience[r.advertiser_b]
        assert r.advertiser_a < r.advertiser_b
        assert abs(r.approx_either - len(a | b)) <= 0.05 * len(a | b)
        assert abs(r.approx_both - len(a & b)) <= 0.05 * len(a | b)


def test_summaries_of_two_days_merge(spark):
    days = [spark.createDataFrame([(g, f"u{u}") for g in (1, 2) for u in range(start, start + 60 * g)], "g int, user_id string") for start in (0, 50)]
    merged = patterns.merge_sketches(*[patterns.audience_sketches(d, "g") for d in days], "g")
    (row,) = patterns.audience_overlap(merged, "g").collect()
    assert tuple(row) == (1, 2, 110.0, 170.0)


def test_levels_equal_a_full_search():
    rng = np.random.default_rng(6)
    for case in range(30):
        everyone = rng.integers(1, 300, 60)
        share = np.repeat(rng.choice([0.02, 0.2, 0.5], 4), 15) if case % 3 else np.full(60, 0.1)
        own = rng.binomial(everyone, share)
        k, n = np.r_[0, np.cumsum(own)], np.r_[0, np.cumsum(everyone)]
        cost = lambda a, b: 30 - (2 * (k[b] - k[a]) * math.log((k[b] - k[a]) / (n[b] - n[a])) if k[b] > k[a] else 0)
        best = [0.0]
        for end in range(1, 61):
            best.append(min(best[s] + cost(s, end) for s in range(end)))
        starts = patterns.split_levels(own, everyone)
        assert math.isclose(sum(cost(a, b) for a, b in zip(starts, [*starts[1:], 60], strict=True)), best[-1])
        if case % 3 == 0:
            assert starts == [0]


def test_planted_shift_is_found(spark):
    hours = [f"2026-03-{d:02} {h:02}:00:00" for d in range(1, 5) for h in range(24)]
    rows = [(None, h, 1000) for h in hours] + [("steady", h, 50) for h in hours] + [("launched", h, 100) for h in hours[40:]]
    got = patterns.level_shifts(spark.createDataFrame(rows, "appid string, event_hour string, event_count long"), "appid").orderBy("appid", "level_start").collect()
    assert [(r.appid, r.level_start, r.level_end, r.event_count) for r in got] == [
        ("launched", hours[0], hours[39], 0), ("launched", hours[40], hours[-1], 5600), ("steady", hours[0], hours[-1], 4800),
    ]
    assert got[1].traffic_share == pytest.approx(100 / 1150)


def test_largest_scores_are_found_without_sorting_all():
    rng = np.random.default_rng(3)
    for apps, count in ((0, 10), (5, 10), (10, 10), (11, 10), (300, 10)):
        scores = rng.integers(0, 40, (50, apps)).astype(float)
        scores[rng.random(scores.shape) < 0.3] = -np.inf
        assert (learning.largest(scores, count) == np.argsort(-scores, 1, kind="stable")[:, :count]).all()
    scores = rng.random((200, 50_000))
    began = time.process_time()
    np.argsort(-scores, 1, kind="stable")
    sorted_all = time.process_time()
    learning.largest(scores, 10)
    assert time.process_time() - sorted_all < (sorted_all - began) / 2
