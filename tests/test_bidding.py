"""Win rates against the closed form of isotonic regression."""

from __future__ import annotations

import numpy as np
import pytest

from bidlens.operators import bidding
from bidlens.plans import learning


def isotonic(bids: np.ndarray, wins: np.ndarray) -> list[float]:
    """The rate at i is the largest, over starts up to i, of the smallest mean from that start to an end from i on."""
    n = len(bids)
    mean = lambda a, b: wins[a : b + 1].sum() / bids[a : b + 1].sum()
    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_win_rates_equal_the_closed_form(spark):
    rng, rows = np.random.default_rng(4), []
    for platform, size in ((100001, 60), (100002, 1), (100003, 40)):
        bids = rng.integers(1, 9, size)
        wins = rng.binomial(bids, np.linspace(0, 1, size)) if platform != 100003 else bids // 2
        rows += [(platform, float(p), int(b), int(w)) for p, b, w in zip(range(size), bids, wins, strict=True)]
    frame = spark.createDataFrame(rows, "adplatformproviderid int, bidprice double, bids long, wins long").repartition(5)
    got = {(r.adplatformproviderid, r.bidprice): r.win_rate for r in bidding.win_rates(frame).collect()}
    assert len(got) == len(rows)
    for platform in {r[0] for r in rows}:
        own = np.array([r[2:] for r in rows if r[0] == platform])
        assert [got[platform, float(p)] for p in range(len(own))] == pytest.approx(isotonic(own[:, 0], own[:, 1]))
    assert bidding.win_rates(frame.limit(0)).count() == 0


def test_stored_rates_cover_all_bids_with_a_price(spark, sf001):
    got = learning.win_rate_by_bid(spark, sf001).toPandas()
    log = spark.read.parquet(f"{sf001}/ad_events.parquet").where(
        "adplatformproviderid >= 100000 and iseffective = 1 and isbilling = 1 and isbid = 1 and adorderid != 0 and bidprice is not null and not isnan(bidprice)"
    )
    assert got["bids"].sum() == log.count()
    assert got["wins"].sum() == log.where("iswin = 1").count() == pytest.approx((got["win_rate"] * got["bids"]).sum())
    for _, own in got.sort_values("bidprice").groupby("adplatformproviderid"):
        assert own["win_rate"].is_monotonic_increasing
