"""Suspicious clickers against exact sums and a plain search for the limit."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest

from bidlens.operators import fraud
from bidlens.plans import audience


def exact_chance(clicks: int, exposures: int, rate: Fraction) -> float:
    return float(sum(comb(exposures, i) * rate**i * (1 - rate) ** (exposures - i) for i in range(clicks, exposures + 1)))


def test_chances_equal_exact_sums():
    for exposures in (1, 2, 7, 60, 300):
        for clicks in range(0, exposures + 1, max(1, exposures // 12)):
            for rate in (Fraction(1, 50), Fraction(1, 4), Fraction(9, 10)):
                want = exact_chance(clicks, exposures, rate)
                assert fraud.chance_of_at_least(clicks, exposures, float(rate)) == pytest.approx(want, rel=1e-8, abs=1e-13)
    assert 0.4 < fraud.chance_of_at_least(250_000_000, 1_000_000_000, 0.25) < 0.6


def test_suspicious_users_equal_a_plain_search(spark, sf001):
    rng = random.Random(3)
    # Made-up users; two in a hundred click on nearly everything.
    rows = [(f"u{u}", rng.random() < (0.9 if u % 50 == 0 else 0.1)) for u in range(400) for _ in range(rng.randint(1, 30))]
    got = fraud.suspicious_clickers(spark.createDataFrame(rows, "user_id string, clicked boolean")).collect()
    rate = Fraction(sum(c for _, c in rows), len(rows))
    values = {r.user_id: exact_chance(r.clicks, r.exposures, rate) for r in got}
    assert all(r.p_value == pytest.approx(values[r.user_id], rel=1e-8, abs=1e-12) for r in got)
    passing = [p for p in values.values() if p <= 0.01 * sum(q <= p * (1 + 1e-9) for q in values.values()) / len(values)]
    assert {r.user_id for r in got if r.suspicious} == {u for u, p in values.items() if p <= max(passing) * (1 + 1e-9)}
    assert any(r.suspicious for r in got)
    users = audience.suspicious_clickers(spark, sf001)
    assert users.count() == users.select("user_id").distinct().count() > 0
    assert users.where("clicks = 0 and p_value != 1").count() == 0
