"""Nearest known areas against a comparison of every cell with every place."""

from __future__ import annotations

import random
from math import asin, cos, radians, sin, sqrt

from bidlens.functions.geo import GEOHASH_ALPHABET, with_geohash
from bidlens.operators.nearest import nearest_area


def centre(cell: str) -> tuple[float, float]:
    """Halves the world bit by bit, longitude first."""
    box = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = "".join(f"{GEOHASH_ALPHABET.index(c):05b}" for c in cell)
    for k, bit in enumerate(bits):
        side = box[k % 2]
        side[bit == "0"] = sum(side) / 2
    return sum(box[1]) / 2, sum(box[0]) / 2


def metres(a: str, b: str) -> float:
    (lat1, long1), (lat2, long2) = centre(a), centre(b)
    h = sin(radians(lat1 - lat2) / 2) ** 2 + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(long1 - long2) / 2) ** 2
    return 2 * 6_371_000 * asin(sqrt(min(1, h)))


def test_nearest_area_equals_brute_force(spark):
    rng = random.Random(4)
    towns = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(6)] + [(31.2, 121.4), (0, 179.999), (0, -179.999)]
    points = [(float(a + rng.gauss(0, s)), float(b + rng.gauss(0, s))) for a, b in towns for s in (0.0003, 0.05, 3) for _ in range(12)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points = [(max(-90.0, min(90.0, a)), max(-180.0, min(180.0, b))) for a, b in points]
    cells = sorted({r[0] for r in with_geohash(spark.createDataFrame(points, "a double, b double"), "a", "b").select("geohash").collect()})
    rng.shuffle(cells)
    places, asked = cells[: len(cells) // 2], cells[len(cells) // 2 :]
    known = spark.createDataFrame([(c, f"area {c}") for c in places] + [("short", "no cell"), ("aaaaaaaa", "no cell")], "geohash string, business string")
    got = {r[0]: r[1:] for r in nearest_area(spark.createDataFrame([(c,) for c in asked], "geohash string"), known).collect()}
    assert set(got) == set(asked)
    for cell in asked:
        away = {p: metres(cell, p) for p in places}
        expected = min(p for p in places if away[p] <= min(away.values()) + 0.001)
        assert got[cell][:2] == (expected, f"area {expected}")
        assert abs(got[cell][2] - away[expected]) < 1e-3


def test_no_known_place_and_ties(spark):
    cells = spark.createDataFrame([("wtw3sjq6",)], "geohash string")
    empty = spark.createDataFrame([], "geohash string, business string")
    assert [tuple(r) for r in nearest_area(cells, empty).collect()] == [("wtw3sjq6", None, None, None)]
    # The cells to the east and to the west are equally far.
    both = spark.createDataFrame([("s0000002", "east"), ("ebpbpbpb", "west")], "geohash string, business string")
    assert abs(metres("s0000000", "s0000002") - metres("s0000000", "ebpbpbpb")) < 0.001
    got = nearest_area(spark.createDataFrame([("s0000000",)], "geohash string"), both).head()
    assert got[1:3] == ("ebpbpbpb", "west")
