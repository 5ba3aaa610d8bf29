"""Column functions against plain Python versions on thousands of random inputs (one Spark job each)."""

from __future__ import annotations

import datetime
import random
import re
from bidlens.functions.geo import GEOHASH_ALPHABET, parse_lat, parse_long, with_geohash
from bidlens.functions.numbers import jvm_double, jvm_int
from bidlens.functions.text import jvm_trim, utf16_length


def textbook_geohash(lat: float, lon: float, length: int = 8) -> str:
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out, ch = 0, True, [], 0
    while len(out) < length:
        if even:
            mid = (lon_lo + lon_hi) / 2
            ch = (ch << 1) | (lon >= mid)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            ch = (ch << 1) | (lat >= mid)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        bits += 1
        if bits == 5:
            out.append(GEOHASH_ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


def test_geohash_matches_bisection(spark):
    rng = random.Random(5)
    points = [(round(rng.uniform(-90, 90), 6), round(rng.uniform(-180, 180), 6)) for _ in range(4000)]
    points += [(-90.0, -180.0), (90.0, 180.0), (0.0, 0.0), (39.9201, 116.4548)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in points], "lat string, long string")
    parsed = df.withColumns({"_lat": parse_lat("lat"), "_long": parse_long("long")})
    got = [r.geohash for r in with_geohash(parsed, "_lat", "_long").select("geohash").collect()]
    assert got == [textbook_geohash(a, b) for a, b in points]


def java_parse_int(s: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return 0
    v = int(s)
    return v if -(2 ** 31) <= v < 2 ** 31 else 0


def java_parse_double(s: str) -> float:
    t = s.strip("".join(chr(c) for c in range(33)))
    m = re.fullmatch(r"([+-]?)(NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?", t)
    if not m or (m.group(2) in ("NaN", "Infinity") and t[-1] in "fFdD"):
        return 0.0
    return float(m.group(1) + m.group(2).replace("Infinity", "inf"))


def test_number_parsing_matches_jvm_rules(spark):
    rng = random.Random(9)
    alphabet = "0123456789+-.eEdDfF xNaInfity\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(4000)]
    texts += ["2147483647", "-2147483648", "2147483648", "+0", "1e3", ".5", "5.", "NaN", "-Infinity", "1d", "inf",
              "NaNd", "Infinityf", "1.d", "1e3d", " -Infinity ", "\t2.5F\t", "d", ".", "+.e1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(jvm_int("t").alias("i"), jvm_double("t").alias("d")).collect()
    for t, r in zip(texts, got):
        assert r.i == java_parse_int(t), t
        want = java_parse_double(t)
        assert (r.d != r.d and want != want) or r.d == want, t


def test_utf16_length_and_trim(spark):
    rng = random.Random(13)
    pool = ["a", " ", "\t", "\x00", "\x1f", "中", "é", "\U0001F600", "\U00020000", "|", "x"]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(utf16_length("t").alias("n"), jvm_trim("t").alias("s")).collect()
    control = "".join(chr(c) for c in range(33))
    for t, r in zip(texts, got):
        assert r.n == len(t.encode("utf-16-le")) // 2
        assert r.s == t.strip(control)
