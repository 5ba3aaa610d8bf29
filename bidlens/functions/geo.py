"""Coordinate parsing and 8-character geohash cells as built-in column expressions.

Spark has no geohash function, so the cell is computed arithmetically: each
coordinate is scaled to a 20-bit grid index, the two indexes are interleaved
into a 40-bit Morton code (longitude bits on odd positions), and the code is
read five bits at a time through the geohash alphabet. No Python UDF is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.text import col_of

# Geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# A decimal number with optional sign, fraction and exponent, surrounding white space allowed.
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

EARTH_RADIUS_M = 6_371_000.0

_BITS = 20
_CELLS = 1 << _BITS

# Masks of the standard "spread bits" steps that move bit i of a 20-bit value to bit 2i.
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def parse_coordinate(c: Column | str, bound: float) -> Column:
    """The coordinate as a double when it is a decimal number within [-bound, bound], else NULL.

    Use on an attribute: the value is referenced three times.
    """
    c = col_of(c)
    value = F.trim(c, F.lit(" \t\n\u000b\f\r")).try_cast("double")
    ok = c.rlike(_DECIMAL_PATTERN) & (value >= -bound) & (value <= bound)
    return F.when(ok, value)


def parse_lat(c: Column | str = "lat") -> Column:
    return parse_coordinate(c, 90.0)


def parse_long(c: Column | str = "long") -> Column:
    return parse_coordinate(c, 180.0)


def _grid_index(value: Column, offset: float, span: float) -> Column:
    scaled = F.floor((value + F.lit(offset)) / F.lit(span) * F.lit(float(_CELLS)))
    return F.least(scaled, F.lit(_CELLS - 1)).cast("long")


def _spread_bits(v: Column) -> Column:
    for shift, mask in _SPREAD_STEPS:
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def with_geohash(df: DataFrame, lat: str, long: str, out: str = "geohash") -> DataFrame:
    """Adds the 8-character geohash of the parsed (lat, long) double columns; NULL when either is NULL.

    Built in stages (grid indexes, Morton code, characters) so each stage reads
    attributes of the one before: every sub-expression is evaluated once per
    row and the generated code stays small.
    """
    gx, gy, code = f"{out}_gx", f"{out}_gy", f"{out}_code"
    staged = df.withColumns({
        gx: _grid_index(F.col(long), 180.0, 360.0),
        gy: _grid_index(F.col(lat), 90.0, 180.0),
    })
    staged = staged.withColumn(code, F.shiftleft(_spread_bits(F.col(gx)), 1).bitwiseOR(_spread_bits(F.col(gy))))
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = [
        F.substring(alphabet, F.shiftright(F.col(code), 35 - 5 * k).bitwiseAND(F.lit(31)) + 1, 1)
        for k in range(8)
    ]
    cell = F.when(F.col(lat).isNotNull() & F.col(long).isNotNull(), F.concat(*chars))
    return staged.withColumn(out, cell).drop(gx, gy, code)


def cell_centre(geohash: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude of the middle of an 8-character cell, in degrees."""
    cell = col_of(geohash)
    places = [F.position(F.substring(cell, k, 1), F.lit(GEOHASH_ALPHABET)) - 1 for k in range(1, 9)]

    def index(first: int) -> Column:
        """The grid index from every second bit of the code, counted from its top."""
        bits = [F.shiftright(places[b // 5], 4 - b % 5).bitwiseAND(F.lit(1)) for b in range(first, 2 * _BITS, 2)]
        total = bits[0]
        for bit in bits[1:]:
            total = total * 2 + bit
        return total

    return (index(1) + 0.5) / _CELLS * 180.0 - 90.0, (index(0) + 0.5) / _CELLS * 360.0 - 180.0


def distance_m(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Great-circle distance in metres between two points in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(long1, long2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def in_service_area(lat: Column, long: Column, box: tuple[float, float, float, float]) -> Column:
    """Strictly inside the (lat_min, lat_max, long_min, long_max) box; NULL coordinates are outside."""
    lat_min, lat_max, long_min, long_max = box
    inside = (lat > lat_min) & (lat < lat_max) & (long > long_min) & (long < long_max)
    return F.coalesce(inside, F.lit(False))
