"""The nearest place with a known business area, for cells that have none.

A geohash names a tree of boxes: each further character picks one of 32 boxes
inside the last. The search walks down that tree for all cells at once. At each
level it measures the distance from a cell to the boxes that hold known places,
and keeps only those that may hold the nearest. So a cell meets a few dozen
boxes a level instead of every known place, however far away the nearest one is.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.geo import EARTH_RADIUS_M, GEOHASH_ALPHABET, cell_centre, distance_m
from bidlens.workspace import materialize, run_dir

LENGTH = 8
# Distances this close (in metres) are equal; the smallest geohash then wins.
TIE_M = 0.001
# Room for rounding when boxes are ruled out, in metres.
_SLACK_M = 0.01


def _boxes(known: DataFrame, length: int) -> DataFrame:
    """The boxes of one level under their parents: middle of the known places inside, and how far from it they reach."""
    corners = known.groupBy(F.substring("_place", 1, length).alias("_box")).agg(
        F.min("_plat").alias("south"), F.max("_plat").alias("north"), F.min("_plong").alias("west"), F.max("_plong").alias("east")
    )
    lat, long = (F.col("south") + F.col("north")) / 2, (F.col("west") + F.col("east")) / 2
    return corners.select(
        F.substring("_box", 1, length - 1).alias("_parent"),
        F.struct("_box", lat.alias("lat"), long.alias("long"), F.greatest(
            distance_m(lat, long, F.col("south"), F.col("west")), distance_m(lat, long, F.col("north"), F.col("west"))
        ).alias("reach")).alias("child"),
    ).groupBy("_parent").agg(F.collect_list("child").alias("children"))


def _measured(child: Column) -> Column:
    away = distance_m(F.col("_lat"), F.col("_long"), child["lat"], child["long"])
    return F.struct(child["_box"].alias("_box"), (away - child["reach"]).alias("least"), (away + child["reach"]).alias("most"))


def nearest_area(cells: DataFrame, known: DataFrame) -> DataFrame:
    """geohash, nearest_geohash, business and distance_m (between cell centres) for each of the distinct ``cells``.

    ``known`` has one row (geohash, business) per place. Rows whose geohash is
    not eight characters of the alphabet don't count. Without any place, the
    last three columns are NULL.
    """
    lat, long = cell_centre("geohash")
    places = known.where(F.col("geohash").rlike(f"\\A[{GEOHASH_ALPHABET}]{{{LENGTH}}}\\z")).select(
        F.col("geohash").alias("_place"), "business", lat.alias("_plat"), long.alias("_plong")
    )
    # Every level reads both tables, so they are stored with their coordinates.
    folder = run_dir(cells.sparkSession, "nearest_area")
    places = materialize(places, f"{folder}/places")
    cells = materialize(cells.select("geohash", lat.alias("_lat"), long.alias("_long")), f"{folder}/cells")
    # All cells start from the 32 largest boxes; those without a known place find no children.
    found = cells.select("*", F.lit(pi * EARTH_RADIUS_M).alias("_bound"), F.explode(F.split(F.lit(GEOHASH_ALPHABET), "")).alias("_box"))
    per_cell = Window.partitionBy("geohash")
    for length in range(2, LENGTH + 1):
        boxes = found.join(_boxes(places, length), F.col("_box") == F.col("_parent"))
        measured = boxes.select("geohash", "_lat", "_long", "_bound", F.transform("children", _measured).alias("near"))
        bound = F.least("_bound", F.array_min(F.transform("near", lambda b: b["most"])))
        tighter = measured.withColumn("_bound", bound)
        # Most boxes fall away here, before anything is shuffled.
        left = F.filter("near", lambda b: b["least"] <= F.col("_bound") + _SLACK_M)
        single = tighter.select("geohash", "_lat", "_long", "_bound", F.explode(left).alias("b"))
        found = (
            single.withColumn("_bound", F.min("_bound").over(per_cell)).where(F.col("b.least") <= F.col("_bound") + _SLACK_M)
            .select("geohash", "_lat", "_long", "_bound", F.col("b._box").alias("_box"), F.col("b.least").alias("distance_m"))
        )
    ties = found.withColumn("_least", F.min("distance_m").over(per_cell)).where(F.col("distance_m") <= F.col("_least") + TIE_M)
    best = ties.groupBy("geohash").agg(F.min(F.struct("_box", "distance_m")).alias("best")).select(
        "geohash", F.col("best._box").alias("nearest_geohash"), F.col("best.distance_m").alias("distance_m")
    )
    named = best.join(places.select(F.col("_place").alias("nearest_geohash"), "business"), "nearest_geohash")
    return cells.join(named, "geohash", "left").select("geohash", "nearest_geohash", "business", "distance_m")
