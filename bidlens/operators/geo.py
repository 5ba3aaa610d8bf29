"""Location enrichment as table jobs.

Events are assigned to 8-character geohash cells; cells missing from the area
cache become a geocoding worklist; stored geocoder answers are parsed into
business areas; the cache is refreshed (new version, never in place); and
events look their area up by cell with an equi-join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.geo import in_service_area, parse_lat, parse_long, with_geohash
from bidlens.functions.text import explode_values

# Service area in which cells are geocoded: (lat_min, lat_max, long_min, long_max), strict bounds.
SERVICE_AREA = (3.0, 54.0, 73.0, 136.0)

# Wrapper of a stored reverse-geocoding answer around its JSON body.
RESPONSE_PREFIX = "renderReverse&&renderReverse("
RESPONSE_SUFFIX = ")"


def with_geo_cells(log: DataFrame) -> DataFrame:
    """Adds parsed ``_lat`` / ``_long`` doubles and the ``geohash`` cell (NULL unless both are valid)."""
    with_coords = log.withColumns({"_lat": parse_lat("lat"), "_long": parse_long("long")})
    return with_geohash(with_coords, "_lat", "_long", "geohash")


def assign_geo_cells(log: DataFrame) -> DataFrame:
    return with_geo_cells(log).drop("_lat", "_long")


def known_areas(cache: DataFrame) -> DataFrame:
    """Cache entries that hold an area ('' means looked up, nothing found)."""
    return cache.where(F.col("business") != "").select("geohash", "business")


def uncached_cells(log: DataFrame, cache: DataFrame, box=SERVICE_AREA) -> DataFrame:
    """Cells inside the service area without a known area, one smallest (lat, long) point each."""
    cells = with_geo_cells(log.select("lat", "long"))
    inside = in_service_area(F.col("_lat"), F.col("_long"), box)
    # The box test sits inside the aggregate: a filter on the derived columns
    # would be pushed below the projection and parse the coordinates twice.
    points = (
        cells.groupBy("geohash")
        .agg(F.min(F.when(inside, F.struct("_lat", "_long"))).alias("p"))
        .where(F.col("p").isNotNull())
    )
    known = known_areas(cache).select("geohash")
    return points.join(known, "geohash", "left_anti").select(
        "geohash", F.col("p._lat").alias("lat"), F.col("p._long").alias("long")
    )


def _variant_string(variant_col: str, path: str):
    """The value at ``path`` of a Variant column when it is a JSON string, else NULL."""
    item = F.expr(f"variant_get({variant_col}, '{path}')")
    as_text = F.expr(f"variant_get({variant_col}, '{path}', 'string')")
    return F.when(F.schema_of_variant(item) == "STRING", as_text)


def extract_business_areas(responses: DataFrame) -> DataFrame:
    """Business text of each stored answer: result.business, else the first top-level poi tag, else ''.

    The JSON is parsed strictly (a truncated body is not JSON, so it yields ''),
    with the Variant parser, inside the JVM.
    """
    body = F.col("body")
    wrapped = body.startswith(RESPONSE_PREFIX) & body.endswith(RESPONSE_SUFFIX)
    inner = F.expr(
        f"substring(body, {len(RESPONSE_PREFIX) + 1}, length(body) - {len(RESPONSE_PREFIX) + len(RESPONSE_SUFFIX)})"
    )
    # The parser tolerates text after a complete value; an answer must be one whole object.
    whole_object = inner.rlike(r"\A\s*\{[\s\S]*\}\s*\z")
    parsed = responses.withColumn("_v", F.when(wrapped & whole_object, F.try_parse_json(inner)))
    business = _variant_string("_v", "$.result.business")
    poi_tag = _variant_string("_v", "$.pois[0].tag")
    area = F.coalesce(F.nullif(business, F.lit("")), F.nullif(poi_tag, F.lit("")), F.lit(""))
    return parsed.select("geohash", "fetched_at", area.alias("business"))


def refresh_area_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """Known areas stay; a cell without one takes its latest non-empty answer; '' entries stay otherwise.

    Ties on the fetch time go to the largest business text. Empty answers are
    never stored, so a second refresh with the same answers changes nothing.
    """
    known = known_areas(cache)
    answers = (
        resolved.where(F.col("business") != "")
        .groupBy("geohash")
        .agg(F.max(F.struct("fetched_at", "business")).alias("a"))
        .select("geohash", F.col("a.business").alias("business"))
    )
    new = answers.join(known.select("geohash"), "geohash", "left_anti")
    empty_entries = (
        cache.where(F.col("business") == "")
        .select("geohash", "business")
        .join(known.select("geohash"), "geohash", "left_anti")
        .join(answers.select("geohash"), "geohash", "left_anti")
    )
    return known.unionByName(new).unionByName(empty_entries)


def refresh_dated_cache(cache: DataFrame, resolved: DataFrame, day: date) -> DataFrame:
    """:func:`refresh_area_cache` with the answers of one day; ``resolved_on`` keeps the day that supplied each area."""
    known = cache.where(F.col("business") != "").select("geohash", "resolved_on", F.lit(True).alias("_known"))
    supplied = F.when(F.col("_known"), F.col("resolved_on")).when(F.col("business") != "", F.lit(day))
    return refresh_area_cache(cache, resolved).join(known, "geohash", "left").select("geohash", "business", supplied.alias("resolved_on"))


def lookup_business_area(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Adds ``business``: the cached text of the exactly equal cell, '' when absent.

    The service-area box is not applied. The cache is unique on geohash, so the
    row count is unchanged; Spark broadcasts it when its size allows.
    """
    side = cache.select(F.col("geohash").alias("_cell"), F.col("business").alias("_area"))
    joined = cells.join(side, cells["geohash"] == side["_cell"], "left")
    return joined.withColumn("business", F.coalesce(F.col("_area"), F.lit(""))).drop("_cell", "_area")


def geo_cell_density(cells_with_users: DataFrame, cache: DataFrame) -> DataFrame:
    """Events and distinct users per cell, flagged when the cache knows the cell's area."""
    # Rows without a cell form one group whose non-NULL count is 0; dropping it
    # after the aggregate keeps the filter from being pushed below the
    # projection, where it would compute every cell a second time.
    per_cell = (
        cells_with_users.groupBy("geohash")
        .agg(F.count("geohash").alias("event_count"), F.count_distinct("user_id").alias("user_count"))
        .where(F.col("event_count") > 0)
    )
    known = known_areas(cache).select("geohash", F.lit(True).alias("_known"))
    return per_cell.join(known, "geohash", "left").select(
        "geohash", "event_count", "user_count", F.coalesce(F.col("_known"), F.lit(False)).alias("cached")
    )


def business_area_traffic(events_with_area: DataFrame) -> DataFrame:
    """Events and distinct users per business area; the text splits on ',' into areas."""
    pieces = F.array_distinct(F.filter(F.split(F.col("business"), ",", -1), lambda p: p != ""))
    return (
        events_with_area.select("user_id", explode_values(pieces).alias("area"))
        .where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("user_count"))
    )
