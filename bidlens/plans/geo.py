"""Location jobs: geohash cells, the geocoding worklist, the area cache and area reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import geo, identity, nearest
from bidlens.plans import inputs
from bidlens.sinks.files import read_newest_version, write_new_version
from bidlens.workspace import materialize, run_dir


def assign_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geohash cell of every event (NULL without valid coordinates)."""
    return geo.assign_geo_cells(inputs.log(spark, data_dir).select("sessionid", "lat", "long")).select(
        "sessionid", "geohash"
    )


def uncached_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells inside the service area that still need reverse geocoding, one sample point each."""
    return geo.uncached_cells(inputs.log(spark, data_dir), inputs.area_cache(spark, data_dir))


def extract_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area text of every stored geocoder answer."""
    return geo.extract_business_areas(inputs.geocoder_responses(spark, data_dir))


def refresh_and_store_cache(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Refreshes the area cache with the stored answers and writes it as the next version under ``root``."""
    resolved = geo.extract_business_areas(inputs.geocoder_responses(spark, data_dir))
    refreshed = geo.refresh_area_cache(read_newest_version(spark, root, inputs.area_cache(spark, data_dir)), resolved)
    return write_new_version(refreshed, root)


def refresh_area_cache(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """The refreshed area cache, written as a new version (the version read is never overwritten).

    With ``cache_root``, the newest version there is refreshed.
    """
    return refresh_and_store_cache(spark, data_dir, cache_root or f"{run_dir(spark, 'refresh_area_cache')}/area_cache")


def area_cache_daily_refresh(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """The area cache after one refresh per UTC day of answers, with the day that supplied each area.

    Each day reads the version that the day before left and writes the next
    one. With ``cache_root``, the first day starts from the newest version there.
    """
    out = run_dir(spark, "area_cache_daily_refresh")
    root = cache_root or f"{out}/area_cache"
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    resolved = geo.extract_business_areas(inputs.geocoder_responses(spark, data_dir)).withColumn("fetched_on", day)
    resolved = materialize(resolved.where(F.col("fetched_on").isNotNull()), f"{out}/answers")
    cache = read_newest_version(spark, root, inputs.area_cache(spark, data_dir))
    if "resolved_on" not in cache.columns:
        cache = cache.withColumn("resolved_on", F.lit(None).cast("date"))
    for (fetched_on,) in resolved.select("fetched_on").distinct().orderBy("fetched_on").collect():
        answers = resolved.where(F.col("fetched_on") == F.lit(fetched_on))
        cache = write_new_version(geo.refresh_dated_cache(cache, answers, fetched_on), root)
    return cache.select("geohash", "business", "resolved_on")


def nearest_business_area(spark: SparkSession, data_dir: str, cache_root: str | None = None) -> DataFrame:
    """For every visited cell that still has no area after a cache refresh: the nearest known area."""
    cache = refresh_area_cache(spark, data_dir, cache_root)
    return nearest.nearest_area(geo.uncached_cells(inputs.log(spark, data_dir), cache), geo.known_areas(cache))


def lookup_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cached business area of every event's cell ('' when unknown)."""
    cells = geo.assign_geo_cells(inputs.log(spark, data_dir).select("sessionid", "lat", "long"))
    return geo.lookup_business_area(cells, inputs.area_cache(spark, data_dir)).select(
        "sessionid", "geohash", "business"
    )


def geo_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per cell, flagged when the cache knows its area."""
    users = identity.with_user(inputs.log(spark, data_dir))
    return geo.geo_cell_density(geo.assign_geo_cells(users), inputs.area_cache(spark, data_dir))


def business_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per business area."""
    users = geo.assign_geo_cells(identity.with_user(inputs.log(spark, data_dir)))
    with_area = geo.lookup_business_area(users, inputs.area_cache(spark, data_dir))
    return geo.business_area_traffic(with_area)
