"""Each building block of the library run on its own over the stored tables.

These jobs expose the individual parsers, filters, lookups, metric families,
orderings and taggers as reports of their own, so each can be inspected and
tested at full table size. Every one takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import tags as T
from bidlens.functions.geo import in_service_area
from bidlens.functions.text import not_blank, optional_item, split_keep_empty
from bidlens.operators import apps, counts, funnel, geo, identity, tags
from bidlens.plans import inputs
from bidlens.sinks import files, render
from bidlens.sources.raw_log import complete_lines, parse_text_lines
from bidlens.sources.tables import register_views
from bidlens.workspace import run_dir

LOG_TABLES = ["ad_events", "raw_log_lines", "app_dict_lines", "stop_words", "app_store", "area_cache",
              "geocoder_responses"]

# ---------------------------------------------------------------- sources and sinks


def ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log from raw lines by the text rules (complete lines, '' kept, bad numbers 0)."""
    return inputs.raw_log_text(spark, data_dir)


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log from raw lines by the CSV rules (quotes kept, empty or bad fields NULL)."""
    return inputs.raw_log_csv(spark, data_dir)


def log_to_parquet(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stores the CSV-ingested log as Parquet, as the next version under ``output``, and reads it back."""
    out = files.next_version_path(spark, output or run_dir(spark, "log_to_parquet"))
    files.write_log(inputs.raw_log_csv(spark, data_dir), out)
    return spark.read.parquet(out)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposes the stored tables to SQL and reads the typed log through its view."""
    register_views(spark, data_dir, LOG_TABLES)
    return spark.table("ad_events")


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the dictionary lines, the latest line winning."""
    return inputs.dictionary(spark, data_dir)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list as a set of exact words."""
    return inputs.stop_words(spark, data_dir)


def sink_json_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province counts as one JSON-lines file ordered from fewest events to most, read back."""
    out = f"{run_dir(spark, 'sink_json_ordered')}/json"
    files.write_json_ordered(counts.province_counts(inputs.log(spark, data_dir)), out, ["event_count", "provincename"])
    return spark.read.schema("provincename string, event_count bigint").json(out)


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region funnel (row rules) rendered as tuple text lines, written and read back."""
    out = f"{run_dir(spark, 'sink_text')}/text"
    lines = render.funnel_lines(funnel.region_funnel(inputs.log(spark, data_dir), "row"),
                                ["provincename", "cityname"])
    files.write_text(lines, out)
    return spark.read.text(out)


# ---------------------------------------------------------------- projections and filters


def filter_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with at least 85 fields."""
    return complete_lines(inputs.raw_lines(spark, data_dir))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines typed by position, short lines included (missing fields read as NULL strings and 0 numbers)."""
    return parse_text_lines(inputs.raw_lines(spark, data_dir), carry=["line_id"], min_fields=0)


def filter_has_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose app id is neither NULL nor ''."""
    return apps.filter_has_app(inputs.log(spark, data_dir)).select("sessionid", "appid", "appname")


def filter_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with at least one non-blank device identity."""
    return identity.filter_identified(inputs.log(spark, data_dir)).select("sessionid")


# ---------------------------------------------------------------- lookups


def fill_app_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's app name with blanks filled from the dictionary (unknown ids: the lower-case default)."""
    filled = apps.fill_app_name(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir))
    return filled.select("sessionid", "appid", "appname")


def fill_app_name_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's app name with blanks filled from the store (missing or empty: the capital-N default)."""
    filled = apps.fill_app_name_from_store(inputs.log(spark, data_dir), inputs.app_store(spark, data_dir))
    return filled.select("sessionid", "appid", "appname")


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's keyword pieces, in order, without the exact stop words."""
    stop = tags.stop_word_list(inputs.stop_words(spark, data_dir))
    pieces = split_keep_empty("keywords", r"\|")
    kept = F.filter(pieces, lambda w: ~w.isin(stop)) if stop else pieces
    return inputs.log(spark, data_dir).select("sessionid", kept.alias("keywords"))


# ---------------------------------------------------------------- counts and orderings


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and city."""
    return counts.city_counts(inputs.log(spark, data_dir))


def city_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per province and city, read from comma fields 24 and 25."""
    return counts.city_counts_from_lines(inputs.raw_lines(spark, data_dir))


def province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province."""
    return counts.province_counts(inputs.log(spark, data_dir))


def cities_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """City counts ordered by province, then city."""
    return counts.city_counts(inputs.log(spark, data_dir)).orderBy("provincename", "cityname")


def cities_by_city_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-line city counts ordered by city, then province."""
    return counts.city_counts_from_lines(inputs.raw_lines(spark, data_dir)).orderBy("cityname", "provincename")


def provinces_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province counts from fewest events to most."""
    return counts.province_counts(inputs.log(spark, data_dir)).orderBy("event_count", "provincename")


def cities_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """City counts ordered by province, then count, then city."""
    return counts.city_counts(inputs.log(spark, data_dir)).orderBy("provincename", "event_count", "cityname")


# ---------------------------------------------------------------- metric families (sql rules, per city)


def _family(metrics: list[str]):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return funnel.funnel(inputs.log(spark, data_dir), ["provincename", "cityname"], "sql", metrics)
    return job


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and ad requests per province and city."""
    return _family(funnel.REQUEST_METRICS)(spark, data_dir)


def bid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions entered per province and city."""
    return _family(funnel.BID_METRICS)(spark, data_dir)


def win_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions won per province and city."""
    return _family(funnel.WIN_METRICS)(spark, data_dir)


def ad_exposure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective impressions and clicks per province and city."""
    return _family(funnel.AD_EXPOSURE_METRICS)(spark, data_dir)


def media_exposure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable impressions and clicks per province and city."""
    return _family(funnel.MEDIA_EXPOSURE_METRICS)(spark, data_dir)


def spend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-side spend and cost per province and city."""
    return _family(funnel.SPEND_METRICS)(spark, data_dir)


# ---------------------------------------------------------------- single taggers


def _tagged(spark: SparkSession, data_dir: str, tagger) -> DataFrame:
    return inputs.log(spark, data_dir).select("sessionid", tagger.alias("tags"))


def tag_ad_slot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot type tag of every event."""
    return _tagged(spark, data_dir, T.ad_slot_type_tags())


def tag_ad_slot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot name tag of every event."""
    return _tagged(spark, data_dir, T.ad_slot_name_tags())


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """'APP ' + the app name, blank names filled from the dictionary (default: capital N)."""
    named = apps.with_dictionary_name(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir))
    name = apps.filled_name(F.col("_dict_name"), apps.UNKNOWN_APP_FROM_STORE, False)
    return named.select("sessionid", T.app_tags(name).alias("tags"))


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel (ad platform id) tag of every event."""
    return _tagged(spark, data_dir, T.channel_tags())


def tag_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system tag of every event."""
    return _tagged(spark, data_dir, T.os_tags())


def tag_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network tag of every event (SDK spelling, trailing spaces kept)."""
    return _tagged(spark, data_dir, T.network_tags())


def tag_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier tag of every event."""
    return _tagged(spark, data_dir, T.carrier_tags())


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of every event."""
    return tags.keyword_tags(inputs.log(spark, data_dir).select("sessionid", "keywords"),
                             inputs.stop_words(spark, data_dir)).select("sessionid", "tags")


def tag_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province tag of every event (none when blank)."""
    p = F.col("provincename")
    return _tagged(spark, data_dir, optional_item(not_blank(p), F.concat(F.lit("ZP"), p)))


def tag_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City tag of every event (none when blank)."""
    c = F.col("cityname")
    return _tagged(spark, data_dir, optional_item(not_blank(c), F.concat(F.lit("ZC"), c)))


def tag_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Q' + the cached business area of the event's cell ('Q' alone when there is none)."""
    cells = geo.assign_geo_cells(inputs.log(spark, data_dir).select("sessionid", "lat", "long"))
    with_area = geo.lookup_business_area(cells, inputs.area_cache(spark, data_dir))
    return with_area.select("sessionid", T.business_area_tags(F.col("business")).alias("tags"))


# ---------------------------------------------------------------- location


def filter_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose coordinates lie strictly inside the geocoding service area."""
    cells = geo.with_geo_cells(inputs.log(spark, data_dir).select("sessionid", "lat", "long"))
    return cells.where(in_service_area(F.col("_lat"), F.col("_long"), geo.SERVICE_AREA)).select(
        "sessionid", F.col("_lat").alias("lat"), F.col("_long").alias("long"), "geohash"
    )
