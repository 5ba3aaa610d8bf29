"""Identity, tagging and user-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.tags import UNKNOWN_KEYWORDS_TAG, business_area_tags
from bidlens.layout import IDENTITY_COLUMNS
from bidlens.operators import graph, identity, profiles, sketches, tags
from bidlens.operators import geo as geo_ops
from bidlens.plans import geo as geo_plans
from bidlens.plans import inputs
from bidlens.sinks import files, render
from bidlens.workspace import materialize, run_dir


# ---------------------------------------------------------------- identities

def device_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised device identity of each event, in priority order."""
    return identity.with_identities(inputs.log(spark, data_dir)).select("sessionid", "ids")


def resolve_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user key per event: its first identity, or an anonymous key from the session id."""
    return identity.with_user(inputs.log(spark, data_dir)).select("sessionid", "user_id", "anonymous")


def identity_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each identity column is the one that identifies an event."""
    return identity.identity_kind_counts(inputs.log(spark, data_dir))


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, first and last event time and distinct apps per user."""
    return identity.device_activity_summary(inputs.log(spark, data_dir))


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities linked through shared events, grouped into one component per person."""
    with_ids = identity.with_identities(inputs.log(spark, data_dir).select(*IDENTITY_COLUMNS))
    return graph.identity_components(with_ids)


def approx_distinct_devices_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified devices per province and city."""
    users = identity.with_user(inputs.log(spark, data_dir))
    return sketches.approx_distinct_devices(users, ["provincename", "cityname"])


def approx_distinct_devices_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified devices per app id."""
    users = identity.with_user(inputs.log(spark, data_dir))
    return sketches.approx_distinct_devices(users, ["appid"])


def winprice_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of winning prices per province."""
    return sketches.winprice_quantiles(inputs.log(spark, data_dir), ["provincename"])


# ---------------------------------------------------------------- tags

def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged, sorted tags of every event."""
    tagged = tags.event_tags(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir),
                             inputs.stop_words(spark, data_dir))
    return tagged.select("sessionid", "tags")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of every event, stop words and words of the wrong length dropped."""
    tagged = tags.keyword_tags(inputs.log(spark, data_dir).select("sessionid", "keywords"),
                               inputs.stop_words(spark, data_dir))
    return tagged.select("sessionid", "tags")


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per keyword tag."""
    log = identity.with_user(inputs.log(spark, data_dir))
    tagged = tags.keyword_tags(log, inputs.stop_words(spark, data_dir))
    return profiles.keyword_frequency(tagged, UNKNOWN_KEYWORDS_TAG)


# ---------------------------------------------------------------- profiles

def identified_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, tag, weight) over identified events."""
    users = profiles.identified_users(inputs.log(spark, data_dir))
    tagged = tags.event_tags(users, inputs.dictionary(spark, data_dir), inputs.stop_words(spark, data_dir))
    return profiles.profile_counts(tagged)


def user_profiles_text_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weighted tag profiles of identified users, written as one text line per user.

    Fails if ``output`` exists.
    """
    out = run_dir(spark, "user_profiles_text_export")
    result = materialize(identified_profile_counts(spark, data_dir), f"{out}/rows")
    files.write_text(render.profile_lines(result), output or f"{out}/text", mode="errorifexists")
    return result


def user_profile_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per identified user with the whole profile as a map."""
    return profiles.nest_profiles(identified_profile_counts(spark, data_dir))


def top_tags_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five heaviest tags of each identified user."""
    return profiles.top_tags_per_user(identified_profile_counts(spark, data_dir), 5)


def audience_size_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified users and events per tag."""
    return profiles.audience_size_by_tag(identified_profile_counts(spark, data_dir))


def approx_audience_size_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated identified users per tag, from sketches over tagged events."""
    users = profiles.identified_users(inputs.log(spark, data_dir))
    tagged = tags.event_tags(users, inputs.dictionary(spark, data_dir), inputs.stop_words(spark, data_dir))
    return profiles.approx_audience_size_by_tag(tagged)


def unified_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag profiles per person, merging device identities linked through shared events.

    Weights are first counted per (user, tag), so the join to the person of
    each user moves one row per user and tag, not one per event, and a hot
    identity shared by many devices is collapsed before any shuffle.
    """
    out = run_dir(spark, "unified_user_profiles")
    log = inputs.log(spark, data_dir)
    components = materialize(
        graph.identity_components(identity.with_identities(log.select(*IDENTITY_COLUMNS))),
        f"{out}/components",
    )
    per_user = identified_profile_counts(spark, data_dir)
    person = components.select(F.col("identity").alias("user_id"), F.col("component_id").alias("person_id"))
    return (
        per_user.join(person, "user_id")
        .groupBy("person_id", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )


def user_profiles_geo_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Profiles of all users (anonymous ones too) with a business-area tag from the refreshed cache.

    Steps: write the geocoding worklist of uncached cells, refresh and store
    the area cache, look areas up by cell, tag, count, and write one text line
    per user, as the next version under ``output``.
    """
    out = run_dir(spark, "user_profiles_geo_job")
    log = inputs.log(spark, data_dir)
    cache = inputs.area_cache(spark, data_dir)
    geo_ops.uncached_cells(log, cache).write.mode("overwrite").parquet(f"{out}/uncached_cells")
    refreshed = geo_plans.refresh_and_store_cache(spark, data_dir, f"{out}/area_cache")
    cells = geo_ops.assign_geo_cells(identity.with_user(log))
    with_area = geo_ops.lookup_business_area(cells, refreshed)
    tagged = tags.event_tags(with_area, inputs.dictionary(spark, data_dir), inputs.stop_words(spark, data_dir),
                             extra=[business_area_tags(F.col("business"))])
    result = materialize(profiles.profile_counts(tagged), f"{out}/rows")
    files.write_text(render.profile_lines(result), files.next_version_path(spark, output or f"{out}/text"))
    return result

