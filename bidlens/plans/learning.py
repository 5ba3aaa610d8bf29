"""Jobs that learn from the log: click chances, user segments, app recommendations and patterns of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.eventtime import event_hour_text
from bidlens.functions.tags import UNKNOWN_KEYWORDS_TAG
from bidlens.functions.text import not_blank
from bidlens.operators import bidding, identity, learning, patterns, tags
from bidlens.operators.apps import filter_has_app
from bidlens.plans import inputs
from bidlens.plans.profiles import identified_profile_counts
from bidlens.workspace import ensure_checkpoint_dir, materialize, run_dir


def click_probability(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The chance that each impression or click was a click, judged by its tags.

    Stores the fitted weights, one row per tag, and the model itself for
    scoring new events, in ``weights`` and ``model`` under ``output``.
    """
    out = output or run_dir(spark, "click_probability")
    seen = inputs.log(spark, data_dir).where("iseffective = 1 and requestmode in (2, 3)")
    tagged = tags.event_tags(seen, inputs.dictionary(spark, data_dir), inputs.stop_words(spark, data_dir))
    exposures = materialize(tagged.select("sessionid", (F.col("requestmode") == 3).alias("clicked"), "tags"), f"{out}/exposures")
    model = learning.fit_click_model(exposures)
    if model is None:
        return exposures.select("sessionid", "clicked", F.lit(0.0).alias("click_probability"))
    model.weights(spark).write.parquet(f"{out}/weights")
    if model.pipeline:
        model.pipeline.save(f"{out}/model")
    return model.score(exposures).select("sessionid", "clicked", "click_probability")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten segments of identified users with similar tag profiles, and each user's distance from the segment's mean."""
    profiles = materialize(identified_profile_counts(spark, data_dir), f"{run_dir(spark, 'user_segments')}/profiles")
    return learning.segment_users(profiles)


def app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each identified user ten apps not used yet, from the apps that similar users use. Stores all vectors."""
    ensure_checkpoint_dir(spark)
    log = filter_has_app(identity.filter_identified(inputs.log(spark, data_dir)))
    visits = identity.with_user(log).groupBy("user_id", "appid").agg(F.count(F.lit(1)).alias("n"))
    return learning.fit_app_taste(materialize(visits, f"{run_dir(spark, 'app_recommendations')}/visits")).recommend()


def keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that often occur together on events, with how much more often than chance."""
    tagged = tags.keyword_tags(inputs.log(spark, data_dir).select("keywords"), inputs.stop_words(spark, data_dir))
    words = tagged.select(F.array_remove("tags", UNKNOWN_KEYWORDS_TAG).alias("items")).where(F.size("items") > 0)
    found = patterns.closed_sets(materialize(words, f"{run_dir(spark, 'keyword_sets')}/words"))
    return found.withColumnRenamed("items", "keywords")


def audience_overlap(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Estimated users that two advertisers both reach, and that at least one of them reaches.

    Stores one summary per advertiser. With ``summaries``, a folder of an
    earlier run, its summaries are merged in.
    """
    seen = inputs.log(spark, data_dir).where("requestmode = 2 and iseffective = 1 and advertisersid is not null")
    users = identity.with_user(identity.filter_identified(seen))
    sketches = patterns.audience_sketches(users, "advertisersid")
    if summaries:
        sketches = patterns.merge_sketches(spark.read.parquet(summaries), sketches, "advertisersid")
    stored = materialize(sketches, f"{run_dir(spark, 'audience_overlap')}/summaries")
    return patterns.audience_overlap(stored, "advertisersid").withColumnsRenamed({"group_a": "advertiser_a", "group_b": "advertiser_b"})


def traffic_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's share of the traffic as a row of levels: a new one starts where the share changed lastingly."""
    app = F.when(not_blank("appid"), F.col("appid"))
    hours = inputs.log(spark, data_dir).groupBy(app.alias("appid"), event_hour_text("requestdate").alias("event_hour"))
    counts = hours.agg(F.count(F.lit(1)).alias("event_count"))
    return patterns.level_shifts(
        materialize(counts.where(F.col("event_hour").isNotNull()), f"{run_dir(spark, 'traffic_level_shifts')}/hours"), "appid"
    )


def win_rate_by_bid(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How likely each platform's bids win at each price, never falling as the price rises. Stores the rates for bidding."""
    rates = bidding.win_rates(bidding.bid_counts(inputs.log(spark, data_dir)))
    return materialize(rates, output or f"{run_dir(spark, 'win_rate_by_bid')}/rates")
