"""The building-block jobs agree with the full reports they are part of."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from bidlens.operators import funnel
from bidlens.plans import catalog, inputs, profiles, reports
from logrows import log_frame

TAGGERS = [
    catalog.tag_ad_slot_type, catalog.tag_ad_slot_name, catalog.tag_app, catalog.tag_channel, catalog.tag_os,
    catalog.tag_network, catalog.tag_carrier, catalog.tag_keywords, catalog.tag_province, catalog.tag_city,
]


def test_single_taggers_make_up_event_tags(spark, sf001):
    merged = None
    for job in TAGGERS:
        part = job(spark, sf001).withColumnRenamed("tags", job.__name__)
        merged = part if merged is None else merged.join(part, "sessionid")
    # sessionid repeats on repeated rows, so compare as multisets of (sessionid, tags).
    union = merged.select("sessionid", F.array_sort(F.array_distinct(F.concat(*[F.col(j.__name__) for j in TAGGERS]))).alias("tags"))
    whole = profiles.event_tags(spark, sf001)
    assert oracle.spark_rows(union.distinct()) == oracle.spark_rows(whole.distinct())


def test_metric_families_are_columns_of_the_funnel(spark, sf001):
    full = reports.region_funnel_db_export(spark, sf001)
    for job, metrics in [
        (catalog.request_metrics, funnel.REQUEST_METRICS), (catalog.bid_metrics, funnel.BID_METRICS),
        (catalog.win_metrics, funnel.WIN_METRICS), (catalog.ad_exposure_metrics, funnel.AD_EXPOSURE_METRICS),
        (catalog.media_exposure_metrics, funnel.MEDIA_EXPOSURE_METRICS), (catalog.spend_metrics, funnel.SPEND_METRICS),
    ]:
        expected = full.select("provincename", "cityname", *metrics)
        assert oracle.spark_rows(job(spark, sf001)) == oracle.spark_rows(expected)


def test_filters_match_the_parsers(spark, sf001):
    assert catalog.filter_complete_records(spark, sf001).count() == catalog.ingest_text(spark, sf001).count()
    assert catalog.coerce_fields(spark, sf001).count() == inputs.raw_lines(spark, sf001).count()
    log = inputs.log(spark, sf001)
    assert catalog.filter_has_app(spark, sf001).count() == log.where("appid IS NOT NULL AND appid <> ''").count()
    ids = profiles.device_identities(spark, sf001)
    assert catalog.filter_identified(spark, sf001).count() == ids.where(F.size("ids") > 0).count()


def test_service_area_filter_is_strict(spark, sf001):
    rows = catalog.filter_service_area(spark, sf001).collect()
    assert rows and all(3 < r.lat < 54 and 73 < r.long < 136 and r.geohash for r in rows)


def test_drop_stop_words_keeps_order_and_other_words(spark, out_dir):
    log = log_frame(spark, [{"keywords": "b|spam|a||spam "}, {"keywords": None}])
    log.write.parquet(f"{out_dir}/ad_events.parquet")
    spark.createDataFrame([("spam",)], "word string").write.parquet(f"{out_dir}/stop_words.parquet")
    got = [r.keywords for r in catalog.drop_stop_words(spark, out_dir).orderBy("sessionid").collect()]
    assert got == [["b", "a", "", "spam "], None]
