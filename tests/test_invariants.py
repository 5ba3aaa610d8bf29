"""Relations that must hold between reports, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from bidlens.operators import apps, counts, funnel, geo, identity
from bidlens.plans import apps as app_jobs
from bidlens.plans import inputs, profiles, reports


def test_counts_add_up(spark, sf001):
    log = inputs.log(spark, sf001)
    total = log.count()
    cities = counts.city_counts(log)
    assert cities.agg(F.sum("event_count")).first()[0] == total
    by_province = cities.groupBy("provincename").agg(F.sum("event_count").alias("event_count"))
    assert oracle.spark_rows(by_province) == oracle.spark_rows(counts.province_counts(log))


def test_sql_requests_narrow_and_rollup_adds_up(spark, sf001):
    rows = reports.region_funnel_rollup(spark, sf001).collect()
    for r in rows:
        assert r.raw_requests >= r.valid_requests >= r.ad_requests
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    cities = [r for r in rows if r.level == "city"]
    assert total[0].raw_requests == sum(r.raw_requests for r in cities)
    assert total[0].bids == sum(r.bids for r in cities)


def test_daily_funnel_sums_to_region_funnel(spark, sf001):
    daily = reports.daily_region_funnel(spark, sf001).groupBy("provincename", "cityname").agg(
        *[F.sum(m).cast("long").alias(m) for m in ["raw_requests", "bids", "wins", "clicks"]])
    region = reports.region_funnel_db_export(spark, sf001).select(
        "provincename", "cityname", "raw_requests", "bids", "wins", "clicks")
    assert oracle.spark_rows(daily) == oracle.spark_rows(region)


def test_lookups_keep_row_count(spark, sf001):
    log = inputs.log(spark, sf001)
    n = log.count()
    assert apps.fill_app_name(log, inputs.dictionary(spark, sf001)).count() == n
    assert apps.fill_app_name_from_store(log, inputs.app_store(spark, sf001)).count() == n
    assert geo.lookup_business_area(geo.assign_geo_cells(log), inputs.area_cache(spark, sf001)).count() == n


def test_os_tag_weights_add_up_to_user_events(spark, sf001):
    prof = profiles.identified_profile_counts(spark, sf001)
    os_weights = prof.where(F.col("tag").startswith("D0001")).groupBy("user_id").agg(F.sum("weight").alias("w"))
    events = identity.with_user(identity.filter_identified(inputs.log(spark, sf001))).groupBy("user_id").count()
    mismatched = os_weights.join(events, "user_id", "full").where(
        F.col("w").isNull() | F.col("count").isNull() | (F.col("w") != F.col("count")))
    assert mismatched.count() == 0


def test_unified_profiles_keep_total_weight(spark, sf001):
    unified = profiles.unified_user_profiles(spark, sf001).agg(F.sum("weight")).first()[0]
    per_user = profiles.identified_profile_counts(spark, sf001).agg(F.sum("weight")).first()[0]
    assert unified == per_user


def test_publish_is_idempotent(spark, sf001):
    store = inputs.app_store(spark, sf001)
    dictionary = inputs.dictionary(spark, sf001)
    once = apps.publish_app_dictionary(store, dictionary)
    twice = apps.publish_app_dictionary(once, dictionary)
    assert oracle.spark_rows(once) == oracle.spark_rows(twice)
    assert apps.app_store_changes(once, dictionary).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = inputs.log(spark, sf001)
    a = funnel.region_funnel(log, "sql")
    b = funnel.region_funnel(log.repartition(37, "sessionid"), "sql")
    assert oracle.spark_rows(a) == oracle.spark_rows(b)


def test_long_stop_lists_leave_other_tags_alone(spark, sf001):
    from bidlens.operators import tags

    log, dictionary, stop = inputs.log(spark, sf001), inputs.dictionary(spark, sf001), inputs.stop_words(spark, sf001)
    long_list = stop.select("word").unionByName(spark.createDataFrame([(f"w{i:05}",) for i in range(10_500)], "word string"))
    short, long = (tags.event_tags(log, dictionary, words).select("sessionid", "tags") for words in (stop, long_list))
    assert oracle.spark_rows(short) == oracle.spark_rows(long)


def test_conflicting_dictionary_ids_include_winner(spark, sf001):
    for r in app_jobs.app_dictionary_conflicts(spark, sf001).collect():
        assert r.name_count == len(r.names) >= 2 and r.winning_name in r.names


def test_long_stop_lists_remove_every_word(spark):
    from bidlens.operators import tags

    words = [f"w{i:05}" for i in range(10_500)]
    stop = spark.createDataFrame([(w,) for w in words], "word string")
    log = spark.createDataFrame([("w00001|cars|w10499|w10500",), (None,)], "keywords string")
    got = [r.tags for r in tags.keyword_tags(log, stop).collect()]
    assert got == [["Kcars", "Kw10500"], ["K未知"]]
