"""Stores that grow from run to run: the app-name history and the daily area cache."""

from __future__ import annotations

import random
from datetime import UTC, datetime

from bidlens.plans import apps, geo


def write_tables(spark, folder: str, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def history_by_hand(store, lines):
    """Periods [version, name, from, to] per app id, applying line after line."""
    periods = {appid: [[1, name, None, None]] for appid, name in store}
    for line, value in lines:
        if ":" not in value:
            continue
        appid, name = value.split(":")[:2]
        own = periods.setdefault(appid, [])
        if own and own[-1][1] == name:
            continue
        if own:
            own[-1][3] = line
        own.append([len(own) + 1, name, line, None])
    return {(appid, *p) for appid, own in periods.items() for p in own}


def test_name_history_goes_on_from_run_to_run(spark, out_dir):
    rng = random.Random(1)
    store = [(f"A{i}", rng.choice(["x", "y", "", None])) for i in range(12)]
    lines = [(i, rng.choice(["no colon", "", *[f"A{rng.randrange(20)}:{rng.choice(['x', 'y', ''])}"] * 9])) for i in range(1, 400)]
    tables = {"app_store": (store, "appid string, appname string")}
    root = f"{out_dir}/history"
    for upto in (150, 150, 399):
        data = write_tables(spark, f"{out_dir}/{upto}", app_dict_lines=(lines[:upto], "line_no long, value string"), **tables)
        got = apps.app_name_history(spark, data, root).collect()
        assert {tuple(r) for r in got} == history_by_hand(store, lines[:upto])
        assert len(got) == len(history_by_hand(store, lines[:upto]))
    assert {tuple(r) for r in apps.app_name_history(spark, data).collect()} == history_by_hand(store, lines)
    current = {(r.appid, r.appname) for r in got if r.to_line is None}
    assert current == {tuple(r) for r in apps.publish_app_dictionary(spark, data).select("appid", "appname").collect()}


def test_each_day_of_answers_builds_on_the_cache_before(spark, out_dir):
    body = lambda area: 'renderReverse&&renderReverse({"status":0,"result":{"business":"%s"}})' % area
    at = lambda day, hour: datetime(2026, 3, day, hour, tzinfo=UTC)
    cache = [("known", "old"), ("empty", ""), ("never", "")]
    answers = [
        ("known", at(1, 1), body("new")), ("empty", at(2, 23), body("late")), ("empty", at(2, 5), body("early")), ("empty", at(3, 0), body("later")),
        ("fresh", at(1, 0), body("")), ("fresh", at(3, 9), body("a")), ("fresh", at(3, 9), body("b")), ("never", at(1, 2), "broken"),
    ]
    data = write_tables(
        spark, f"{out_dir}/data", area_cache=(cache, "geohash string, business string"),
        geocoder_responses=(answers, "geohash string, fetched_at timestamp, body string"),
    )
    want = {("known", "old", None), ("empty", "late", "2026-03-02"), ("never", "", None), ("fresh", "b", "2026-03-03")}
    for run in (1, 2):
        got = geo.area_cache_daily_refresh(spark, data, f"{out_dir}/cache").collect()
        assert {(r.geohash, r.business, r.resolved_on and str(r.resolved_on)) for r in got} == want
        versions = spark.read.option("basePath", f"{out_dir}/cache").parquet(f"{out_dir}/cache").select("version").distinct().count()
        assert versions == 3 * run


def test_daily_refresh_ends_like_one_refresh_where_answers_agree(spark, sf001):
    daily = geo.area_cache_daily_refresh(spark, sf001)
    at_once = {r.geohash: r.business for r in geo.refresh_area_cache(spark, sf001).collect()}
    assert {r.geohash for r in daily.collect()} == set(at_once)
    assert {r.geohash for r in daily.where("business != ''").collect()} == {g for g, b in at_once.items() if b}
