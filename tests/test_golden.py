"""Hand-worked cases for parsing, funnels, app names, identities, tags, locations and text output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.functions.numbers import jvm_double, jvm_int
from bidlens.layout import FUNNEL_METRICS, LOG_COLUMNS
from bidlens.operators import apps, counts, funnel, geo, identity, profiles, tags
from bidlens.sinks import render
from bidlens.sources import raw_log
from bidlens.sources.dictionary import load_app_dictionary
from logrows import line_frame, log_frame, raw_line

FUNNEL_ROWS = """\
P1,C1,1,0,0,0,0,0,0,0,0,0,0
P1,C1,1,1,0,0,0,0,0,0,0,0,0
P1,C1,1,2,0,0,0,0,0,0,0,0,0
P1,C1,1,3,0,0,0,0,0,0,0,0,0
P1,C1,2,0,100000,1,1,1,1,200001,200001,2000,1000
P1,C2,3,0,100000,1,1,0,1,200001,200001,500,250
P1,C2,2,0,100000,1,1,1,1,200000,200000,4000,3000
P2,C1,2,0,99999,1,1,1,1,200001,200001,1000,1000
P2,C1,3,0,100000,1,0,1,1,200001,200001,1000,1000
P2,C1,2,0,100000,1,1,1,0,0,200001,1000,1000"""
FUNNEL_COLS = ["provincename", "cityname", "requestmode", "processnode", "adplatformproviderid", "iseffective",
               "isbilling", "isbid", "iswin", "adorderid", "adcreativeid", "winprice", "adpayment"]

EXPECTED_FUNNEL = {
    "sql": {
        ("P1", "C1"): (3, 2, 1, 1, 1, 1, 0, 1, 0, 2.0, 1.0),
        ("P1", "C2"): (0, 0, 0, 1, 2, 1, 1, 1, 1, 0.5, 0.25),
        ("P2", "C1"): (0, 0, 0, 0, 0, 2, 1, 2, 0, 0.0, 0.0),
    },
    "row": {
        ("P1", "C1"): (3, 0, 0, 1, 1, 1, 0, 1, 0, 2.0, 1.0),
        ("P1", "C2"): (0, 0, 0, 1, 1, 1, 1, 1, 1, 4.5, 3.25),
        ("P2", "C1"): (0, 0, 0, 0, 0, 2, 1, 2, 0, 0.0, 0.0),
    },
}


@pytest.fixture(scope="module")
def funnel_log(spark):
    rows = []
    for line in FUNNEL_ROWS.splitlines():
        vals = line.split(",")
        r = {}
        for c, v in zip(FUNNEL_COLS, vals):
            r[c] = v if c in ("provincename", "cityname") else (float(v) if c in ("winprice", "adpayment") else int(v))
        rows.append(r)
    return log_frame(spark, rows)


@pytest.mark.parametrize("rules", ["sql", "row"])
def test_funnel_hand_worked(funnel_log, rules):
    got = {
        (r.provincename, r.cityname): tuple(r[m] for m in FUNNEL_METRICS)
        for r in funnel.region_funnel(funnel_log, rules).collect()
    }
    assert got == EXPECTED_FUNNEL[rules]


def test_counts_and_orders(funnel_log):
    c = counts.city_counts(funnel_log)
    assert [tuple(r) for r in c.orderBy("provincename", "cityname").collect()] == [
        ("P1", "C1", 5), ("P1", "C2", 2), ("P2", "C1", 3)]
    assert [tuple(r)[:2] for r in c.orderBy("cityname", "provincename").collect()] == [
        ("P1", "C1"), ("P2", "C1"), ("P1", "C2")]
    assert [tuple(r) for r in counts.province_counts(funnel_log).orderBy("event_count", "provincename").collect()] == [
        ("P2", 3), ("P1", 7)]
    assert [tuple(r)[:2] for r in c.orderBy("provincename", "event_count", "cityname").collect()] == [
        ("P1", "C2"), ("P1", "C1"), ("P2", "C1")]


def test_sql_money_is_null_only_when_every_row_qualifies_without_price(spark):
    paid = {"adplatformproviderid": 100000, "iseffective": 1, "isbilling": 1, "iswin": 1,
            "adorderid": 200001, "adcreativeid": 200001}
    log = log_frame(spark, [
        {"provincename": "A", **paid},
        {"provincename": "B", **paid}, {"provincename": "B", **paid, "winprice": 3000.0},
        {"provincename": "C"},
    ])
    got = {r.provincename: r.dsp_spend for r in funnel.funnel(log, ["provincename"], "sql").collect()}
    assert got == {"A": None, "B": 3.0, "C": 0.0}
    row = {r.provincename: r.dsp_spend for r in funnel.funnel(log, ["provincename"], "row").collect()}
    assert row == {"A": 0.0, "B": 3.0, "C": 0.0}


def test_text_number_parsing(spark):
    texts = ["", "abc", "+1", "007", " 1", "1.5", "1e3", "2147483648", "1d", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(jvm_int("t").alias("i"), jvm_double("t").alias("d")).collect()
    assert [r.i for r in got] == [0, 0, 1, 7, 0, 0, 0, 0, 0, 0]
    assert [r.d for r in got] == [0.0, 0.0, 1.0, 7.0, 1.0, 1.5, 1000.0, 2147483648.0, 1.0, 0.0]


def test_text_ingest_keeps_complete_lines_and_line_counts_need_26_fields(spark):
    lines = line_frame(spark, [",".join(["x"] * n) for n in (25, 26, 84, 85, 86)] + ["", "short\r"])
    parsed = raw_log.parse_text_lines(lines)
    assert parsed.count() == 2
    assert counts.city_counts_from_lines(lines).agg(F.sum("event_count")).first()[0] == 4


def test_csv_ingest_nulls_and_quotes(spark):
    line = raw_line({0: "s1", 2: "12", 8: "x", 16: '"HW,MATE"', 24: "P", 41: " 2.5"})
    parsed = raw_log.parse_csv_lines(line_frame(spark, [line, "", "s2,1\r"])).collect()
    assert len(parsed) == 2
    first = parsed[0]
    assert first.sessionid == "s1" and first.adorderid == 12 and first.requestmode is None
    assert first.device == "HW,MATE"
    # The quoted comma does not shift later fields.
    assert first.provincename == "P" and first.winprice == 2.5
    assert first.appid is None
    assert parsed[1].sessionid == "s2" and parsed[1].advertisersid == 1 and parsed[1].mediatype is None


DICTIONARY_LINES = ["a1:Old", "a1:News", "a2:", "a3:Maps:Pro", "junk"]


@pytest.fixture(scope="module")
def dictionary(spark):
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(DICTIONARY_LINES)], "line_no bigint, value string")
    return load_app_dictionary(lines)


def test_dictionary_last_line_wins(dictionary):
    assert sorted(tuple(r) for r in dictionary.collect()) == [("a1", "News"), ("a2", ""), ("a3", "Maps")]


def test_app_name_filling(spark, dictionary):
    log = log_frame(spark, [
        {"appid": "a1", "appname": "Own"}, {"appid": "a1", "appname": ""}, {"appid": "a2"},
        {"appid": "a3", "appname": ""}, {"appid": "a9"}, {"appid": "", "appname": "Own"},
    ])
    store = dictionary
    j1 = [r.appname for r in apps.fill_app_name(apps.filter_has_app(log), dictionary).orderBy("sessionid").collect()]
    j2 = [r.appname for r in apps.fill_app_name_from_store(apps.filter_has_app(log), store).orderBy("sessionid").collect()]
    assert j1 == ["Own", "News", "", "Maps", "未知appname"]
    assert j2 == ["Own", "News", "未知appName", "Maps", "未知appName"]
    stop = spark.createDataFrame([("spam",)], "word string")
    t3 = tags.event_tags(log, dictionary, stop).orderBy("sessionid").collect()
    app_tags = [[t for t in r.tags if t.startswith("APP ")] for r in t3]
    assert app_tags == [["APP Own"], ["APP News"], ["APP "], ["APP Maps"], ["APP 未知appName"], ["APP Own"]]


def test_identity_resolution(spark):
    # Device identities made up for the test.
    log = log_frame(spark, [
        {"imei": "ab1", "mac": "x"}, {"mac": "x", "idfasha1": "ff"}, {"imeisha1": "ee"},
        {"androididsha1": "ee"}, {"imei": " "}, {"userid": "only"},
    ])
    got = identity.with_user(log).orderBy("sessionid").collect()
    assert [r.user_id for r in got[:5]] == ["AB1", "IDS:FF", "IMS:EE", "IMS:EE", " "]
    assert got[5].anonymous and got[5].user_id.startswith("ANON:")
    assert got[0].ids == ["AB1", "MAC:X"]
    assert identity.filter_identified(log).count() == 5


def test_profile_of_two_events(spark, dictionary):
    log = log_frame(spark, [
        {"imei": "u1", "adspacetype": 9, "adspacetypename": "banner", "appid": "a1",
         "adplatformproviderid": 100000, "client": 1, "networkmannername": "WIFI ", "ispname": " 移动",
         "keywords": "cars|cars|tv|spam|ninechars|football", "provincename": "P1", "cityname": "C1"},
        {"imei": "u1", "adspacetype": 123, "appid": "a9", "appname": "News", "client": 1,
         "networkmannername": "WIFI", "provincename": "P1"},
    ])
    stop = spark.createDataFrame([("spam",)], "word string")
    tagged = tags.event_tags(profiles.identified_users(log), dictionary, stop)
    got = {(r.user_id, r.tag): r.weight for r in profiles.profile_counts(tagged).collect()}
    assert got == {
        ("U1", "LC09"): 1, ("U1", "LC123"): 1, ("U1", "LNbanner"): 1, ("U1", "LN未知类型"): 1,
        ("U1", "APP News"): 2, ("U1", "CN 100000"): 1, ("U1", "CN 0"): 1, ("U1", "D00010001"): 2,
        ("U1", "D00020001 "): 1, ("U1", "D00020005 "): 1, ("U1", "D00030001 "): 1, ("U1", "D00030004 "): 1,
        ("U1", "Kcars"): 1, ("U1", "Kfootball"): 1, ("U1", "K未知"): 1, ("U1", "ZPP1"): 2, ("U1", "ZCC1"): 1,
    }


def test_keyword_lengths_count_utf16_units_and_keep_spaces(spark):
    log = log_frame(spark, [{"keywords": "tv |ab|\U0001F600\U0001F600|\U0001F600\U0001F600\U0001F600\U0001F600\U0001F600|CARS|cars|"}])
    stop = spark.createDataFrame([("CARS",)], "word string")
    got = tags.keyword_tags(log, stop).first().tags
    assert got == ["Kcars", "Ktv ", "K\U0001F600\U0001F600"]


LOCATIONS = [
    ("39.9201", "116.4548", "wx4g1gpz", True),
    ("31.2304", "121.4737", "wtw3sjq6", True),
    ("22.5431", "114.0579", "ws105ry7", True),
    ("57.64911", "10.40744", "u4pruydq", False),
    ("3.0", "100.0", "w0x15d1u", False),
    ("3.00001", "100.0", "w0x15d1u", True),
    ("", "100.0", None, False),
    ("abc", "100.0", None, False),
    ("91", "100.0", None, False),
    ("NaN", "100.0", None, False),
    (" 39.9201 ", "116.4548", "wx4g1gpz", True),
]


def test_geohash_cells_and_service_area(spark):
    log = log_frame(spark, [{"lat": la, "long": lo} for la, lo, _, _ in LOCATIONS])
    cells = geo.with_geo_cells(log).orderBy("sessionid").collect()
    assert [r.geohash for r in cells] == [g for _, _, g, _ in LOCATIONS]
    empty_cache = spark.createDataFrame([], "geohash string, business string")
    worklist = {r.geohash for r in geo.uncached_cells(log, empty_cache).collect()}
    assert worklist == {g for _, _, g, inside in LOCATIONS if inside}


def test_business_area_extraction(spark):
    def w(x):
        return f"renderReverse&&renderReverse({x})"
    # Geocoder answers made up for the test, some deliberately broken.
    bodies = [
        w('{"result":{"business":"A,B(x)"}}'),
        w('{"result":{"business":""},"pois":[{"tag":"mall"}]}'),
        w('{"result":{"business":"","pois":[{"tag":"mall"}]}}'),
        '{"result":{"business":"A"}}',
        w('{"status":302}'),
        w('{"result":{"business":"cut'),
        w('{"result":{"business":7}}'),
    ]
    df = spark.createDataFrame([(str(i), i, b) for i, b in enumerate(bodies)], "geohash string, fetched_at long, body string")
    got = [r.business for r in geo.extract_business_areas(df).orderBy("fetched_at").collect()]
    assert got == ["A,B(x)", "mall", "", "", "", "", ""]


def test_area_cache_refresh_is_idempotent(spark):
    cache = spark.createDataFrame([("c1", "Known"), ("c2", ""), ("c3", "")], "geohash string, business string")
    answers = spark.createDataFrame(
        [("c1", 1, "New"), ("c2", 1, "Old"), ("c2", 2, "Late"), ("c4", 5, "B"), ("c4", 5, "A"), ("c5", 1, "")],
        "geohash string, fetched_at long, business string")
    once = geo.refresh_area_cache(cache, answers)
    twice = geo.refresh_area_cache(once, answers)
    expected = [("c1", "Known"), ("c2", "Late"), ("c3", ""), ("c4", "B")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_lookup_ignores_service_area_and_keeps_rows(spark):
    log = log_frame(spark, [{"lat": "57.64911", "long": "10.40744"}, {"lat": "39.9201", "long": "116.4548"},
                            {"lat": "x", "long": "1"}, {"lat": "39.9201", "long": "116.4548"}])
    cache = spark.createDataFrame([("u4pruydq", "Abroad"), ("wx4g1gpz", "North,Centre")], "geohash string, business string")
    got = [r.business for r in geo.lookup_business_area(geo.assign_geo_cells(log), cache).orderBy("sessionid").collect()]
    assert got == ["Abroad", "North,Centre", "", "North,Centre"]


def test_text_renderings(spark, funnel_log):
    c = render.key_count_lines(counts.city_counts(funnel_log), ["provincename", "cityname"])
    assert "((P1,C1),5)" in {r.value for r in c.collect()}
    f = render.funnel_lines(funnel.region_funnel(funnel_log, "row"), ["provincename", "cityname"])
    assert "((P1,C1),List(3.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0, 2.0, 1.0))" in {r.value for r in f.collect()}
    prof = spark.createDataFrame([("U1", "ZPP1", 2), ("U1", "Kcars", 1)], "user_id string, tag string, weight bigint")
    assert render.profile_lines(prof).first().value == "(U1,List((Kcars,1), (ZPP1,2)))"


def test_layout_has_85_columns():
    assert len(LOG_COLUMNS) == 85 and len(set(LOG_COLUMNS)) == 85


def test_quarantine_reasons(spark):
    from bidlens.operators.quality import quarantine

    # Log lines made up for the test, most deliberately malformed.
    good = raw_line({0: "s", 1: "+12", 9: " 1.5e3 ", 41: "NaN", 44: "-Infinity"})
    lines = [
        "", ",,,", "a,b\r", good, good + ",extra", raw_line({1: " 1"}), raw_line({1: "2147483648"}),
        raw_line({9: "1d"}), raw_line({9: "inf"}), raw_line({16: "x y"}), good + "\r",
    ]
    bad, ok = quarantine(line_frame(spark, lines))
    got = {r.line_id: (r.reason, r.field_count) for r in bad.collect()}
    assert got == {0: ("empty", 1), 1: ("short", 4), 2: ("short", 2), 4: ("long", 86), 5: ("bad_number", 85),
                   6: ("bad_number", 85), 7: ("bad_number", 85), 8: ("bad_number", 85)}
    assert sorted(r.line_id for r in ok.collect()) == [3, 9, 10]


def test_normalize_option_corrects_codes_prefix_and_bare_area(spark, dictionary):
    from bidlens.functions import tags as T

    log = log_frame(spark, [{"androididsha1": "ee", "networkmannername": " WIFI", "ispname": "电信 "}])
    assert identity.with_user(log).first().user_id == "IMS:EE"
    assert identity.with_user(log, normalize=True).first().user_id == "ADS:EE"
    stop = spark.createDataFrame([("spam",)], "word string")
    strict = tags.event_tags(log, dictionary, stop).first().tags
    fixed = tags.event_tags(log, dictionary, stop, normalize=True).first().tags
    assert "D00020005 " in strict and "D00030003 " in strict
    assert "D00020001" in fixed and "D00030003" in fixed
    areas = spark.createDataFrame([("",), (None,), ("A,B",)], "business string")
    assert [r.t for r in areas.select(T.business_area_tags(F.col("business")).alias("t")).collect()] == [
        ["Q"], ["Q"], ["QA,B"]]
    assert [r.t for r in areas.select(T.business_area_tags(F.col("business"), normalize=True).alias("t")).collect()] == [
        [], [], ["QA,B"]]


def test_late_arrival_report(spark, out_dir):
    from bidlens.plans import ingest

    def line(t):
        return raw_line({0: "s", 11: t})

    rows = [
        (0, "adlog-2026-03-02-05-p01.log", line("2026-03-02 04:00:00")),  # exactly one hour: not late
        (1, "adlog-2026-03-02-05-p01.log", line("2026-03-02 03:59:59")),  # late by 3601 s
        (2, "adlog-2026-03-02-05-p01.log", line("2026/02/28 05:00:00")),  # late by two days
        (3, "adlog-2026-03-02-05-p01.log", line("2026-02-30 01:00:00")),  # not a valid time
        (4, "adlog-2026-03-02-05-p01.log", ""),  # blank: not a parsed row
        (5, "adlog-2026-03-02-06-p02.log", line("2026-03-02 06:10:00")),
    ]
    table = spark.createDataFrame(rows, "line_id bigint, file_name string, value string")
    table.write.parquet(f"{out_dir}/raw_log_lines.parquet")
    got = {r.file_name: tuple(r)[1:] for r in ingest.late_arrival_report(spark, out_dir).collect()}
    assert got == {"adlog-2026-03-02-05-p01.log": (4, 2, 2 * 86400), "adlog-2026-03-02-06-p02.log": (1, 0, None)}


def test_business_area_needs_one_whole_object(spark):
    # Answers made up for the test; the first has junk after the object.
    bodies = ['renderReverse&&renderReverse({"result":{"business":"A"}} junk)',
              'renderReverse&&renderReverse( {"result":{"business":"B"}} )']
    df = spark.createDataFrame([(str(i), i, b) for i, b in enumerate(bodies)], "geohash string, fetched_at long, body string")
    assert [r.business for r in geo.extract_business_areas(df).orderBy("fetched_at").collect()] == ["", "B"]


def test_quarantine_run_writes_both_sides_in_one_pass(spark, out_dir):
    from bidlens.operators.quality import classify_and_type, quarantine
    from bidlens.plans.ingest import read_quarantine_run

    # Log lines made up for the test, some deliberately malformed.
    lines = line_frame(spark, [raw_line({0: "a", 1: "7", 9: "1.5"}), raw_line({1: "x"}), "short,line",
                               raw_line({0: "b", 41: " 3e2 "}) + "\r"])
    table = classify_and_type(lines)
    table.write.partitionBy("status").parquet(f"{out_dir}/lines")
    bad = read_quarantine_run(spark, f"{out_dir}/lines", table.schema, "bad")
    good = read_quarantine_run(spark, f"{out_dir}/lines", table.schema, "good")
    assert sorted((r.line_id, r.reason) for r in bad.collect()) == [(1, "bad_number"), (2, "short")]
    expected = raw_log.parse_text_lines(quarantine(lines)[1], carry=["line_id", "file_name"])
    assert sorted(tuple(r) for r in good.collect()) == sorted(tuple(r) for r in expected.collect())
    only_good = classify_and_type(line_frame(spark, [raw_line({0: "c"})]))
    only_good.write.partitionBy("status").parquet(f"{out_dir}/clean")
    assert read_quarantine_run(spark, f"{out_dir}/clean", only_good.schema, "bad").count() == 0
