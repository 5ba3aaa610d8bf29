"""A hot key holding a third of the rows: results stay exact and counting pre-aggregates before shuffling."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bidlens.operators import funnel, graph, identity, profiles, tags
from logrows import log_frame

# A shared placeholder device id of the kind many SDKs send; all rows here are made up for the test.
JUNK_IMEI = "000000000000000"


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        rows.append({
            "imei": JUNK_IMEI if hot else None,
            "mac": f"m{rng.randint(0, 400)}",
            "appid": "A1000001" if hot else f"A{rng.randint(0, 50)}",
            "provincename": "P" if hot else f"P{rng.randint(0, 5)}",
            "client": rng.choice([1, 2, 3, None]),
            "requestmode": rng.choice([1, 2, 3]),
            "processnode": rng.randint(0, 3),
            "keywords": rng.choice(["cars|tv", None, "news|sport|news"]),
        })
    return rows, log_frame(spark, rows).repartition(8)


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_counts_exact_and_partial(spark, skewed):
    rows, log = skewed
    dictionary = spark.createDataFrame([("A1000001", "Hot")], "appid string, appname string")
    stop = spark.createDataFrame([("tv",)], "word string")
    counted = profiles.profile_counts(tags.event_tags(profiles.identified_users(log), dictionary, stop))
    got = {(r.user_id, r.tag): r.weight for r in counted.collect()}
    expected = Counter()
    for r in rows:
        user = r["imei"] or f"MAC:{r['mac'].upper()}"
        expected[(user, {1: "D00010001", 2: "D00010002", 3: "D00010003"}.get(r["client"], "D00010004"))] += 1
    assert {k: v for k, v in got.items() if k[1].startswith("D0001")} == dict(expected)
    assert got[(JUNK_IMEI, "APP Hot")] == 1000
    assert "partial_count" in _executed(counted)


def test_funnel_over_hot_province_is_exact(spark, skewed):
    rows, log = skewed
    got = {r.provincename: r.raw_requests for r in funnel.funnel(log, ["provincename"], "sql").collect()}
    expected = Counter(r["provincename"] for r in rows if r["requestmode"] == 1 and r["processnode"] >= 1)
    assert {k: v for k, v in got.items() if v} == dict(expected)


def test_components_through_a_junk_identity(spark, skewed):
    rows, log = skewed
    comps = graph.identity_components(identity.with_identities(log)).collect()
    hub = {r.identity: r for r in comps}[JUNK_IMEI]
    linked = {f"MAC:{r['mac'].upper()}" for r in rows if r["imei"]} | {JUNK_IMEI}
    assert hub.component_size >= len(linked)
    assert all({r.identity: r for r in comps}[i].component_id == hub.component_id for i in linked)
