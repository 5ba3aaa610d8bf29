"""Identity components against a brute-force union-find; sketches against exact counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidlens.operators import graph, identity, sketches
from bidlens.plans import profiles as profile_jobs
from logrows import log_frame


def union_find_components(rows: list[list[str]]) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        label = min(nodes)
        for n in nodes:
            out[n] = (label, len(nodes))
    return out


def _components(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "ids array<string>")
    return {r.identity: (r.component_id, r.component_size) for r in graph.identity_components(df).collect()}


def test_components_match_union_find_on_chains_and_hubs(spark):
    rows = [
        ["A", "B"], ["B", "C"], ["C", "D"], ["D", "E"],  # a chain
        ["Z"], ["Y", "Y"],  # singletons, one repeated on its row
        ["H", "p1"], ["H", "p2"], ["p3", "H"], ["p4", "H", "p5"],  # a hub shared by many devices
        ["q9", "q1"], ["q8", "q9"], ["q1", "q7"],
        [],
    ]
    assert _components(spark, rows) == union_find_components(rows)


def test_components_match_union_find_on_random_graph(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    rows = [rng.sample(nodes, rng.randint(1, 4)) for _ in range(260)]
    # A long path, whose diameter would need many rounds of plain label propagation.
    path = [f"path{i:04d}" for i in range(200)]
    rows += [[path[i + 1], path[i]] for i in range(len(path) - 1)]
    assert _components(spark, rows) == union_find_components(rows)


def test_components_of_stored_log_match_union_find(spark, sf001):
    got = {r.identity: (r.component_id, r.component_size)
           for r in profile_jobs.identity_graph_components(spark, sf001).collect()}
    rows = [r.ids for r in profile_jobs.device_identities(spark, sf001).collect()]
    assert got == union_find_components(rows)


def _within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


def test_approx_devices_within_five_percent(spark, sf001):
    users = identity.with_user(spark.read.parquet(f"{sf001}/ad_events.parquet"))
    exact = users.groupBy("provincename", "cityname").agg(
        F.count_distinct(F.when(~F.col("anonymous"), F.col("user_id"))).alias("exact"))
    exact = {(r.provincename, r.cityname): r.exact for r in exact.collect()}
    est = {(r.provincename, r.cityname): r.approx_devices
           for r in profile_jobs.approx_distinct_devices_by_city(spark, sf001).collect()}
    assert exact and set(exact) == set(est)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_audience_within_five_percent(spark, sf001):
    exact = {r.tag: r.users for r in profile_jobs.audience_size_by_tag(spark, sf001).collect()}
    est = {r.tag: r.approx_users for r in profile_jobs.approx_audience_size_by_tag(spark, sf001).collect()}
    assert set(exact) == set(est)
    assert all(_within(est[t], exact[t]) for t in exact)


def test_winprice_quantiles_close_to_exact(spark):
    rng = random.Random(3)
    rows = [{"provincename": p, "iswin": 1, "winprice": float(rng.randint(1, 5000))}
            for p in ("A", "B") for _ in range(2000)]
    rows += [{"provincename": "C", "iswin": 1, "winprice": 5.0}, {"provincename": "C", "iswin": 0, "winprice": 9.0},
             {"provincename": None, "iswin": 1, "winprice": None}]
    log = log_frame(spark, rows)
    got = {r.provincename: r for r in sketches.winprice_quantiles(log, ["provincename"]).collect()}
    assert set(got) == {"A", "B", "C"}
    for p in ("A", "B"):
        values = sorted(r["winprice"] for r in rows if r["provincename"] == p)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            est_rank = sum(1 for v in values if v <= got[p][col]) - 1
            assert abs(est_rank - exact_rank) <= 0.01 * n or _within(got[p][col], values[exact_rank])
        assert got[p].wins == n
    assert (got["C"].wins, got["C"].p50, got["C"].p90) == (1, 5.0, 5.0)


@pytest.mark.parametrize("rounds", [1])
def test_components_fail_loudly_when_rounds_run_out(spark, rounds):
    rows = [[f"x{i + 1:03d}", f"x{i:03d}"] for i in range(40)]
    df = spark.createDataFrame([(r,) for r in rows], "ids array<string>")
    nodes = df.select(F.explode("ids").alias("identity"))
    with pytest.raises(RuntimeError):
        graph.connected_components(nodes, graph.star_edges(df), max_rounds=rounds)


def test_unified_profiles_match_brute_force(spark, sf001):
    components = union_find_components([r.ids for r in profile_jobs.device_identities(spark, sf001).collect()])
    expected: dict[tuple[str, str], int] = {}
    for r in profile_jobs.identified_profile_counts(spark, sf001).collect():
        key = (components[r.user_id][0], r.tag)
        expected[key] = expected.get(key, 0) + r.weight
    got = {(r.person_id, r.tag): r.weight for r in profile_jobs.unified_user_profiles(spark, sf001).collect()}
    assert got == expected


def test_nested_profiles_hold_the_long_rows(spark, sf001):
    rows = profile_jobs.identified_profile_counts(spark, sf001).collect()
    expected: dict[str, dict[str, int]] = {}
    for r in rows:
        expected.setdefault(r.user_id, {})[r.tag] = r.weight
    got = {r.user_id: (dict(r.profile), r.tag_count) for r in profile_jobs.user_profile_nested(spark, sf001).collect()}
    assert got == {u: (p, len(p)) for u, p in expected.items()}


def test_stored_winprice_quantiles_within_tolerance(spark, sf001):
    values: dict = {}
    for r in spark.read.parquet(f"{sf001}/ad_events.parquet").where("iswin = 1 AND winprice IS NOT NULL").collect():
        values.setdefault(r.provincename, []).append(r.winprice)
    got = {r.provincename: r for r in profile_jobs.winprice_quantiles_by_province(spark, sf001).collect()}
    assert set(got) == set(values)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[p].wins == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            est_rank = sum(1 for v in vs if v <= got[p][col]) - 1
            assert abs(est_rank - exact_rank) <= 0.01 * n or _within(got[p][col], vs[exact_rank])


def test_small_components_match_union_find(spark):
    """Each graph is run by itself: a long chain elsewhere would hide an early end of the rounds."""
    import random

    from bidlens.operators.graph import component_roots

    rng = random.Random(3)
    graphs = [[(3, 1), (3, 2)], [(3, 2), (2, 0), (4, 1), (4, 3)]]
    graphs += [[(max(p), min(p)) for p in (rng.sample(range(7), 2) for _ in range(rng.randint(1, 7)))] for _ in range(6)]
    for edges in graphs:
        root = {n: n for e in edges for n in e}
        for _ in root:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        got = {r.hi: r.lo for r in component_roots(spark.createDataFrame(edges, "hi long, lo long")).collect()}
        assert got == {n: r for n, r in root.items() if n != r}
