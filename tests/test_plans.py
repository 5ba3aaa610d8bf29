"""Physical plan shape: no Python evaluation, no cartesian product, pruned scans, one exchange per aggregate."""

from __future__ import annotations

import pytest

from bidlens.plans import apps, geo, ingest, profiles, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    reports.region_funnel_db_export, reports.region_funnel_rollup, reports.funnel_by_carrier,
    reports.media_funnel_from_log, reports.top_cities_per_province, reports.hourly_traffic_by_province,
    profiles.event_tags, profiles.identified_profile_counts, profiles.device_activity_summary,
    profiles.approx_audience_size_by_tag, geo.lookup_business_area, geo.uncached_cells,
    geo.extract_business_areas, apps.app_store_changes, ingest.column_quality_report,
    ingest.late_arrival_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_nodes(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_region_funnel_reads_only_its_columns_and_shuffles_once(spark, sf001):
    df = reports.region_funnel_db_export(spark, sf001)
    df._jdf.queryExecution().executedPlan()
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert read_schema.split("struct<", 1)[1].count(":") == 13
    tree = text.split("\n\n", 1)[0]
    assert tree.count("Exchange (") == 1


def test_identity_filter_reaches_the_scan(spark, sf001):
    df = profiles.identified_profile_counts(spark, sf001)
    assert "PushedFilters: [Or(" in df._jdf.queryExecution().explainString(
        df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_small_side_inputs_are_broadcast(spark, sf001):
    text = plan_text(profiles.event_tags(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
