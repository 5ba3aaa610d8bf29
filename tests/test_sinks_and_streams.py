"""Output layouts, order and save modes; streaming state across restarts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

import oracle
from bidlens.operators import counts, funnel
from bidlens.plans import apps, reports
from bidlens.sinks import files
from logrows import log_frame, raw_line


def _part_files(path, suffix):
    return sorted(glob.glob(os.path.join(path, "**", f"part-*{suffix}"), recursive=True))


def test_ordered_json_is_one_sorted_file(spark, out_dir):
    log = log_frame(spark, [{"provincename": p} for p in ["B", "A", "B", None, "", "C", "C", "C"]])
    path = f"{out_dir}/json"
    files.write_json_ordered(counts.province_counts(log), path, ["event_count", "provincename"])
    parts = _part_files(path, ".json")
    assert len(parts) == 1
    back = files.read_json(spark, path, reports.PROVINCE_COUNT_SCHEMA).collect()
    assert [tuple(r) for r in back] == [(None, 1), ("", 1), ("A", 1), ("B", 2), ("C", 3)]
    files.write_json_ordered(counts.province_counts(log), path, ["event_count", "provincename"], mode="overwrite")


def test_partitioned_json_refuses_existing_path(spark, out_dir):
    log = log_frame(spark, [{"provincename": "P", "cityname": "C"}])
    path = f"{out_dir}/json"
    files.write_json_partitioned(counts.city_counts(log), path, ["provincename", "cityname"], ["provincename"])
    assert os.path.isdir(f"{path}/provincename=P/cityname=C")
    with pytest.raises(AnalysisException):
        files.write_json_partitioned(counts.city_counts(log), path, ["provincename", "cityname"], ["provincename"])


def test_province_folders_are_sorted_by_count_then_city(spark, out_dir):
    values = []
    for prov, city, n in [("P1", "b", 2), ("P1", "a", 2), ("P1", "c", 1), ("", "x", 3), ("P2", "y", 1)]:
        values += [raw_line({24: prov, 25: city}, 30)] * n
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    result = counts.city_counts_from_lines(lines)
    from bidlens.sinks import render
    path = f"{out_dir}/text"
    files.write_partitioned_text(
        render.key_count_lines(result, ["provincename", "cityname"], keep=["provincename", "cityname", "event_count"]),
        path, "provincename", ["event_count", "cityname"])
    p1 = _part_files(f"{path}/provincename=P1", ".txt")
    assert len(p1) == 1
    assert open(p1[0], encoding="utf-8").read().splitlines() == ["((P1,c),1)", "((P1,a),2)", "((P1,b),2)"]
    assert os.path.isdir(f"{path}/provincename=__HIVE_DEFAULT_PARTITION__")


def test_new_versions_never_overwrite(spark, out_dir):
    root, first = f"{out_dir}/store", spark.createDataFrame([("a", "x")], "appid string, appname string")
    assert files.read_newest_version(spark, root, first).collect() == first.collect()
    for n in range(1, 12):
        files.write_new_version(first.withColumn("appname", F.lit(str(n))), root)
    assert files.read_newest_version(spark, root, first).first().appname == "11"
    assert spark.read.parquet(files.version_path(root, 1)).first().appname == "1"
    files.write_new_version(first.limit(0), root)
    assert files.read_newest_version(spark, root, first).isEmpty()


def test_later_publishes_keep_earlier_app_ids(spark, out_dir):
    for name, line in (("one", "a1:First"), ("two", "a2:Second")):
        spark.createDataFrame([(1, line)], "line_no long, value string").write.parquet(f"{out_dir}/{name}/app_dict_lines.parquet")
        spark.createDataFrame([("a0", "Stored")], "appid string, appname string").write.parquet(f"{out_dir}/{name}/app_store.parquet")
        published = apps.publish_app_dictionary(spark, f"{out_dir}/{name}", f"{out_dir}/live")
    assert {r.appid for r in published.collect()} == {"a0", "a1", "a2"}


def test_exports_on_one_path_fail_or_add_a_version(spark, sf001, out_dir):
    reports.city_counts_json_export(spark, sf001, f"{out_dir}/once")
    with pytest.raises(AnalysisException):
        reports.city_counts_json_export(spark, sf001, f"{out_dir}/once")
    for _ in range(2):
        reports.province_counts_export(spark, sf001, f"{out_dir}/renewed")
    assert files.newest_version(spark, f"{out_dir}/renewed") == 2


def test_console_reports_print_every_line(spark, sf001, capsys):
    rows = reports.city_counts_from_lines(spark, sf001).count()
    assert rows == len(capsys.readouterr().out.splitlines())


def _land(spark, landing, lines_df):
    lines_df.repartition("file_name").write.mode("append").partitionBy("file_name").text(landing)
