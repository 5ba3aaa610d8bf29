"""Reports without SQL, recomputed in plain Python over the stored tables."""

from __future__ import annotations

import csv
import datetime
import re

import duckdb

from bidlens.plans import ingest

CONTROL = "".join(chr(c) for c in range(33))


def _late_arrivals(data_dir: str) -> dict:
    want: dict = {}
    rows = duckdb.sql(f"SELECT file_name, value FROM '{data_dir}/raw_log_lines.parquet'").fetchall()
    for file_name, value in rows:
        line = value[:-1] if value.endswith("\r") else value
        if line.strip(CONTROL) == "":
            continue
        fields = next(csv.reader([line]))
        text = fields[11] if len(fields) > 11 and fields[11] != "" else None
        m = re.match(r"adlog-(\d{4}-\d{2}-\d{2})-(\d{2})-", file_name)
        start = datetime.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H") if m else None
        when = None
        if text and re.fullmatch(r"[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            try:
                when = datetime.datetime.strptime(text.replace("/", "-"), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                when = None
        count, late, lag_max = want.get(file_name, (0, 0, None))
        count += 1
        if when and start and (start - when).total_seconds() > 3600:
            lag = int((start - when).total_seconds())
            late += 1
            lag_max = lag if lag_max is None else max(lag_max, lag)
        want[file_name] = (count, late, lag_max)
    return want


def test_late_arrival_report_matches_python(spark, sf001, data_root):
    for data_dir in (sf001, f"{data_root}/odd"):
        got = {r.file_name: (r.row_count, r.late_count, r.max_lag_seconds)
               for r in ingest.late_arrival_report(spark, data_dir).collect()}
        assert got == _late_arrivals(data_dir)


def test_text_ingest_matches_python(spark, sf001):
    from bidlens.layout import LOG_FIELDS
    from bidlens.plans import inputs
    from test_properties import java_parse_double, java_parse_int

    want = {}
    for line_id, value in duckdb.sql(f"SELECT line_id, value FROM '{sf001}/raw_log_lines.parquet'").fetchall():
        line = value[:-1] if value.endswith("\r") else value
        fields = line.split(",")
        if len(fields) < 85:
            continue
        typed = []
        for (name, kind), text in zip(LOG_FIELDS, fields):
            typed.append(java_parse_int(text) if kind == "int" else java_parse_double(text) if kind == "double" else text)
        want[line_id] = tuple(typed)
    got = {r[0]: tuple(r[2:]) for r in inputs.raw_log_text(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all((a != a and b != b) or a == b for a, b in zip(got[k], want[k])), k
