"""The log stored by day against the same loads worked out line by line."""

from __future__ import annotations

import random

import pytest
from logrows import raw_line

from bidlens.operators import log_store

LINES = "line_id long, file_name string, value string"


def made_up_lines() -> list[tuple]:
    """Lines of six files with repeats within and across files, bad lines and odd dates."""
    rng = random.Random(3)
    dates = ["2026-03-01 10:00:00", "2026/03/02 11:00:00", "2026-02-30 10:00:00", ""]
    out = []
    for i in range(400):
        value = rng.choice([raw_line({0: f"s{rng.randrange(60)}", 11: rng.choice(dates)})] * 8 + ["", "a,b", raw_line({1: "x"}), raw_line({}, 86)])
        out.append((i, f"f{i * 6 // 400}.log", value + rng.choice(["", "\r"])))
    return out


def by_hand(lines: list[tuple]) -> tuple[set, int]:
    seen, days, bad = set(), {}, 0
    for _, file_name, value in sorted(lines, key=lambda row: (row[1], row[0])):
        text = value.removesuffix("\r")
        fields = text.split(",")
        if len(fields) != 85 or fields[1]:
            bad += 1
            continue
        date = fields[11][:10].replace("/", "-")
        day = days.setdefault(None if date in ("", "2026-02-30") else date, [0, 0, set()])
        if text in seen:
            day[1] += 1
        else:
            seen.add(text)
            day[0] += 1
            day[2].add(file_name)
    return {(d and str(d), n, repeats, len(files)) for d, (n, repeats, files) in days.items()}, bad


def report(spark, store) -> set:
    return {(r[0] and str(r[0]), *r[1:]) for r in log_store.loads_by_day(log_store.loaded_files(spark, store)).collect()}


def test_files_in_one_load_or_several_give_the_same_store(spark, out_dir):
    lines = made_up_lines()
    expected, bad = by_hand(lines)
    for name, loads in {"once": [6], "in_parts": [2, 2, 3, 6]}.items():
        store = f"{out_dir}/{name}"
        for upto in loads:
            log_store.load_log_files(spark.createDataFrame([r for r in lines if r[1] < f"f{upto}"], LINES), store)
        assert report(spark, store) == expected
        assert log_store.stored_log(spark, store).count() == sum(day[1] for day in expected)
        assert log_store.rejected_lines(spark, store).count() == bad


def test_a_load_that_failed_leaves_nothing_and_is_made_up_for(spark, out_dir, monkeypatch):
    lines = made_up_lines()
    frame = spark.createDataFrame(lines, LINES)

    def fail(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as broken:
        broken.setattr(log_store.F, "count_if", fail)
        with pytest.raises(OSError, match="disk lost"):
            log_store.load_log_files(frame, out_dir)
    assert log_store.stored_log(spark, out_dir).count() == 0
    assert log_store.rejected_lines(spark, out_dir).count() == 0
    log_store.load_log_files(frame, out_dir)
    assert report(spark, out_dir) == by_hand(lines)[0]


def test_no_lines(spark, out_dir):
    log_store.load_log_files(spark.createDataFrame([], LINES), out_dir)
    assert report(spark, out_dir) == set()
