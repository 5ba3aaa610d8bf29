"""Activity per person over rows that the test makes up."""

from __future__ import annotations

from bidlens.plans import audience, inputs
from logrows import log_frame


def test_linked_devices_are_one_person(spark, tmp_path):
    rows = [
        {"sessionid": "s1", "imei": "a", "appid": "X", "requestdate": "2026-03-02 10:00:00"},
        {"sessionid": "s2", "imei": "a", "mac": "m", "appid": "", "requestdate": "not a time"},
        {"sessionid": "s3", "mac": "M", "appid": "X", "requestdate": "2026/03/01 09:00:00"},
        {"sessionid": "s3", "mac": "M", "appid": "Y", "requestdate": None},
        {"sessionid": "s4", "appid": None, "requestdate": None},
    ]
    log_frame(spark, rows).write.parquet(f"{tmp_path}/ad_events.parquet")
    got = {r.person_id: tuple(r)[1:] for r in audience.person_activity_summary(spark, str(tmp_path)).collect()}
    assert got.pop("A") == (4, "2026-03-01 09:00:00", "2026-03-02 10:00:00", 2)
    assert list(got.values()) == [(1, None, None, 0)]


def test_every_event_belongs_to_one_person(spark, sf001):
    people = audience.person_activity_summary(spark, sf001).collect()
    assert len({p.person_id for p in people}) == len(people)
    assert sum(p.event_count for p in people) == inputs.log(spark, sf001).count()
