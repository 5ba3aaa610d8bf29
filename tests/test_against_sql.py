"""Every job that has reference SQL returns exactly the rows the SQL returns in DuckDB."""

from __future__ import annotations

import pytest

import oracle
from bidlens.plans import apps, audience, geo, ingest, profiles, reports, sql

JOB_MODULES = [reports, apps, profiles, geo, ingest, audience]


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, sf001, duck_sf001, name):
    got = oracle.spark_rows(job(name)(spark, sf001))
    want = oracle.duck_rows(duck_sf001, sql.load(name))
    assert got == want, oracle.diff(got, want)
