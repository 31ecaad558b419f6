"""Each job with reference SQL returns the same multiset of rows as that SQL."""

from __future__ import annotations

import importlib

import pytest

from eventide.plans import reference_sql
from tests.compare import assert_same

JOB_MODULES = ["ingest_jobs", "log_jobs", "archive_jobs", "traffic_jobs", "metric_jobs"]


def job(name):
    if name == "registry_table":
        return importlib.import_module("eventide.plans.ingest_jobs").registry
    for mod in JOB_MODULES:
        m = importlib.import_module(f"eventide.plans.{mod}")
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, data_dir, name):
    df = job(name)(spark, data_dir)
    assert_same(df, reference_sql.load(name), data_dir)


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_same(df, reference_sql.load(name), odd_dir)
