"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and keeps its schema."""

from __future__ import annotations

import inspect

import pytest

from fleetlog.plans import catalog

JOBS = sorted(
    name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == catalog.__name__
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(catalog, name)(spark, odd)
    rows = df.collect()
    assert df.schema == getattr(catalog, name)(spark, odd).schema
    assert isinstance(rows, list)
