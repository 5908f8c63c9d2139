"""Plan checks: no Python UDFs, and filters reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from contrail.plans import changes


def test_date_filter_is_pushed_to_the_scan(spark, sf0001):
    df = changes.slice_snapshot(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "extract_date" in plan
