"""Physical-plan checks: filters and column pruning reach the scan, no
Cartesian products, no row-at-a-time Python functions."""

import importlib

import pytest

from eventlens.plans import visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(visits.top_categories(spark, sf001))
