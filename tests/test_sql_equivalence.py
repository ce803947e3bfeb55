"""Every job that has a SQL statement of its result must match it on the
sf0.01 tables (same columns, same bag of rows)."""

import importlib
import os

import pytest

from tests.compare import assert_same

MODULES = ["visits", "weblog", "behavior", "ads", "fraud", "readings", "orders", "recommend", "storage"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"eventlens.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    cases.append(pytest.param(m, name, attr, id=name))
    return cases


@pytest.mark.parametrize("module,name,sql_attr", _cases())
def test_job_matches_sql(spark, sf001, module, name, sql_attr):
    mod = importlib.import_module(f"eventlens.plans.{module}")
    assert_same(getattr(mod, name)(spark, sf001), sf001, getattr(mod, sql_attr))


@pytest.mark.parametrize("module,name,sql_attr", _cases())
def test_job_matches_sql_on_odd_rows(spark, module, name, sql_attr):
    """The same on the small tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    mod = importlib.import_module(f"eventlens.plans.{module}")
    assert_same(getattr(mod, name)(spark, odd), odd, getattr(mod, sql_attr), allow_empty=True)
