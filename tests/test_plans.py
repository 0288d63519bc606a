"""Physical plans: pruned and filtered scans, no Python below aggregates, no
single-partition exchange of fact rows."""

import os

import pytest

from prodlens.plans import app_log, flats, marketing, webshop_test


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_slice_pushes_filters_and_prunes_columns(spark, root):
    plan = _plan(flats.listing_slice(spark, root))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for f in ("GreaterThanOrEqual(rooms,1)", "LessThanOrEqual(rooms,3)", "GreaterThanOrEqual(last_price,3000000.0)",
              "LessThanOrEqual(last_price,1.0E7)"):
        assert f in pushed
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ceiling_height" not in scan and "airports_nearest" not in scan


@pytest.mark.parametrize("query", [app_log.ordered_funnel, app_log.aab_font_test, marketing.cohort_matrix, webshop_test.revenue_test_decision])
def test_no_python_on_fact_rows_and_no_single_partition_exchange(spark, root, query):
    df = query(spark, root)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # a single-partition exchange may only move aggregated rows, never fact rows
    lines = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate" in child or "TakeOrderedAndProject" in child, f"{line}\n{child}"
