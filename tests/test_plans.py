"""Plan shape: pushed filters, no Python in the plan, a bounded number of scans."""

import os

import pytest

from panorama.jobs import sources_for
from panorama.operators import quality
from panorama.plans import features


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return sources_for(spark, os.path.join(data_root, "sf0.001"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(sources):
    plan = _plan(features.feature_table(sources))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # The December anchor reaches the typed job-movement scan as a pushed filter.
    employment_scan = [line for line in plan.splitlines() if "employment.parquet" in line][0]
    assert "EqualTo(mes,12)" in employment_scan
    # So does the month of typed payments, on the reference and accrual columns.
    payment_scan = [line for line in plan.splitlines() if "payments_new.parquet" in line][0]
    assert "EqualTo(mes_referencia,12)" in payment_scan
    # Each large source is scanned once.
    for table in ("payments_new", "payments_old", "payments_bpc", "employment"):
        assert plan.count(f"{table}.parquet") == 1


def test_incremental_build_pushes_the_year_bound(sources):
    plan = _plan(features.feature_table(sources, from_year=2023))
    employment_scan = [line for line in plan.splitlines() if "employment.parquet" in line][0]
    assert "GreaterThanOrEqual(ano,2023)" in employment_scan
    payment_scan = [line for line in plan.splitlines() if "payments_new.parquet" in line][0]
    assert "ano_referencia" in payment_scan and "2023" in payment_scan


def test_source_audits_scan_each_table_once(sources):
    plan = _plan(quality.audit_tables(sources.tables(), quality.missing_audit))
    for table in sources.names():
        assert plan.count(f"/{table}.parquet") == 1
