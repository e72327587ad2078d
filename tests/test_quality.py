"""Audits: edge cases and the one-scan plan."""

import math

import pytest
from pyspark.sql import functions as F

from panorama.operators import quality


def _report(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.fixture()
def text_table(spark):
    return spark.createDataFrame([("a",), ("",), (" ",), ("\t",), (None,)], "s string")


def test_text_column(text_table):
    assert _report(quality.null_audit(text_table)) == {"s": (1, 5, 20.0)}
    assert _report(quality.blank_audit(text_table)) == {"s": (3, 5, 60.0)}
    assert _report(quality.missing_audit(text_table)) == {"s": (4, 5, 80.0)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "s string, n long")
    assert quality.null_audit(empty).count() == 0
    assert quality.blank_audit(empty).count() == 0
    assert _report(quality.missing_audit(empty)) == {"s": (0, 0, None), "n": (0, 0, None)}


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(1.0,), (math.nan,), (None,)], "x double")
    assert _report(quality.null_audit(df)) == {"x": (1, 3, 33.33)}


def test_one_null_in_800_rows_rounds_half_to_even(spark):
    df = spark.range(800).select(F.when(F.col("id") == 0, F.lit(None)).otherwise(F.col("id")).alias("x"))
    assert _report(quality.null_audit(df)) == {"x": (1, 800, 0.12)}


def test_no_text_column_gives_an_empty_blank_report(spark):
    df = spark.createDataFrame([(1,)], "n long")
    report = quality.blank_audit(df)
    assert report.count() == 0
    assert report.columns == ["coluna", "qtd_vazios", "total_linhas", "percentual_vazios"]


def test_clean_columns_are_hidden_except_in_missing(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "s string, n long")
    assert set(_report(quality.null_audit(df))) == {"s"}
    assert set(_report(quality.missing_audit(df))) == {"s", "n"}


def test_top_n_orders_by_share_then_count(spark):
    df = spark.createDataFrame(
        [(None, None, "x"), (None, "b", "y"), (None, None, None), ("a", "c", "z")],
        "p string, q string, r string",
    )
    report = quality.null_audit(df, top_n=2).collect()
    assert [r.coluna for r in report] == ["p", "q"]


def test_missing_is_null_plus_blank(spark, text_table):
    n = _report(quality.null_audit(text_table))["s"][0]
    b = _report(quality.blank_audit(text_table))["s"][0]
    assert _report(quality.missing_audit(text_table))["s"][0] == n + b


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(None, "")], "`a.b` string, `c d` string")
    assert _report(quality.missing_audit(df)) == {"a.b": (1, 1, 100.0), "c d": (1, 1, 100.0)}


def test_one_scan_per_audit(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("a", 1), (None, None)], "s string, n long").write.parquet(path)
    table = spark.read.parquet(path)
    for audit in (quality.null_audit, quality.blank_audit, quality.missing_audit):
        plan = audit(table)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reports_from_one_scan_equal_the_separate_audits(spark):
    rows = [("a", None, 1.0), ("", "x", None), (None, " ", 2.0), ("\t", None, None)] * 200
    rows.append(("b", "y", 3.0))
    df = spark.createDataFrame(rows, "s string, t string, x double")
    shared = quality.audit_reports(df, top_n=2)
    for kind, audit in quality.AUDITS.items():
        assert [tuple(r) for r in shared[kind].collect()] == [tuple(r) for r in audit(df, 2).collect()]
    empty = spark.createDataFrame([], "s string")
    shared = quality.audit_reports(empty)
    assert shared["null"].count() == 0 and shared["blank"].count() == 0
    assert [tuple(r) for r in shared["missing"].collect()] == [("s", 0, 0, None)]


def test_rows_are_dealt_out_before_repeats_are_counted(spark, scratch):
    # A stored file may hold any number of different rows, and counting them keeps them all in memory.
    spark.range(100).selectExpr("id % 60 AS a", "'x' AS b").write.parquet(f"{scratch}/rows")
    report = quality.exact_repeats(spark.read.parquet(f"{scratch}/rows"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert tuple(report.first()) == (100, 40, 40, 2)
