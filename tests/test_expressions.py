"""Parsing, trimming, ratios, dates and rounding."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from panorama.functions.expressions import (
    WHITESPACE,
    blank_to_null,
    is_blank,
    month_start,
    percentage,
    round_half_even,
    safe_double,
    safe_long,
    safe_ratio,
    strict_greatest,
    strict_least,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_whitespace_set_has_the_25_characters():
    assert len(WHITESPACE) == 25
    assert len(set(WHITESPACE)) == 25
    assert all(c.isspace() for c in WHITESPACE)


@pytest.mark.parametrize(
    "text, expected",
    [("2020", 2020), ("-3", -3), ("", None), ("ND", None), ("12.0", None), (" 12", None),
     ("99999999999999999999", None), (None, None)],
)
def test_safe_long_on_text(spark, text, expected):
    assert _one(spark, safe_long(F.col("v"), StringType()), text) == expected


def test_safe_long_keeps_integers(spark):
    assert _one(spark, safe_long(F.col("v"), LongType()), 7, "v long") == 7


@pytest.mark.parametrize(
    "text, expected",
    [("600.00", 600.0), ("-12.5", -12.5), ("600,00", None), ("", None), ("N/A", None),
     ("1e5", None), (None, None)],
)
def test_safe_double_on_text(spark, text, expected):
    assert _one(spark, safe_double(F.col("v"), StringType()), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 111 ", "111"), ("\u00a0\u3000x y \t", "x y"), ("\u2003\u0085", None), ("", None),
     ("  ", None), (None, None), ("A b", "A b")],
)
def test_blank_to_null(spark, text, expected):
    assert _one(spark, blank_to_null(F.col("v")), text) == expected


def test_is_blank_does_not_count_null(spark):
    df = spark.createDataFrame([("a",), ("",), (" ",), ("\t",), (None,)], "v string")
    assert [r.b for r in df.select(is_blank(F.col("v")).alias("b")).collect()] == [
        False, True, True, True, False,
    ]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(3, 2.0), (1, 0.0), (1, None), (None, 2.0)], "a long, b double")
    got = [r.r for r in df.select(safe_ratio(F.col("a"), F.col("b"), 1000.0).alias("r")).collect()]
    assert got == [1500.0, None, None, None]


def test_month_start(spark):
    df = spark.createDataFrame([(2020, 12), (2020, 13), (2020, 0), (None, 1)], "y long, m long")
    got = [r.d for r in df.select(month_start("y", "m").alias("d")).collect()]
    assert got == [date(2020, 12, 1), None, None, None]


def test_strict_greatest_and_least_propagate_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 2)], "a long, b long")
    got = df.select(
        strict_greatest(F.col("a"), F.col("b")).alias("g"), strict_least(F.col("a"), F.col("b")).alias("l")
    ).collect()
    assert [(r.g, r.l) for r in got] == [(2, 1), (None, None)]


@pytest.mark.parametrize(
    "count, total, expected",
    [(1, 800, 0.12), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0), (1, 8, 12.5), (0, 0, None)],
)
def test_percentage_rounding(spark, count, total, expected):
    df = spark.createDataFrame([(count, total)], "c long, t long")
    got = df.select(round_half_even(percentage(F.col("c"), F.col("t"))).alias("p")).first().p
    assert got == expected
