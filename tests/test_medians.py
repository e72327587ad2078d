import pytest
"""Exact and approximate medians against a brute-force answer, and imputation."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panorama.operators.medians import (
    approximate_medians,
    exact_lower_medians,
    impute_medians,
)


def brute_lower_median(values):
    present = sorted(v for v in values if v is not None)
    if not present:
        return None
    return present[math.ceil(len(present) / 2) - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60))
def test_exact_median_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    assert exact_lower_medians(df, ["x"])["x"] == brute_lower_median(values)


def test_exact_median_on_many_repeats_and_wide_values(spark):
    rows = [(0,)] * 5000 + [(i,) for i in range(1, 3001)] + [(10**12,)] * 10
    df = spark.createDataFrame(rows, "x long")
    assert exact_lower_medians(df, ["x"])["x"] == brute_lower_median([r[0] for r in rows])


def test_approximate_median_rank_bound(spark):
    n = 20000
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("x"))
    m = approximate_medians(df, ["x"])["x"]
    assert abs(m - n / 2) <= n / 100


def test_imputation_keeps_types_and_values(spark):
    df = spark.createDataFrame(
        [(1, None, 2.0), (2, None, None), (3, None, 4.0), (10, None, 0.0), (None, None, 8.0)],
        "a long, b double, c double",
    )
    out = impute_medians(df, ["a", "b", "c"], exact=True)
    assert [f.dataType for f in out.schema] == [f.dataType for f in df.schema]
    rows = out.collect()
    assert [r.a for r in rows] == [1, 2, 3, 10, 2]
    assert all(r.b is None for r in rows)
    assert [r.c for r in rows] == [2.0, 2.0, 4.0, 0.0, 8.0]


def test_no_non_null_value_changes(spark):
    df = spark.createDataFrame([(float(i) if i % 3 else None,) for i in range(100)], "x double")
    out = impute_medians(df, ["x"])
    before = [r.x for r in df.collect()]
    after = [r.x for r in out.collect()]
    assert all(b == a for b, a in zip(before, after) if b is not None)
    assert all(a is not None for a in after)


def test_exact_median_narrows_a_wide_band_before_reading_it(spark):
    values = [float(i * 37 % 10007) for i in range(20000)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_lower_medians(df, ["x"], accuracy=100)["x"]
    assert got == brute_lower_median(values)


def test_exact_medians_of_several_columns_at_once(spark):
    rows = [(i, float(i % 7), None if i % 3 else "a") for i in range(101)]
    df = spark.createDataFrame(rows, "a long, b double, c string")
    got = exact_lower_medians(df, ["a", "b"])
    assert got == {
        "a": brute_lower_median([r[0] for r in rows]),
        "b": brute_lower_median([r[1] for r in rows]),
    }


@pytest.mark.parametrize("accuracy", [4, 100_000])
def test_exact_median_counts_nan_as_largest(spark, accuracy):
    nan = float("nan")
    few = spark.createDataFrame([(x,) for x in [3.0, nan, 1.0, 2.0, nan, 5.0, 4.0, 4.0, 2.0]], "x double")
    assert exact_lower_medians(few, ["x"], accuracy)["x"] == 4.0
    half = spark.range(3000).selectExpr("if(id % 2 = 0, double('NaN'), double(id)) as x")
    assert exact_lower_medians(half, ["x"], accuracy)["x"] == 2999.0
