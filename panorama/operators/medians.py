"""Global medians of numeric columns and median imputation.

Two flavours:

* approximate: ``percentile_approx`` for all columns in one aggregate. The
  result is a value that occurs in the column and whose rank is within
  ``n / accuracy`` of the middle.
* exact lower median: the smallest value ``v`` with at least half of the
  non-NULL values ``<= v``, NaN being the largest. It is computed without
  collecting a column into one task: quantile sketches propose values and
  counts narrow the band around the middle until one of them is it.

Both return one row; imputation reads that row once and fills NULLs with
literals, so the table itself is scanned once more and never joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from panorama.sources.tables import work_dir

MEDIAN_REPORT_SCHEMA = StructType(
    [StructField("coluna", StringType()), StructField("mediana", DoubleType())]
)

# Relative rank accuracy of the approximate median (error about n / accuracy).
APPROX_ACCURACY = 10_000
# Sketch accuracy used to bracket the exact median; a pass leaves about 4n/accuracy values.
BRACKET_ACCURACY = 100_000


def _c(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = APPROX_ACCURACY
) -> dict[str, object]:
    """Approximate median of each column (NULL when it has no value), from one aggregate."""
    if not columns:
        return {}
    row = df.agg(
        *[F.percentile_approx(_c(c), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(columns)]
    ).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def exact_lower_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = BRACKET_ACCURACY
) -> dict[str, object]:
    """Exact lower median of each column (NULL when it has no value).

    For each column the target is the ``k``-th smallest non-NULL value with
    ``k = ceil(n / 2)``; NaN counts as the largest value. Each pass takes three
    values around the target's expected rank from a quantile sketch of what is
    left, and counts the values below and at each of them. Either one of them is
    the target, or the values on its far sides drop out; so every pass leaves
    fewer values, and usually two or three passes are enough.
    """
    if not columns:
        return {}
    # Several passes follow: read the needed columns once and cut the lineage.
    work_dir(df.sparkSession)
    df = df.select(*[_c(c) for c in columns]).checkpoint()
    values, counts = {}, []
    for i, name in enumerate(columns):
        value = _c(name)
        if isinstance(df.schema[i].dataType, (DoubleType, FloatType)):
            value = F.when(~F.isnan(value), value)
        values[i] = value
        counts += [F.count(_c(name)).alias(f"n{i}"), F.count(value).alias(f"m{i}")]
    row = df.agg(*counts).first()
    result: dict[str, object] = {c: None for c in columns}
    open_bands: dict[int, _Band] = {}
    for i, name in enumerate(columns):
        k = math.ceil(row[f"n{i}"] / 2)
        if k > row[f"m{i}"]:
            result[name] = math.nan
        elif k:
            open_bands[i] = _Band(None, None, 0, row[f"m{i}"], k)
    while open_bands:
        for i, band in _narrowed(df, values, open_bands, accuracy).items():
            if band.low is not None and band.low == band.high:
                result[columns[i]] = band.low
                del open_bands[i]
            else:
                open_bands[i] = band
    return result


class _Band(NamedTuple):
    """Values strictly between two bounds, one of which is the ``k``-th smallest of all."""

    low: object | None
    high: object | None
    before: int  # values up to ``low``
    upto: int  # values below ``high``
    k: int


def _narrowed(
    df: DataFrame, values: dict[int, Column], bands: dict[int, _Band], accuracy: int
) -> dict[int, _Band]:
    """Narrow each band around its target; equal bounds mean that they are the target."""
    sketches = []
    for i, band in bands.items():
        value = values[i]
        inside = value.isNotNull()
        if band.low is not None:
            inside &= value > F.lit(band.low)
        if band.high is not None:
            inside &= value < F.lit(band.high)
        share = (band.k - band.before) / (band.upto - band.before)
        points = [min(1.0, max(0.0, share + d / accuracy)) for d in (-2, 0, 2)]
        sketches.append(F.percentile_approx(F.when(inside, value), points, accuracy).alias(f"q{i}"))
    found = df.agg(*sketches).first()
    points = {i: sorted(set(found[f"q{i}"])) for i in bands}
    row = df.agg(
        *[
            F.count_if(test).alias(f"{kind}{i}_{at}")
            for i in bands
            for at, point in enumerate(points[i])
            for kind, test in (("b", values[i] < F.lit(point)), ("u", values[i] <= F.lit(point)))
        ]
    ).first()
    result = {}
    for i, band in bands.items():
        for at, point in enumerate(points[i]):
            below, upto = row[f"b{i}_{at}"], row[f"u{i}_{at}"]
            if below < band.k <= upto:
                band = band._replace(low=point, high=point)
                break
            if band.k <= below:
                band = band._replace(high=point, upto=below)
                break
            band = band._replace(low=point, before=upto)
        result[i] = band
    return result


def medians(df: DataFrame, columns: Sequence[str], exact: bool = False) -> dict[str, object]:
    """Median of each column: approximate by default, exact lower median on request."""
    return exact_lower_medians(df, columns) if exact else approximate_medians(df, columns)


def median_report(spark: SparkSession, values: dict[str, object]) -> DataFrame:
    """``(coluna, mediana)`` rows, one per column, in the given order."""
    rows = [(c, None if v is None else float(v)) for c, v in values.items()]
    return spark.createDataFrame(rows, MEDIAN_REPORT_SCHEMA)


def fill_with(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by the given values, keeping each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in values and values[name] is not None:
            fill = F.lit(values[name]).cast(types[name])
            out.append(F.coalesce(_c(name), fill).alias(name))
        else:
            out.append(_c(name))
    return df.select(*out)


def impute_medians(df: DataFrame, columns: Sequence[str], exact: bool = False) -> DataFrame:
    """Fill NULLs of ``columns`` with each column's global median.

    Non-NULL values, zeros included, are never changed; an all-NULL column
    stays NULL; every column keeps its type.
    """
    return fill_with(df, medians(df, columns, exact))
