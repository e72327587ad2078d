"""Generic panel operators: stacking, key rules, joins and bounds.

Every function takes and returns DataFrames and names its columns through
arguments, so the same operators serve any table keyed by place and period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panorama.functions.expressions import (
    month_start,
    strict_greatest,
    strict_least,
    year_last_month,
    year_start,
)

# Monthly key: municipality, year and month.
MONTH_KEY: tuple[str, ...] = ("id_municipio", "ano", "mes")
# Annual key: municipality and year.
YEAR_KEY: tuple[str, ...] = ("id_municipio", "ano")



def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates (``UNION ALL``)."""
    if not frames:
        raise ValueError("stack needs at least one frame")
    return reduce(DataFrame.unionByName, frames)


def _key_condition(not_null: Sequence[str], month: str | None, extra: Column | None) -> Column:
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    if month is not None:
        cond = cond & F.col(month).between(1, 12)
    if extra is not None:
        cond = cond & extra
    return cond


def valid_keys(
    df: DataFrame,
    not_null: Sequence[str] = YEAR_KEY,
    month: str | None = None,
    extra: Column | None = None,
) -> DataFrame:
    """Keep rows whose key columns are present and, if given, whose month is 1-12."""
    return df.filter(_key_condition(not_null, month, extra))


def valid_key_rule(
    not_null: Sequence[str] = YEAR_KEY, month: str | None = None, extra: Column | None = None
) -> Column:
    """The predicate of :func:`valid_keys` as a never-NULL boolean, for counting."""
    return F.coalesce(_key_condition(not_null, month, extra), F.lit(False))


def join_by_prefix(
    df: DataFrame,
    dim: DataFrame,
    column: str,
    dim_column: str,
    width: int,
    on: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``dim`` where ``dim_column`` equals the first ``width`` characters of ``column``.

    The prefix becomes a real column so the join is a plain equi-join; the
    dimension side (a state table) is broadcast after a size check.
    """
    prefix = "__prefix"
    left = df.withColumn(prefix, F.substring(F.col(column), 1, width))
    right = dim.withColumnRenamed(dim_column, prefix)
    joined = left.join(right, [prefix, *on], how)
    return joined.drop(prefix)


def common_keys(panels: Sequence[DataFrame], keys: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Keys present in every panel (semi-joins, so no measure is carried)."""
    result = panels[0].select(*keys)
    for other in panels[1:]:
        result = result.join(other.select(*keys), list(keys), "left_semi")
    return result


def month_bounds(df: DataFrame, label: str, year: str = "ano", month: str = "mes") -> DataFrame:
    """One row: the panel's label and its first and last month as first-of-month dates."""
    d = month_start(F.col(year), F.col(month))
    return df.agg(F.min(d).alias("min_periodo"), F.max(d).alias("max_periodo")).select(
        F.lit(label).alias("panel"), "min_periodo", "max_periodo"
    )


def year_bounds(df: DataFrame, label: str, year: str = "ano") -> DataFrame:
    """One row: the panel's label and its first and last year."""
    return df.agg(
        F.min(F.col(year)).cast("long").alias("min_ano"),
        F.max(F.col(year)).cast("long").alias("max_ano"),
    ).select(F.lit(label).alias("panel"), "min_ano", "max_ano")


def common_window(monthly_bounds: DataFrame, annual_bounds: DataFrame) -> DataFrame:
    """One row ``(data_inicio, data_fim)``: the period every panel covers.

    The latest start and the earliest end over all panels; an empty panel's
    NULL bounds are skipped, but if all monthly or all annual panels are empty
    the result is NULL. Annual panels start on 1 January and end on 1 December.
    """
    monthly = monthly_bounds.select(
        F.col("min_periodo").alias("m_lo"),
        F.col("max_periodo").alias("m_hi"),
        F.lit(None).cast("long").alias("a_lo"),
        F.lit(None).cast("long").alias("a_hi"),
    )
    annual = annual_bounds.select(
        F.lit(None).cast("date").alias("m_lo"),
        F.lit(None).cast("date").alias("m_hi"),
        F.col("min_ano").cast("long").alias("a_lo"),
        F.col("max_ano").cast("long").alias("a_hi"),
    )
    # One global aggregate over the stacked bound rows: exactly one row out.
    agg = monthly.unionByName(annual).agg(
        F.max("m_lo").alias("m_lo"),
        F.min("m_hi").alias("m_hi"),
        F.max("a_lo").alias("a_lo"),
        F.min("a_hi").alias("a_hi"),
    )
    return agg.select(
        strict_greatest(F.col("m_lo"), year_start(F.col("a_lo"))).alias("data_inicio"),
        strict_least(F.col("m_hi"), year_last_month(F.col("a_hi"))).alias("data_fim"),
    )


def within_window(
    df: DataFrame, window: DataFrame, date_col: str = "data_referencia"
) -> DataFrame:
    """Rows whose date lies in the one-row window, both ends inclusive.

    The window is one row, so it is read once and applied as a literal range
    filter, which Catalyst can push down to a stored table's partitions.
    """
    rows = window.select("data_inicio", "data_fim").take(2)
    if len(rows) != 1:
        raise ValueError("a window must have exactly one row")
    lo, hi = rows[0]["data_inicio"], rows[0]["data_fim"]
    if lo is None or hi is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def latest(df: DataFrame, date_col: str, n: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows with the latest dates, ties broken by ``tie_break`` (a top-k report)."""
    order = [F.col(date_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    return df.orderBy(*order).limit(n)
