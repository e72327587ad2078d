"""Ranks and running sums in the order of a value, without one task that holds all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the values of a group are dealt to. Only their totals meet in one place.
RANGES = 64


def sums_below(df: DataFrame, keys: Sequence[str], value: str, amounts: Sequence[str]) -> DataFrame:
    """Sums of amounts at each value of a group, and over all lesser values of the group.

    Gives one row for each group and value, with each amount `x` summed as `x` and `x_below`.
    Approximate quantiles cut a group into ranges; as equal values share a range, the sums
    are exact wherever the cuts lie. `df` is read more than once: pass a stored one.
    """
    at_value = df.groupBy(*keys, value).agg(*[F.sum(a).alias(a) for a in amounts])
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = at_value.groupBy(*keys).agg(F.percentile_approx(value, shares, 10 * RANGES).alias("_cuts"))
    dealt = at_value.join(cuts, list(keys)).select(
        *keys, value, *amounts, F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_range")
    )
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys, "_range").agg(*[F.sum(a).alias(a) for a in amounts])
    starts = totals.select(*keys, "_range", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts])
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = [(F.col(f"_{a}") + F.coalesce(F.sum(a).over(inside), F.lit(0))).alias(f"{a}_below") for a in amounts]
    return dealt.join(starts, [*keys, "_range"]).select(*keys, value, *amounts, *below)
