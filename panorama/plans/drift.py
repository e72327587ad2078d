"""Where two versions of a table differ, to tell when a stored one is due for a rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panorama.operators.panel import MONTH_KEY
from panorama.plans.features import NUMERIC_MEASURES

TOLERANCE = 1e-9


def _differs(a: Column, b: Column) -> Column:
    """Whether two doubles differ by more than rounding. NaN equals NaN, NULL equals NULL."""
    size = F.greatest(F.abs(a), F.abs(b))
    # No distance from an infinite value or NaN, which is greater still, compares with the tolerance.
    apart = (size >= float("inf")) | (F.abs(a - b) > F.lit(TOLERANCE) * size)
    return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))


def table_drift(
    stored: DataFrame, rebuilt: DataFrame, keys: Sequence[str] = MONTH_KEY, measures: Sequence[str] = NUMERIC_MEASURES
) -> DataFrame:
    """One row for each key and measure in which two tables differ.

    Keys are unique in each table and not NULL. A key that one table lacks counts there as all
    NULL. Both tables are only read. They are aligned by one join, and rows that agree leave
    no trace, so the result is as small as the drift.
    """

    def held(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*[F.col(m).cast("double").alias(m) for m in measures]).alias(name))

    both = held(stored, "_stored").join(held(rebuilt, "_rebuilt"), list(keys), "full")
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("coluna"),
                F.col(f"_stored.{m}").alias("valor_armazenado"),
                F.col(f"_rebuilt.{m}").alias("valor_recalculado"),
            )
            for m in measures
        ]
    )
    drifted = F.filter(pairs, lambda pair: _differs(pair["valor_armazenado"], pair["valor_recalculado"]))
    return both.select(*keys, F.inline(drifted))
