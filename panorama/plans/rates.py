"""Learn a municipality's benefit rate from its jobs, economy, population and education.

The fit is by least squares. All it needs to know of the training rows are the means and
products of their eight columns: two aggregates over the cluster, whatever the table's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panorama.functions.expressions import finite
from panorama.operators.medians import exact_lower_medians
from panorama.operators.panel import MONTH_KEY

TARGET = "beneficiarios_por_1000_habitantes"
INPUTS = (
    "saldo_emprego",
    "media_salario_mensal",
    "pib_per_capita",
    "indice_gini",
    "populacao",
    "proficiencia_media",
    "taxa_alfabetizacao",
)


def _least_squares(rows: DataFrame, columns: list[str]) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Constant, and slope, centre and scale of each column, that fit `observado` best."""
    names = [*columns, "observado"]
    found = rows.agg(*[F.avg(n) for n in names], *[F.stddev_pop(n) for n in names]).first()
    centre, scale = np.array(found, dtype=float).reshape(2, -1)
    scale[scale == 0] = 1.0
    scaled = [(F.col(n) - float(m)) / float(s) for n, m, s in zip(names, centre, scale, strict=True)]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(*[F.avg(scaled[i] * scaled[j]) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = value
    # The pseudo-inverse also serves columns that follow from others.
    slopes = np.linalg.pinv(products[:-1, :-1], rcond=1e-12, hermitian=True) @ products[:-1, -1] * scale[-1]
    return float(centre[-1]), slopes, centre[:-1], scale[:-1]


def benefit_rate_model(table: DataFrame) -> DataFrame:
    """Observed and predicted rate of each row; all years but the latest teach the model.

    Takes a feature table that is stored or cached, as it is read several times. Rows without
    a finite rate are left out. Missing inputs take the training rows' exact lower median. With
    a single year there is nothing to learn from, and predictions are NULL.
    """
    rows = table.select(*MONTH_KEY, finite(F.col(TARGET)).alias("observado"), *[finite(F.col(c)).alias(c) for c in INPUTS])
    rows = rows.where(F.col("observado").isNotNull())
    latest = rows.agg(F.max("ano")).first()[0]
    rows = rows.withColumn("treino", F.col("ano") < F.lit(latest))
    training = rows.where("treino")
    shown = [*MONTH_KEY, "treino", "observado"]
    if training.isEmpty():
        return rows.select(*shown, F.lit(None).cast("double").alias("previsto"))
    medians = {c: m for c, m in exact_lower_medians(training, list(INPUTS)).items() if m is not None}
    filled = rows.fillna({c: float(m) for c, m in medians.items()})
    constant, slopes, centre, scale = _least_squares(filled.where("treino"), list(medians))
    predicted = F.lit(constant)
    for column, slope, middle, width in zip(medians, slopes, centre, scale, strict=True):
        predicted = predicted + (F.col(column) - float(middle)) * float(slope / width)
    return filled.select(*shown, predicted.alias("previsto"))
