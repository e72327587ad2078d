"""How municipalities compare: with their own past year, with each other, and with the year to come."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panorama.functions.expressions import finite
from panorama.operators.panel import MONTH_KEY, YEAR_KEY, stack
from panorama.operators.ranking import sums_below

#: Earlier months that a month is judged by, and how many times their spread it may lie off.
OUTLIER_MONTHS = 12
OUTLIER_SPREADS = 5.0
#: What municipalities are compared by.
TRAITS = ("pib_per_capita", "indice_gini", "populacao", "proficiencia_media", "taxa_alfabetizacao")
RATE = "beneficiarios_por_1000_habitantes"
PEERS = 10
#: Municipalities of a block; each pair of blocks is compared in a task of its own.
PEER_BLOCK = 2000
#: A forecast method replaces the plain mean only if its errors on the year before were this much smaller.
FORECAST_GAIN = 0.9


def _month_number() -> Column:
    """Months since year 0. Any year that a long can hold fits."""
    return F.col("ano").cast("decimal(20,0)") * 12 + F.col("mes") - 1


def _middle(values: Column, size: int) -> Column:
    """Median of an array of so many values: the mean of the two middle ones if their number is even."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))) / 2


def monthly_outliers(benefits: DataFrame, employment: DataFrame) -> DataFrame:
    """Months in which one of the monthly measures lies far from those of the year before.

    Takes the two monthly panels. The year's median says what is usual, the median distance
    from it how much the measure varies; neither is moved by a few odd months. Months without
    a full year of values before them are not judged, and later months never change a verdict.
    """
    measures = {
        "quantidade_beneficiarios": benefits,
        "valor_pago": benefits,
        "saldo_emprego": employment,
        "media_salario_mensal": employment,
    }
    series = stack([df.select(*MONTH_KEY, F.lit(c).alias("serie"), finite(F.col(c)).alias("valor")) for c, df in measures.items()])
    by_month = Window.partitionBy("id_municipio", "serie").orderBy("_numero")
    year_before = by_month.rowsBetween(-OUTLIER_MONTHS, -1)
    judged = (
        series.where("valor is not null")
        .withColumn("_numero", _month_number())
        .withColumn("_first", F.lag("_numero", OUTLIER_MONTHS).over(by_month))
        .withColumn("_antes", F.collect_list("valor").over(year_before))
        .where(F.col("_first") == F.col("_numero") - OUTLIER_MONTHS)
        .withColumn("mediana", _middle(F.col("_antes"), OUTLIER_MONTHS))
    )
    spread = _middle(F.transform("_antes", lambda v: F.abs(v - F.col("mediana"))), OUTLIER_MONTHS)
    rounding = F.abs("mediana") * 1e-9
    far = F.abs(F.col("valor") - F.col("mediana")) > spread * OUTLIER_SPREADS + rounding
    return judged.where(far).select(*MONTH_KEY, "serie", "valor", "mediana")


def benefit_inequality(benefits: DataFrame, population: DataFrame) -> DataFrame:
    """Gini index of the benefit money per inhabitant across municipalities, for each year.

    Takes the monthly benefits and the yearly population, both read more than once: pass stored
    ones. Municipalities weigh by their inhabitants, and those without payments count with 0.
    Where the mean is not above 0 the index is NULL.
    """
    paid = benefits.groupBy(*YEAR_KEY).agg(F.sum(finite(F.col("valor_pago"))).alias("valor"))
    people = population.where("populacao > 0").join(benefits.select("ano").distinct(), "ano", "left_semi")
    taken = people.join(paid, list(YEAR_KEY), "left").select(
        "ano", "populacao", F.coalesce("valor", F.lit(0.0)).alias("valor"), F.lit(1).alias("municipios")
    )
    taken = taken.withColumn("por_habitante", F.col("valor") / F.col("populacao"))
    ordered = sums_below(taken, ["ano"], "por_habitante", ["populacao", "valor", "municipios"])
    # What each value lies above all lesser ones, weighted by the inhabitants on both sides.
    above = F.col("populacao") * (F.col("por_habitante") * F.col("populacao_below") - F.col("valor_below"))
    mean = F.col("_valor") / F.col("_populacao")
    return (
        ordered.groupBy("ano")
        .agg(
            F.sum("municipios").alias("municipios"), F.sum("valor").alias("_valor"),
            F.sum("populacao").alias("_populacao"), F.sum(above).alias("_above"),
        )
        .select(
            "ano", "municipios", mean.alias("valor_por_habitante"),
            F.when(mean > 0, F.col("_above") / F.col("_valor") / F.col("_populacao")).alias("indice_gini"),
        )
    )


def _nearest(asked: pa.Table, others: pa.Table) -> pa.Table:
    """The nearest of a block's municipalities for each one of another block."""
    others = others.sort_by("id_municipio")  # by code point, so that ties come in this order
    ranks = [np.array(t.column("_ranks").to_pylist(), dtype=float).reshape(-1, len(TRAITS)) for t in (asked, others)]
    apart = sum(np.abs(ranks[0][:, i, None] - ranks[1][None, :, i]) for i in range(len(TRAITS)))
    names = [np.array(t.column("id_municipio").to_pylist(), dtype=object) for t in (asked, others)]
    apart[names[0][:, None] == names[1][None, :]] = np.inf
    best = np.argsort(apart, axis=1, kind="stable")[:, :PEERS]
    row = np.repeat(np.arange(len(best)), best.shape[1])
    found = pa.table(
        {
            "id_municipio": asked.column("id_municipio").take(pa.array(row)),
            "id_par": others.column("id_municipio").take(pa.array(best.ravel())),
            "distancia": apart[row, best.ravel()],
            "taxa": asked.column("taxa").take(pa.array(row)),
            "taxa_par": others.column("taxa").take(pa.array(best.ravel())),
        }
    )
    return found.filter(pa.array(np.isfinite(apart[row, best.ravel()])))


def comparable_municipalities(table: DataFrame) -> DataFrame:
    """The ten municipalities most like each one in economy, population and education.

    Takes a stored table of months with the yearly figures known by then, and compares the
    newest month of each municipality. Ranks instead of values make the five traits count
    alike. Municipalities that lack a trait are left out. Benefit rates play no part in the
    choice; they stand beside each pair to be compared.
    """
    newest = table.groupBy("id_municipio").agg(F.max_by(F.struct(*TRAITS, RATE), F.struct("ano", "mes")).alias("_newest"))
    complete = reduce(Column.__and__, [finite(F.col(f"_newest.{c}")).isNotNull() for c in TRAITS])
    taken = newest.where(complete & F.col("id_municipio").isNotNull())
    traits = F.array(*[F.struct(F.lit(i).alias("traco"), F.round(f"_newest.{c}", 6).alias("valor")) for i, c in enumerate(TRAITS)])
    long = taken.select("id_municipio", F.inline(traits)).withColumn("n", F.lit(1))
    ranks = sums_below(long, ["traco"], "valor", ["n"]).select("traco", "valor", (F.col("n_below") + F.col("n") / 2).alias("_rank"))
    ranked = (
        long.join(ranks, ["traco", "valor"])
        .groupBy("id_municipio")
        .agg(F.array_sort(F.collect_list(F.struct("traco", "_rank"))).getField("_rank").alias("_ranks"))
        .join(taken.select("id_municipio", F.col(f"_newest.{RATE}").alias("taxa")), "id_municipio")
    )
    blocks = max(1, math.ceil(taken.count() / PEER_BLOCK))
    own = F.pmod(F.xxhash64("id_municipio"), F.lit(blocks))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = ranked.select("*", own.alias("_asked")).select("*", each.alias("_others"))
    others = ranked.toDF(*ranked.columns).select("*", own.alias("_others")).select("*", each.alias("_asked"))
    pair = ["_asked", "_others"]
    near = asked.groupBy(*pair).cogroup(others.groupBy(*pair)).applyInArrow(
        _nearest, "id_municipio string, id_par string, distancia double, taxa double, taxa_par double"
    )
    by_distance = Window.partitionBy("id_municipio").orderBy("distancia", "id_par")
    return (
        near.withColumn("posicao", F.row_number().over(by_distance).cast("long"))
        .where(F.col("posicao") <= PEERS)
        .select("id_municipio", "posicao", "id_par", "distancia", "taxa", "taxa_par")
    )


def _mean(points: Column) -> Column:
    total = F.aggregate(points, F.lit(0.0), lambda so_far, point: so_far + point["valor"])
    return F.when(F.size(points) > 0, total / F.size(points))


def _forecasts(series: DataFrame, newest: int) -> DataFrame:
    """Forecasts of the 12 months after `newest` by each method, from the months up to it."""
    known = F.when((F.col("_numero") <= newest) & F.col("valor").isNotNull(), F.struct("_numero", "valor"))
    past = series.groupBy("id_municipio").agg(F.sort_array(F.collect_list(known), asc=False).alias("_past"))
    ahead = F.explode(F.array(*[F.lit(newest + i).cast("decimal(22,0)") for i in range(1, 13)]))
    same_month = F.filter("_past", lambda point: (F.col("_numero") - point["_numero"]) % 12 == 0)
    level, before = _mean(F.slice("_past", 1, 12)), _mean(F.slice("_past", 13, 12))
    return past.select("id_municipio", "_past", ahead.alias("_numero")).select(
        "id_municipio",
        "_numero",
        level.alias("media"),
        F.coalesce(F.get(same_month, F.lit(0))["valor"], level).alias("mesmo_mes"),
        F.coalesce(level + (level - before), level).alias("tendencia"),
    )


def _best_method(series: DataFrame, newest: int) -> str:
    """The method that would have served best for the 12 months up to `newest`."""
    methods = ("media", "mesmo_mes", "tendencia")
    tried = _forecasts(series, newest - 12).join(series, ["id_municipio", "_numero"])
    errors = tried.agg(*[F.sum(F.abs(F.col(m) - F.col("valor"))).alias(m) for m in methods]).first()
    best = min(methods, key=lambda m: errors[m] or 0.0)
    return best if (errors[best] or 0.0) < FORECAST_GAIN * (errors["media"] or 0.0) else "media"


def benefit_forecast(benefits: DataFrame) -> DataFrame:
    """Monthly payments of each municipality for the 12 months after the newest, and a test on the 12 before.

    Takes stored monthly benefits. Three simple methods compete: the mean of the newest 12
    values, the same month's last value, and that mean carried on by its change from the 12
    values before. The one that did best on the year before serves all municipalities. Test
    months are forecast, and their method chosen, from earlier months only.
    """
    series = benefits.select("id_municipio", _month_number().alias("_numero"), finite(F.col("valor_pago")).alias("valor"))
    newest = series.agg(F.max("_numero")).first()[0]
    newest = 0 if newest is None else int(newest)
    parts = []
    for test, origin in ((True, newest - 12), (False, newest)):
        method = _best_method(series, origin)
        parts.append(_forecasts(series, origin).select("id_municipio", "_numero", F.lit(test).alias("teste"), F.col(method).alias("previsto")))
    year = F.floor(F.col("_numero") / 12).cast("long")
    return stack(parts).join(series, ["id_municipio", "_numero"], "left").select(
        "id_municipio", year.alias("ano"), (F.col("_numero") % 12 + 1).cast("long").alias("mes"),
        "teste", F.col("valor").alias("observado"), "previsto",
    )
