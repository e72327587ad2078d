"""Yearly figures for months and years that have none of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panorama.functions.expressions import month_start, safe_ratio
from panorama.operators.panel import MONTH_KEY, YEAR_KEY, stack

#: Each yearly measure with the column that names the year it is from.
YEAR_OF = {
    "pib_per_capita": "ano_pib",
    "indice_gini": "ano_gini",
    "populacao": "ano_populacao",
    "proficiencia_media": "ano_proficiencia",
    "taxa_alfabetizacao": "ano_alfabetizacao",
}


def latest_known_annual(
    benefits: DataFrame, employment: DataFrame, population: DataFrame, economy: DataFrame, education: DataFrame
) -> DataFrame:
    """The feature table for every month, with each yearly figure from the newest year known by then.

    Takes the two monthly panels and the yearly ones. Each figure is looked up on its own, so a
    late school score doesn't hold back a newer population. A population of 0 is none.

    The look-up is a window over the years of a municipality, of which there are only some
    dozens; months join its result by year.
    """
    monthly = benefits.join(employment, list(MONTH_KEY))
    known = F.when(F.col("populacao") != 0, F.col("populacao")).alias("populacao")
    panels = [population.select(*YEAR_KEY, known), economy, education, monthly.select(*YEAR_KEY)]
    parts = []
    for panel in panels:
        held = [F.col(c) if c in panel.columns else F.lit(None).cast("double").alias(c) for c in YEAR_OF]
        parts.append(panel.select(*YEAR_KEY, *held))
    years = stack(parts).groupBy(*YEAR_KEY).agg(*[F.max(c).alias(c) for c in YEAR_OF])
    so_far = Window.partitionBy("id_municipio").orderBy("ano").rowsBetween(Window.unboundedPreceding, 0)
    carried = years.select(
        *YEAR_KEY,
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in YEAR_OF],
        *[F.last(F.when(F.col(c).isNotNull(), F.col("ano")), ignorenulls=True).over(so_far).alias(y) for c, y in YEAR_OF.items()],
    )
    return monthly.join(carried, list(YEAR_KEY)).select(
        *MONTH_KEY,
        month_start(F.col("ano"), F.col("mes")).alias("data_referencia"),
        "quantidade_beneficiarios", "valor_pago", "saldo_emprego", "media_salario_mensal",
        "pib_per_capita", "ano_pib", "indice_gini", "ano_gini", "populacao", "ano_populacao",
        safe_ratio(F.col("quantidade_beneficiarios"), F.col("populacao"), 1000.0).alias("beneficiarios_por_1000_habitantes"),
        "proficiencia_media", "ano_proficiencia", "taxa_alfabetizacao", "ano_alfabetizacao",
    )


def interpolated_population(population: DataFrame) -> DataFrame:
    """Every municipality's population for every year of the table, gaps filled on straight lines.

    Takes one row for each municipality and year. NULL and 0 are gaps, like missing rows. A gap
    without a known year on both sides stays NULL.
    """
    known = population.select(*YEAR_KEY, F.when(F.col("populacao") != 0, F.col("populacao")).alias("populacao"))
    # Both sides are short: a list of municipalities and one of years make the full grid.
    years = F.explode(F.array(*[F.lit(row["ano"]).cast("long") for row in known.select("ano").distinct().collect()] or [F.lit(None).cast("long")]))
    grid = known.select("id_municipio").distinct().select("id_municipio", years.alias("ano"))
    by_year = Window.partitionBy("id_municipio").orderBy("ano")
    point = F.when(F.col("populacao").isNotNull(), F.struct("ano", "populacao"))
    before = F.last(point, ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(point, ignorenulls=True).over(by_year.rowsBetween(0, Window.unboundedFollowing))
    found = grid.join(known, list(YEAR_KEY), "left").select(*YEAR_KEY, "populacao", before.alias("_a"), after.alias("_b"))
    share = (F.col("ano") - F.col("_a.ano")) / (F.col("_b.ano") - F.col("_a.ano"))
    line = F.col("_a.populacao") + (F.col("_b.populacao") - F.col("_a.populacao")) * share
    gap = F.col("populacao").isNull()
    return found.select(
        *YEAR_KEY,
        F.when(gap, line).otherwise(F.col("populacao")).alias("populacao"),
        (gap & F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("estimada"),
    )
