"""The municipality-month feature table and the panels it is assembled from.

Data flow (every arrow is a lazy DataFrame step; Catalyst plans the whole
build as one job graph and the write runs it)::

    3 payment registers -> union -> beneficiary rows -> benefits per month --+
    job movements ---------------------------------> jobs per month --------+- join on month key
    population ------------------------------------> population in Dec -----+        |
    GDP + population + state Gini -----------------> economy per year --+            |
    scores + state literacy -----------------------> education per year +- join on year key
                                                                             -> ratio, date, stamp

The two large sources are aggregated to one row per municipality-month before
any join, so every join works on tables bounded by municipalities x months.
The common window of all panels is offered as its own operator but left out
of the build: every key that survives the inner joins lies inside every
panel's range, so the window never removes a row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panorama.functions.expressions import month_start, safe_ratio
from panorama.operators.panel import (
    MONTH_KEY,
    YEAR_KEY,
    common_keys,
    common_window,
    month_bounds,
    stack,
    valid_key_rule,
    valid_keys,
    within_window,
    year_bounds,
)
from panorama.plans.panels import (
    beneficiary_payments,
    benefits_monthly,
    economy_annual,
    education_annual,
    employment_monthly,
    normalize_employment,
    normalize_payments,
    parsed_long,
    population_annual,
    population_panel,
    typed_population,
    union_payments,
)
from panorama.sources.catalog import FeatureSources

# Refresh stamp used when a job is not given one.
DEFAULT_NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The feature table's columns, in order.
FEATURE_SCHEMA = StructType(
    [
        StructField("id_municipio", StringType()),
        StructField("ano", LongType()),
        StructField("mes", LongType()),
        StructField("data_referencia", DateType()),
        StructField("quantidade_beneficiarios", LongType()),
        StructField("valor_pago", DoubleType()),
        StructField("saldo_emprego", LongType()),
        StructField("media_salario_mensal", DoubleType()),
        StructField("pib_per_capita", DoubleType()),
        StructField("indice_gini", DoubleType()),
        StructField("populacao", DoubleType()),
        StructField("beneficiarios_por_1000_habitantes", DoubleType()),
        StructField("proficiencia_media", DoubleType()),
        StructField("taxa_alfabetizacao", DoubleType()),
        StructField("atualizado_em", TimestampType()),
    ]
)
FEATURE_COLUMNS: list[str] = FEATURE_SCHEMA.fieldNames()

# The ten numeric measures that imputation fills.
NUMERIC_MEASURES: list[str] = [
    "quantidade_beneficiarios",
    "valor_pago",
    "saldo_emprego",
    "media_salario_mensal",
    "pib_per_capita",
    "indice_gini",
    "populacao",
    "beneficiarios_por_1000_habitantes",
    "proficiencia_media",
    "taxa_alfabetizacao",
]

ROW_COUNT_SCHEMA = StructType(
    [StructField("total_linhas", LongType()), StructField("vazio", BooleanType())]
)


def stamp(now: datetime | None) -> Column:
    """The refresh stamp: a fixed instant when given, else the query's start time."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now).cast("timestamp")


# --- panels -------------------------------------------------------------------


def payment_rows(sources: FeatureSources) -> DataFrame:
    """Valid beneficiary payment rows of the three registers."""
    return beneficiary_payments(
        union_payments([sources.payments_old, sources.payments_new, sources.payments_bpc])
    )


def benefits_panel(sources: FeatureSources) -> DataFrame:
    return benefits_monthly(payment_rows(sources))


def employment_panel(sources: FeatureSources) -> DataFrame:
    return employment_monthly(sources.employment)


def economy_panel(sources: FeatureSources) -> DataFrame:
    return economy_annual(sources.gdp, sources.population, sources.gini)


def education_panel(sources: FeatureSources) -> DataFrame:
    return education_annual(sources.proficiency, sources.literacy)


def anchored_panels(
    sources: FeatureSources, anchor_month: int | None = 12
) -> tuple[DataFrame, DataFrame]:
    """The benefits and jobs panels, restricted to the anchor month when there is one.

    Only the anchor month can meet the population panel. Saying so on the
    sources and on both panels lets Catalyst push the month test below the
    aggregations and, for typed sources, into the Parquet scans; left to
    itself it infers the test for one side of the join only.
    """
    if anchor_month is None:
        return benefits_panel(sources), employment_panel(sources)
    restricted = restrict_sources(sources, month=anchor_month)
    in_anchor = F.col("mes") == F.lit(anchor_month)
    return (
        benefits_panel(restricted).filter(in_anchor),
        employment_panel(restricted).filter(in_anchor),
    )


def monthly_panel(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """Benefits, jobs and population for each municipality-month present in all three."""
    benefits, jobs = anchored_panels(sources, anchor_month)
    joined = benefits.join(jobs, list(MONTH_KEY), "inner").join(
        population_panel(sources.population, anchor_month), list(MONTH_KEY), "inner"
    )
    return joined.select(
        *MONTH_KEY,
        "quantidade_beneficiarios",
        "valor_pago",
        "saldo_emprego",
        "media_salario_mensal",
        "populacao",
    )


def monthly_common_keys(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """Municipality-months present in the benefits, jobs and population panels."""
    benefits, jobs = anchored_panels(sources, anchor_month)
    return common_keys([benefits, jobs, population_panel(sources.population, anchor_month)])


def annual_join(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """The monthly panel with the annual economy and education measures attached (inner)."""
    annual = economy_panel(sources).join(education_panel(sources), list(YEAR_KEY), "inner")
    joined = monthly_panel(sources, anchor_month).join(annual, list(YEAR_KEY), "inner")
    return joined.select(
        *MONTH_KEY,
        "quantidade_beneficiarios",
        "valor_pago",
        "saldo_emprego",
        "media_salario_mensal",
        "populacao",
        "pib_per_capita",
        "indice_gini",
        "proficiencia_media",
        "taxa_alfabetizacao",
    )


def benefits_per_1000(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """Beneficiaries per 1,000 inhabitants where both benefits and population exist."""
    restricted = restrict_sources(sources, month=anchor_month)
    benefits = benefits_panel(restricted).filter(F.col("mes") == F.lit(anchor_month))
    joined = benefits.join(
        population_panel(sources.population, anchor_month), list(MONTH_KEY), "inner"
    )
    return joined.select(
        *MONTH_KEY,
        "quantidade_beneficiarios",
        "populacao",
        safe_ratio(F.col("quantidade_beneficiarios"), F.col("populacao"), 1000.0).alias(
            "beneficiarios_por_1000_habitantes"
        ),
    )


# --- bounds and window ----------------------------------------------------------


def monthly_bounds(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """First and last month of the benefits, jobs and population panels: three rows.

    Bounds are taken over the valid source rows, whose keys are exactly the
    panel's keys, so no panel has to be aggregated first.
    """
    jobs = valid_keys(normalize_employment(sources.employment), YEAR_KEY, "mes")
    population = valid_keys(typed_population(sources.population), YEAR_KEY).withColumn(
        "mes", F.lit(anchor_month).cast("long")
    )
    return stack(
        [
            month_bounds(payment_rows(sources), "benefits"),
            month_bounds(jobs, "employment"),
            month_bounds(population, "population"),
        ]
    )


def annual_bounds(sources: FeatureSources) -> DataFrame:
    """First and last year of the economy and education panels: two rows."""
    gdp = sources.gdp
    economy_keys = valid_keys(
        gdp.select(F.col("id_municipio"), parsed_long(gdp, "ano").alias("ano")), YEAR_KEY
    )
    prof = sources.proficiency
    education_keys = valid_keys(
        prof.select(F.col("id_municipio"), parsed_long(prof, "ano").alias("ano")), YEAR_KEY
    )
    return stack(
        [year_bounds(economy_keys, "economy"), year_bounds(education_keys, "education")]
    )


def panels_window(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """One row: the period that all five panels cover."""
    return common_window(monthly_bounds(sources, anchor_month), annual_bounds(sources))


def window_join(sources: FeatureSources, anchor_month: int = 12) -> DataFrame:
    """Joined panel rows whose month lies inside the common window."""
    panel = annual_join(sources, anchor_month)
    dated = panel.select(
        *MONTH_KEY,
        month_start(F.col("ano"), F.col("mes")).alias("data_referencia"),
        *[c for c in panel.columns if c not in MONTH_KEY],
    )
    return within_window(dated, panels_window(sources, anchor_month))


# --- the feature table --------------------------------------------------------------


def _finish(panel: DataFrame, now: datetime | None) -> DataFrame:
    return panel.select(
        *MONTH_KEY,
        month_start(F.col("ano"), F.col("mes")).alias("data_referencia"),
        "quantidade_beneficiarios",
        "valor_pago",
        "saldo_emprego",
        "media_salario_mensal",
        "pib_per_capita",
        "indice_gini",
        "populacao",
        safe_ratio(F.col("quantidade_beneficiarios"), F.col("populacao"), 1000.0).alias(
            "beneficiarios_por_1000_habitantes"
        ),
        "proficiencia_media",
        "taxa_alfabetizacao",
        stamp(now).alias("atualizado_em"),
    )


def feature_table(
    sources: FeatureSources,
    now: datetime | None = DEFAULT_NOW,
    anchor_month: int | None = 12,
    from_year: int | None = None,
) -> DataFrame:
    """Build the feature table from the nine sources.

    ``anchor_month=12`` places annual population in December and joins it on
    the month key, so only December rows come out; ``anchor_month=None``
    attaches each year's population to every month of it instead.
    ``from_year`` restricts every source to that year and later before any
    aggregation; it is safe because every output row depends only on source
    rows of its own year. The anchor month restricts the monthly sources the
    same way, since no other month can meet the population panel.
    """
    sources = restrict_sources(sources, from_year=from_year)
    annual = economy_panel(sources).join(education_panel(sources), list(YEAR_KEY), "inner")
    benefits, jobs = anchored_panels(sources, anchor_month)
    monthly = benefits.join(jobs, list(MONTH_KEY), "inner")
    if anchor_month is None:
        annual = annual.join(population_annual(sources.population), list(YEAR_KEY), "inner")
    else:
        monthly = monthly.join(
            population_panel(sources.population, anchor_month), list(MONTH_KEY), "inner"
        )
    panel = monthly.join(annual, list(YEAR_KEY), "inner")
    return _finish(panel, now)


def feature_table_checked_window(
    sources: FeatureSources, now: datetime | None = DEFAULT_NOW, anchor_month: int = 12
) -> DataFrame:
    """The feature table built the long way, through the common window (for checks)."""
    return _finish(window_join(sources, anchor_month).drop("data_referencia"), now)


def restrict_sources(
    sources: FeatureSources, from_year: int | None = None, month: int | None = None
) -> FeatureSources:
    """Sources without rows that cannot reach the output: years before
    ``from_year`` and, when ``month`` is given, other months.

    Typed year and month columns get plain comparisons that reach the Parquet
    reader as pushed filters, so row groups of other periods are skipped.
    Payments take their period from the reference columns, else the accrual
    ones, so each test is written on both raw columns the same way.
    """

    def tests(year: str, mon: str | None) -> list:
        out = []
        if from_year is not None:
            out.append((year, lambda c: c >= F.lit(from_year)))
        if month is not None and mon is not None:
            out.append((mon, lambda c: c == F.lit(month)))
        return out

    def keep_plain(df: DataFrame, has_month: bool) -> DataFrame:
        cond = F.lit(True)
        for column, test in tests("ano", "mes" if has_month else None):
            cond = cond & test(parsed_long(df, column))
        return df.filter(cond)

    def keep_payments(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for column, test in tests("ano", "mes"):
            ref, comp = f"{column}_referencia", f"{column}_competencia"
            chosen = test(parsed_long(df, ref)) | (
                F.col(ref).isNull() & test(parsed_long(df, comp))
            )
            cond = cond & chosen
        return df.filter(cond)

    if from_year is None and month is None:
        return sources

    def restricted(name: str) -> DataFrame:
        table = getattr(sources, name)
        if name.startswith("payments_"):
            return keep_payments(table)
        return keep_plain(table, has_month=name == "employment")

    # Each table is restricted when first used, so unused ones are never opened.
    return FeatureSources(restricted)


# --- key rules per source --------------------------------------------------------


def source_key_rejects(sources: FeatureSources) -> DataFrame:
    """Rows stored, kept and dropped by the build's key rules, per source table."""
    parts = []
    for name, df in sources.tables().items():
        if name.startswith("payments_"):
            rows = normalize_payments(df).select(
                "id_municipio",
                "ano",
                "mes",
                F.coalesce("cpf_favorecido", "nis_favorecido").alias("beneficiario_id"),
            )
            rule = valid_key_rule((*YEAR_KEY, "beneficiario_id"), "mes")
        elif name == "employment":
            rows = normalize_employment(df)
            rule = valid_key_rule(YEAR_KEY, "mes")
        elif name in ("gdp", "population", "proficiency"):
            rows = df.select(F.col("id_municipio"), parsed_long(df, "ano").alias("ano"))
            rule = valid_key_rule(YEAR_KEY)
        else:
            rows = df
            rule = F.lit(True)
        counts = rows.agg(
            F.count(F.lit(1)).alias("total_linhas"), F.count_if(rule).alias("linhas_validas")
        )
        parts.append(
            counts.select(
                F.lit(name).alias("tabela"),
                F.col("total_linhas").cast("long").alias("total_linhas"),
                F.col("linhas_validas").cast("long").alias("linhas_validas"),
                (F.col("total_linhas") - F.col("linhas_validas"))
                .cast("long")
                .alias("linhas_descartadas"),
            )
        )
    return stack(parts)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and whether it is zero."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("total_linhas")).select(
        "total_linhas", (F.col("total_linhas") == 0).alias("vazio")
    )
