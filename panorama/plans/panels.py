"""Source panels: each raw table typed, cleaned and reduced to its key.

Raw types are never trusted: every used column is parsed on read (text
columns of the old payment register included), so the same functions accept
typed and all-text inputs.

Scale notes. The payment registers and the job movements are the large
tables; each is reduced to one row per municipality-month before any join.
The exact distinct count of beneficiaries is computed in two aggregation
steps, first per (municipality, month, beneficiary) and then per
municipality-month. The first step shuffles on the beneficiary too, so a
municipality holding a large share of all rows is spread over every task
instead of landing in one. The annual tables grow with the number of
municipalities only, and the two state tables do not grow at all; those are
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panorama.functions.expressions import (
    blank_to_null,
    safe_double,
    safe_long,
    safe_ratio,
)
from panorama.operators.panel import (
    MONTH_KEY,
    YEAR_KEY,
    join_by_prefix,
    stack,
    valid_keys,
)



def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def parsed_long(df: DataFrame, name: str) -> Column:
    return safe_long(F.col(name), _types(df)[name])


def parsed_double(df: DataFrame, name: str) -> Column:
    return safe_double(F.col(name), _types(df)[name])


def _first_present(df: DataFrame, preferred: str, fallback: str) -> Column:
    """``coalesce`` on the raw values, before any parsing."""
    types = _types(df)
    a, b = F.col(preferred), F.col(fallback)
    if types[preferred] != types[fallback]:
        a, b = a.cast("string"), b.cast("string")
    return F.coalesce(a, b)


def _fallback_type(df: DataFrame, preferred: str, fallback: str):
    types = _types(df)
    return types[preferred] if types[preferred] == types[fallback] else None


# --- payments -----------------------------------------------------------------


def normalize_payments(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One payment register in the common typed shape, with the columns of ``keep`` as they are.

    Year and month take the reference value, else the accrual value, each
    independently; the choice is made before parsing, so an unparsable
    reference value gives NULL rather than falling back. Identifiers are
    trimmed of white space and blank ones become NULL; amounts must be plain
    numbers.
    """
    year = safe_long(
        _first_present(df, "ano_referencia", "ano_competencia"),
        _fallback_type(df, "ano_referencia", "ano_competencia"),
    )
    month = safe_long(
        _first_present(df, "mes_referencia", "mes_competencia"),
        _fallback_type(df, "mes_referencia", "mes_competencia"),
    )
    return df.select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        year.alias("ano"),
        month.alias("mes"),
        blank_to_null(F.col("cpf_favorecido")).alias("cpf_favorecido"),
        blank_to_null(F.col("nis_favorecido")).alias("nis_favorecido"),
        parsed_double(df, "valor_parcela").alias("valor_parcela"),
        *keep,
    )


def union_payments(registers: list[DataFrame]) -> DataFrame:
    """The payment registers stacked in one typed relation; repeats kept, nothing filtered."""
    return stack([normalize_payments(r) for r in registers])


def beneficiary_payments(payments: DataFrame) -> DataFrame:
    """Valid payment rows with one beneficiary id: personal number, else social number.

    Both identifiers share one namespace. Rows need a municipality, a year, a
    month 1-12 and an identifier; a payment with no identifier is dropped even
    when it has an amount.
    """
    rows = payments.select(
        "id_municipio",
        "ano",
        "mes",
        F.coalesce("cpf_favorecido", "nis_favorecido").alias("beneficiario_id"),
        F.col("valor_parcela").alias("valor_pago"),
    )
    return valid_keys(rows, not_null=(*YEAR_KEY, "beneficiario_id"), month="mes")


def benefits_monthly(beneficiaries: DataFrame) -> DataFrame:
    """Exact distinct beneficiaries and total paid per municipality-month.

    Two aggregation steps: the first removes repeats of a beneficiary within a
    month and shuffles on (key, beneficiary), which spreads hot municipalities
    over all tasks; the second counts and sums per key after a map-side
    partial aggregate, so it shuffles at most one row per key per task.
    """
    per_person = beneficiaries.groupBy(*MONTH_KEY, "beneficiario_id").agg(
        F.sum("valor_pago").alias("valor_pago")
    )
    return per_person.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("quantidade_beneficiarios"),
        F.sum("valor_pago").alias("valor_pago"),
    )


def benefits_by_programme(registers: dict[str, DataFrame]) -> DataFrame:
    """Distinct beneficiaries and total paid per municipality-month and programme.

    ``registers`` maps a programme name to its payment register. The key rules
    and identifier are those of :func:`beneficiary_payments`; a person paid
    by two programmes in a month counts once in each. Aggregated in the same
    two steps as :func:`benefits_monthly`, so hot municipalities spread out.
    """
    rows = stack(
        [
            beneficiary_payments(normalize_payments(df)).withColumn("programa", F.lit(name))
            for name, df in registers.items()
        ]
    )
    keys = [*MONTH_KEY, "programa"]
    per_person = rows.groupBy(*keys, "beneficiario_id").agg(F.sum("valor_pago").alias("valor_pago"))
    return per_person.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("quantidade_beneficiarios"),
        F.sum("valor_pago").alias("valor_pago"),
    )


# --- employment ---------------------------------------------------------------


def normalize_employment(df: DataFrame) -> DataFrame:
    """Job movements typed: key, signed movement and salary."""
    return df.select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        parsed_long(df, "ano").alias("ano"),
        parsed_long(df, "mes").alias("mes"),
        parsed_long(df, "saldo_movimentacao").alias("sinal_movimentacao"),
        parsed_double(df, "salario_mensal").alias("salario_mensal"),
    )


def employment_monthly(movements: DataFrame) -> DataFrame:
    """Net job balance and mean salary per municipality-month; hires and dismissals alike."""
    rows = valid_keys(normalize_employment(movements), not_null=YEAR_KEY, month="mes")
    return rows.groupBy(*MONTH_KEY).agg(
        F.sum("sinal_movimentacao").alias("saldo_emprego"),
        F.avg("salario_mensal").alias("media_salario_mensal"),
    )


# --- economy ------------------------------------------------------------------


def typed_population(population: DataFrame) -> DataFrame:
    return population.select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        parsed_long(population, "ano").alias("ano"),
        parsed_double(population, "populacao").alias("populacao"),
    )


def gdp_per_capita(gdp: DataFrame, population: DataFrame) -> DataFrame:
    """Each GDP row paired with every raw population row of its municipality-year.

    A left join on the parsed key: repeated or revised rows multiply pairs and
    a GDP row without population keeps a NULL ratio. Nothing is filtered.
    """
    g = gdp.select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        parsed_long(gdp, "ano").alias("ano"),
        parsed_double(gdp, "pib").alias("pib"),
    )
    p = typed_population(population)
    joined = g.join(p, list(YEAR_KEY), "left")
    return joined.select(
        *YEAR_KEY, safe_ratio(F.col("pib"), F.col("populacao")).alias("pib_per_capita")
    )


def gini_by_state(gini: DataFrame) -> DataFrame:
    """State Gini index with a two-character zero-padded state code."""
    code = parsed_long(gini, "id_uf")
    return gini.select(
        F.lpad(code.cast("string"), 2, "0").alias("id_uf"),
        parsed_long(gini, "ano").alias("ano"),
        parsed_double(gini, "gini_pib").alias("indice_gini"),
    )


def economy_annual(gdp: DataFrame, population: DataFrame, gini: DataFrame) -> DataFrame:
    """GDP per capita and state Gini index per municipality-year.

    Each measure is an independent maximum: with several population rows the
    ratio uses the smallest non-zero population (for positive GDP).
    """
    per_capita = valid_keys(gdp_per_capita(gdp, population), not_null=YEAR_KEY)
    with_gini = join_by_prefix(
        per_capita,
        gini_by_state(gini),
        column="id_municipio",
        dim_column="id_uf",
        width=2,
        on=["ano"],
    )
    return with_gini.groupBy(*YEAR_KEY).agg(
        F.max("pib_per_capita").alias("pib_per_capita"),
        F.max("indice_gini").alias("indice_gini"),
    )


# --- population ---------------------------------------------------------------


def population_annual(population: DataFrame) -> DataFrame:
    """Largest population recorded per municipality-year (zero is a value)."""
    rows = valid_keys(typed_population(population), not_null=YEAR_KEY)
    return rows.groupBy(*YEAR_KEY).agg(F.max("populacao").alias("populacao"))


def population_panel(population: DataFrame, anchor_month: int = 12) -> DataFrame:
    """Annual population placed in one month of its year (December by default)."""
    return population_annual(population).select(
        *YEAR_KEY, F.lit(anchor_month).cast("long").alias("mes"), "populacao"
    )


# --- education ----------------------------------------------------------------


def education_scores(proficiency: DataFrame, literacy: DataFrame) -> DataFrame:
    """Each score row with the literacy rate of its state abbreviation and year.

    Abbreviations match as exact text. The state table does not grow with the
    data, so it is broadcast after a size check.
    """
    scores = proficiency.select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        F.col("sigla_uf").cast("string").alias("sigla_uf"),
        parsed_long(proficiency, "ano").alias("ano"),
        parsed_double(proficiency, "proficiencia").alias("proficiencia_media"),
    )
    rates = literacy.select(
        F.col("sigla_uf").cast("string").alias("sigla_uf"),
        parsed_long(literacy, "ano").alias("ano"),
        parsed_double(literacy, "taxa_alfabetizacao").alias("taxa_alfabetizacao"),
    )
    joined = scores.join(
        rates, ["sigla_uf", "ano"], "left"
    )
    return joined.select(
        "id_municipio", "sigla_uf", "ano", "proficiencia_media", "taxa_alfabetizacao"
    )


def education_annual(proficiency: DataFrame, literacy: DataFrame) -> DataFrame:
    """Mean score (after the join, so repeated rate rows repeat scores) and maximum rate."""
    rows = valid_keys(education_scores(proficiency, literacy), not_null=YEAR_KEY)
    return rows.groupBy(*YEAR_KEY).agg(
        F.avg("proficiencia_media").alias("proficiencia_media"),
        F.max("taxa_alfabetizacao").alias("taxa_alfabetizacao"),
    )
