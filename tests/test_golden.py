"""The feature build and its operators on small hand-worked tables."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from golden import (
    BENEFITS_MONTHLY,
    CLEAN_ROWS,
    FEATURE_ROWS,
    MEASURE_COLUMNS,
    A,
    golden_sources,
)
from panorama.operators import quality
from panorama.operators.medians import exact_lower_medians, fill_with
from panorama.plans import features
from panorama.plans.features import FEATURE_COLUMNS, NUMERIC_MEASURES
from panorama.plans.refresh import lookback_filter

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def sources(spark):
    return golden_sources(spark)


def _rows(df, columns=MEASURE_COLUMNS):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_benefits_monthly(sources):
    got = {tuple(r) for r in features.benefits_panel(sources).collect()}
    assert got == BENEFITS_MONTHLY


def test_feature_table(sources):
    table = features.feature_table(sources, now=NOW)
    assert table.columns == FEATURE_COLUMNS
    assert _rows(table) == FEATURE_ROWS
    stamps = {r[0] for r in table.select("atualizado_em").distinct().collect()}
    assert stamps == {datetime(2025, 1, 1)}


def test_feature_table_equals_the_long_way_through_the_window(sources):
    short = features.feature_table(sources, now=NOW)
    long = features.feature_table_checked_window(sources, now=NOW)
    assert _rows(short, FEATURE_COLUMNS) == _rows(long, FEATURE_COLUMNS)


def test_common_window(sources):
    row = features.panels_window(sources).first()
    assert (row.data_inicio, row.data_fim) == (date(2020, 12, 1), date(2021, 12, 1))


def test_year_grain_keeps_other_months(sources):
    table = features.feature_table(sources, now=NOW, anchor_month=None)
    keys = {(r.id_municipio, r.ano, r.mes) for r in table.collect()}
    # November 2020 has benefits and jobs for A, and a population for the year.
    assert (A, 2020, 11) in keys
    november = table.filter((F.col("mes") == 11)).first()
    assert november.populacao == 1000.0
    assert november.beneficiarios_por_1000_habitantes == 1.0


def test_audits_before_imputation(sources):
    table = features.feature_table(sources, now=NOW)
    nulls = quality.null_audit(table).collect()
    assert len(nulls) == 5
    assert {(r.qtd_nulls, r.total_linhas, r.percentual_nulls) for r in nulls} == {(1, 3, 33.33)}
    assert quality.blank_audit(table).count() == 0
    missing = quality.missing_audit(table).collect()
    assert len(missing) == 15
    assert sum(r.qtd_ausentes for r in missing) == 5


def test_exact_median_imputation(sources):
    table = features.feature_table(sources, now=NOW)
    filled = fill_with(table, exact_lower_medians(table, NUMERIC_MEASURES))
    assert _rows(filled) == CLEAN_ROWS
    assert [(f.name, f.dataType) for f in filled.schema] == [(f.name, f.dataType) for f in table.schema]


@pytest.mark.parametrize(
    "as_of, expected",
    [(date(2022, 2, 1), {(A, 2021)}), (date(2022, 2, 2), set())],
)
def test_lookback_reaches_a_december_only_until_february_first(sources, as_of, expected):
    table = features.feature_table(sources, now=NOW)
    got = {(r.id_municipio, r.ano) for r in lookback_filter(table, as_of, 2).collect()}
    assert got == expected


def test_source_key_rejects(sources):
    got = {r.tabela: (r.total_linhas, r.linhas_validas, r.linhas_descartadas)
           for r in features.source_key_rejects(sources).collect()}
    assert got["payments_old"] == (7, 4, 3)
    assert got["payments_new"] == (3, 2, 1)
    assert got["payments_bpc"] == (2, 2, 0)
    assert got["employment"] == (7, 7, 0)
    assert got["gini"] == (3, 3, 0)


def test_from_year_restriction_keeps_later_rows(sources):
    full = features.feature_table(sources, now=NOW)
    recent = features.feature_table(sources, now=NOW, from_year=2021)
    assert _rows(recent) == {r for r in _rows(full) if r[1].year >= 2021}


def test_mean_score_repeats_scores_paired_with_repeated_rates(spark):
    from panorama.plans.panels import education_annual

    scores = spark.createDataFrame(
        [("M", "X", 2020, 100.0), ("M", "Y", 2020, 400.0)],
        "id_municipio string, sigla_uf string, ano long, proficiencia double",
    )
    rates = spark.createDataFrame(
        [("X", 2020, 90.0), ("X", 2020, 91.0), ("Y", 2020, 80.0)],
        "sigla_uf string, ano long, taxa_alfabetizacao double",
    )
    row = education_annual(scores, rates).first()
    assert (row.proficiencia_media, row.taxa_alfabetizacao) == (200.0, 91.0)


def test_window_is_null_when_all_annual_panels_are_empty(spark, sources):
    from panorama.sources.catalog import empty_like

    empty = sources.with_tables(
        gdp=empty_like(sources.gdp), proficiency=empty_like(sources.proficiency)
    )
    bounds = {r.panel: (r.min_ano, r.max_ano) for r in features.annual_bounds(empty).collect()}
    assert bounds == {"economy": (None, None), "education": (None, None)}
    row = features.panels_window(empty).first()
    assert (row.data_inicio, row.data_fim) == (None, None)
