"""Every job with a reference statement, against DuckDB, on sf0.01 and on the odd tables."""

import os

import pytest

from compare import assert_same_rows, duck
from panorama import jobs
from panorama.plans import comparison_sql, people_sql
from panorama.plans import reference_sql as sql

CHECKED = {
    "catalog_scan": sql.CATALOG_SCAN_SQL,
    "union_payments": sql.UNION_PAYMENTS_SQL,
    "beneficiary_payments": sql.BENEFICIARY_PAYMENTS_SQL,
    "benefits_monthly": sql.BENEFITS_MONTHLY_SQL,
    "payments_by_programme": sql.PAYMENTS_BY_PROGRAMME_SQL,
    "exact_repeats": sql.EXACT_REPEATS_SQL,
    "employment_monthly": sql.EMPLOYMENT_MONTHLY_SQL,
    "late_declarations": sql.LATE_DECLARATIONS_SQL,
    "payment_delay": sql.PAYMENT_DELAY_SQL,
    "late_payments": sql.LATE_PAYMENTS_SQL,
    "annual_conflicts": sql.ANNUAL_CONFLICTS_SQL,
    "feature_coverage": sql.FEATURE_COVERAGE_SQL,
    "beneficiary_turnover": sql.BENEFICIARY_TURNOVER_SQL,
    "gdp_per_capita": sql.GDP_PER_CAPITA_SQL,
    "gini_by_state": sql.GINI_BY_STATE_SQL,
    "economy_annual": sql.ECONOMY_ANNUAL_SQL,
    "population_panel": sql.POPULATION_PANEL_SQL,
    "education_scores": sql.EDUCATION_SCORES_SQL,
    "education_annual": sql.EDUCATION_ANNUAL_SQL,
    "monthly_bounds": sql.MONTHLY_BOUNDS_SQL,
    "annual_bounds": sql.ANNUAL_BOUNDS_SQL,
    "common_window": sql.COMMON_WINDOW_SQL,
    "common_keys": sql.COMMON_KEYS_SQL,
    "monthly_panel": sql.MONTHLY_PANEL_SQL,
    "annual_join": sql.ANNUAL_JOIN_SQL,
    "window_join": sql.WINDOW_JOIN_SQL,
    "benefits_per_1000": sql.BENEFITS_PER_1000_SQL,
    "feature_table": sql.FEATURE_TABLE_SQL,
    "feature_table_year_grain": sql.FEATURE_TABLE_YEAR_GRAIN_SQL,
    "source_key_rejects": sql.SOURCE_KEY_REJECTS_SQL,
    "row_count": sql.ROW_COUNT_SQL,
    "lookback_filter": sql.LOOKBACK_FILTER_SQL,
    "null_audit": sql.NULL_AUDIT_SQL,
    "blank_audit": sql.BLANK_AUDIT_SQL,
    "missing_audit": sql.MISSING_AUDIT_SQL,
    "null_audit_sources": sql.NULL_AUDIT_SOURCES_SQL,
    "blank_audit_sources": sql.BLANK_AUDIT_SOURCES_SQL,
    "missing_audit_sources": sql.MISSING_AUDIT_SOURCES_SQL,
    "column_medians_exact": sql.COLUMN_MEDIANS_EXACT_SQL,
    "clean_table_exact_median": sql.CLEAN_TABLE_EXACT_MEDIAN_SQL,
    "missing_audit_clean_table": sql.MISSING_AUDIT_CLEAN_TABLE_SQL,
    "feature_table_full_build": sql.FEATURE_TABLE_SQL,
    "feature_table_auto_refresh": sql.FEATURE_TABLE_SQL,
    "feature_table_export_csv": sql.FEATURE_TABLE_SQL,
    "build_and_export": sql.FEATURE_TABLE_SQL,
    "beneficiary_identity": people_sql.BENEFICIARY_IDENTITY_SQL,
    "benefit_spells": people_sql.BENEFIT_SPELLS_SQL,
    "region_totals": people_sql.REGION_TOTALS_SQL,
    "programme_transitions": people_sql.PROGRAMME_TRANSITIONS_SQL,
    "latest_known_annual": people_sql.LATEST_KNOWN_ANNUAL_SQL,
    "interpolated_population": people_sql.INTERPOLATED_POPULATION_SQL,
    "monthly_outliers": comparison_sql.MONTHLY_OUTLIERS_SQL,
    "benefit_inequality": comparison_sql.BENEFIT_INEQUALITY_SQL,
    "comparable_municipalities": comparison_sql.COMPARABLE_MUNICIPALITIES_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duck(path).execute(CHECKED[name]).fetchall()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_jobs_stay_within_their_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = jobs.feature_table(spark, path)
    approx = {r.coluna: r.mediana for r in jobs.column_medians(spark, path).collect()}
    for column, value in approx.items():
        values = sorted(r[0] for r in table.select(column).collect() if r[0] is not None)
        if not values:
            assert value is None
            continue
        n = len(values)
        assert value in values
        lo = values.index(value)
        hi = n - 1 - values[::-1].index(value)
        assert lo - n / 100 <= n / 2 <= hi + 1 + n / 100
    imputed = jobs.median_impute(spark, path)
    assert imputed.count() == table.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_and_capped_export(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = {tuple(r) for r in jobs.feature_table(spark, path).collect()}
    preview = jobs.feature_table_preview(spark, path).collect()
    assert len(preview) == min(5, len(table))
    assert {tuple(r) for r in preview} <= table
    if preview and len(table) > 5:
        shown = min(r.data_referencia for r in preview)
        assert all(r[3] <= shown for r in table - {tuple(r) for r in preview})
    capped = jobs.export_csv_capped(spark, path).collect()
    assert len(capped) == min(jobs.EXPORT_MAX_ROWS, len(table))
    assert {tuple(r) for r in capped} <= table


@pytest.mark.parametrize(
    "name", ["union_payments", "feature_table", "missing_audit_sources", "column_medians_exact"]
)
def test_results_do_not_depend_on_ansi_mode(spark, data_root, name):
    path = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false" if previous == "true" else "true")
    try:
        got = getattr(jobs, name)(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    expected = duck(path).execute(CHECKED[name]).fetchall()
    assert_same_rows(got, expected)
