"""Ready-made jobs over a folder of source tables.

Every job takes the Spark session and the folder that holds the nine source
tables (``<folder>/<table>.parquet``), reads them through the source catalog
and returns a DataFrame. Jobs that store tables or files write them to fresh
folders under the session's ``spark.checkpoint.dir`` and return what they
read back, so each run is independent and nothing existing is overwritten.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.operators import quality
from panorama.operators.panel import stack
from panorama.operators.medians import (
    approximate_medians,
    exact_lower_medians,
    fill_with,
    median_report,
)
from panorama.plans import comparison, coverage, features, lateness, panels, people, rates, refresh, yearly
from panorama.plans.features import DEFAULT_NOW, FEATURE_COLUMNS, FEATURE_SCHEMA, NUMERIC_MEASURES
from panorama.sources.catalog import SourceCatalog, load_feature_sources
from panorama.sources.tables import export_csv, fresh_location, read_csv, read_stored, work_dir

# Day and lookback of the ready-made lookback job.
LOOKBACK_AS_OF = date(2025, 1, 10)
LOOKBACK_MONTHS = 14
# Months that the ready-made job on people reached looks back over.
REACHED_MONTHS = 12
# Row cap of the ready-made capped export.
EXPORT_MAX_ROWS = 100


def catalog_for(spark: SparkSession, data_dir: str) -> SourceCatalog:
    return SourceCatalog(spark, root=data_dir)


def sources_for(spark: SparkSession, data_dir: str):
    return load_feature_sources(catalog_for(spark, data_dir))


# --- sources and panels ----------------------------------------------------------


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current family-benefit register, read by logical name."""
    return catalog_for(spark, data_dir).read("beneficios_cidadao", "novo_bolsa_familia")


def union_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three payment registers stacked in one typed relation, nothing filtered."""
    s = sources_for(spark, data_dir)
    return panels.union_payments([s.payments_old, s.payments_new, s.payments_bpc])


def beneficiary_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payment rows with one beneficiary identifier each."""
    return features.payment_rows(sources_for(spark, data_dir))


def benefits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct beneficiaries and total paid per municipality-month, all programmes together."""
    return features.benefits_panel(sources_for(spark, data_dir))


def employment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net formal job balance and mean salary per municipality-month."""
    return features.employment_panel(sources_for(spark, data_dir))


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each GDP row paired with its municipality-year population rows, as GDP per inhabitant."""
    s = sources_for(spark, data_dir)
    return panels.gdp_per_capita(s.gdp, s.population)


def gini_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state Gini table with a two-character zero-padded state code."""
    return panels.gini_by_state(sources_for(spark, data_dir).gini)


def economy_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP per capita and the state Gini index per municipality-year."""
    return features.economy_panel(sources_for(spark, data_dir))


def population_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest population per municipality-year, placed in December."""
    return panels.population_panel(sources_for(spark, data_dir).population)


def education_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school score row with its state's literacy rate for the year."""
    s = sources_for(spark, data_dir)
    return panels.education_scores(s.proficiency, s.literacy)


def education_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean school score and state literacy rate per municipality-year."""
    return features.education_panel(sources_for(spark, data_dir))


def payments_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries and amount per municipality-month, split by benefit programme."""
    catalog = catalog_for(spark, data_dir)
    names = ("bolsa_familia_antigo", "novo_bolsa_familia", "bpc")
    return panels.benefits_by_programme(
        {name: catalog.read("beneficios_cidadao", name) for name in names}
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per source table, to tell true repeats from equal payments."""
    tables = sources_for(spark, data_dir).tables()
    return stack(
        [
            quality.exact_repeats(df).select(F.lit(name).alias("tabela"), "*")
            for name, df in tables.items()
        ]
    )


def late_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job movements declared late per month, with their net balance and share."""
    return lateness.late_declarations(sources_for(spark, data_dir).employment)


def payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments by the months between accrual and reference month, per register."""
    s = sources_for(spark, data_dir)
    names = ("payments_old", "payments_new", "payments_bpc")
    return lateness.payment_delay({name: getattr(s, name) for name in names})


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows loaded after newer months, and the lookback that reaches them."""
    return lateness.late_payments(catalog_for(spark, data_dir).read_table("payment_arrivals"))


def annual_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly figures that a source states with different values."""
    return coverage.annual_conflicts(sources_for(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which panels have a row for each municipality and year."""
    return coverage.feature_coverage(sources_for(spark, data_dir))


def beneficiary_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, continuing, returning and leaving beneficiaries per municipality-month."""
    return coverage.beneficiary_turnover(features.payment_rows(sources_for(spark, data_dir)))


# --- people and yearly figures ------------------------------------------------------


def _person_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sources_for(spark, data_dir)
    return people.person_payments({name: getattr(s, name) for name in ("payments_old", "payments_new", "payments_bpc")})


def beneficiary_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, months and amount of each person, whichever of their numbers a payment names."""
    return people.beneficiary_identity(_person_payments(spark, data_dir))


def benefit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's unbroken runs of paid months."""
    return people.benefit_spells(_person_payments(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """People paid and amount per month, for municipalities, states and the country."""
    return people.region_totals(_person_payments(spark, data_dir))


def programme_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who move between benefit programmes from one month to the next."""
    return people.programme_transitions(_person_payments(spark, data_dir))


def people_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated people paid within twelve months, from stored monthly summaries."""
    path = fresh_location(spark, "people_per_month")
    people.store_monthly_summaries(_person_payments(spark, data_dir), path)
    return people.people_reached(spark, path, REACHED_MONTHS)


def latest_known_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table for every month, yearly figures carried forward."""
    s = sources_for(spark, data_dir)
    return yearly.latest_known_annual(
        features.benefits_panel(s),
        features.employment_panel(s),
        panels.population_annual(s.population),
        features.economy_panel(s),
        features.education_panel(s),
    )


def interpolated_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly population series with gaps filled between known years."""
    return yearly.interpolated_population(panels.population_annual(sources_for(spark, data_dir).population))


def benefit_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit rates predicted from jobs, economy, population and education."""
    work_dir(spark)
    return rates.benefit_rate_model(feature_table_year_grain(spark, data_dir).checkpoint())


def monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a municipality's benefits or jobs jump away from the year before."""
    s = sources_for(spark, data_dir)
    return comparison.monthly_outliers(features.benefits_panel(s), features.employment_panel(s))


def benefit_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly benefit money is spread over the municipalities' inhabitants, by year."""
    work_dir(spark)
    s = sources_for(spark, data_dir)
    return comparison.benefit_inequality(features.benefits_panel(s).checkpoint(), panels.population_annual(s.population))


def comparable_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten municipalities most like each one, with both benefit rates."""
    work_dir(spark)
    return comparison.comparable_municipalities(latest_known_annual(spark, data_dir).checkpoint())


def benefit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments forecast for the coming year and, as a test, for the last one."""
    work_dir(spark)
    return comparison.benefit_forecast(features.benefits_panel(sources_for(spark, data_dir)).checkpoint())


# --- assembly ------------------------------------------------------------------


def monthly_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month of the benefits, jobs and population panels."""
    return features.monthly_bounds(sources_for(spark, data_dir))


def annual_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year of the economy and education panels."""
    return features.annual_bounds(sources_for(spark, data_dir))


def common_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one period that all five panels cover."""
    return features.panels_window(sources_for(spark, data_dir))


def common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality-months present in the benefits, jobs and population panels."""
    return features.monthly_common_keys(sources_for(spark, data_dir))


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefits, jobs and population measures for each common municipality-month."""
    return features.monthly_panel(sources_for(spark, data_dir))


def annual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel with the annual economy and education measures attached."""
    return features.annual_join(sources_for(spark, data_dir))


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined panel rows inside the common window, with their first-of-month date."""
    return features.window_join(sources_for(spark, data_dir))


def benefits_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries per 1,000 inhabitants where benefits and population meet."""
    return features.benefits_per_1000(sources_for(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship build: the municipality-month feature table."""
    return features.feature_table(sources_for(spark, data_dir), now=DEFAULT_NOW)


def feature_table_year_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each year's population attached to every month."""
    return features.feature_table(sources_for(spark, data_dir), now=DEFAULT_NOW, anchor_month=None)


def source_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored, kept and dropped by the build's key rules, per source table."""
    return features.source_key_rejects(sources_for(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the feature table and whether it is empty."""
    return features.row_count(feature_table(spark, data_dir))


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows dated on or after a cutoff 14 months before 2025-01-10."""
    return refresh.lookback_filter(feature_table(spark, data_dir), LOOKBACK_AS_OF, LOOKBACK_MONTHS)


# --- audits ------------------------------------------------------------------------


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share per column of the feature table."""
    return quality.null_audit(feature_table(spark, data_dir))


def blank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-text count and share per text column of the feature table."""
    return quality.blank_audit(feature_table(spark, data_dir))


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or blank) count and share per column of the feature table."""
    return quality.missing_audit(feature_table(spark, data_dir))


def null_audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL audit of the nine source tables as stored, in one report."""
    return quality.audit_tables(sources_for(spark, data_dir).tables(), quality.null_audit)


def blank_audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-text audit of the nine source tables as stored, in one report."""
    return quality.audit_tables(sources_for(spark, data_dir).tables(), quality.blank_audit)


def missing_audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value audit of the nine source tables as stored, in one report."""
    return quality.audit_tables(sources_for(spark, data_dir).tables(), quality.missing_audit)


# --- medians and cleaning ---------------------------------------------------------


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each numeric feature measure."""
    values = approximate_medians(feature_table(spark, data_dir), NUMERIC_MEASURES)
    return median_report(spark, values)


def column_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of each numeric feature measure."""
    values = exact_lower_medians(feature_table(spark, data_dir), NUMERIC_MEASURES)
    return median_report(spark, values)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with NULL measures filled by approximate global medians."""
    work_dir(spark)
    # Cut the lineage once so the medians and the fill read the same built rows.
    table = feature_table(spark, data_dir).checkpoint()
    return fill_with(table, approximate_medians(table, NUMERIC_MEASURES))


def _stored_feature_table(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> str:
    target = fresh_location(spark, "feature_table")
    refresh.full_refresh(catalog_for(spark, data_dir), target, now=now)
    return target


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature table cleaned into a second stored table, read back."""
    stored = _stored_feature_table(spark, data_dir)
    return refresh.clean_table(spark, stored, fresh_location(spark, "clean_table"))


def clean_table_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_table, filling with exact lower medians for reproducible output."""
    stored = _stored_feature_table(spark, data_dir)
    return refresh.clean_table(spark, stored, fresh_location(spark, "clean_table"), exact=True)


def missing_audit_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value audit of the cleaned table: only all-NULL measures remain."""
    return quality.missing_audit(clean_table(spark, data_dir))


def validate_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three audits of the stored feature table, then the cleaned table, read back."""
    stored = _stored_feature_table(spark, data_dir)
    reports = fresh_location(spark, "feature_table_reports")
    return refresh.validate_and_clean(
        spark, stored, fresh_location(spark, "clean_table"), reports
    )


# --- stored table: build, refresh, inspect, export --------------------------------


def feature_table_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild into a stored target, read back."""
    target = _stored_feature_table(spark, data_dir)
    return refresh.read_feature_table(spark, target)


def feature_table_auto_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic refresh of a target that does not exist yet: a full build."""
    target = fresh_location(spark, "feature_table")
    refresh.refresh(catalog_for(spark, data_dir), target, mode="auto", now=DEFAULT_NOW)
    return refresh.read_feature_table(spark, target)


def feature_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent rows of the stored feature table."""
    return refresh.preview(spark, _stored_feature_table(spark, data_dir))


def feature_table_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table exported to CSV and read back."""
    table = refresh.read_feature_table(spark, _stored_feature_table(spark, data_dir))
    path = fresh_location(spark, "feature_table_csv")
    export_csv(table, path, columns=FEATURE_COLUMNS)
    return read_csv(spark, path, FEATURE_SCHEMA)


def build_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild, CSV export, and the stored table read back."""
    return refresh.build_and_export(
        catalog_for(spark, data_dir),
        fresh_location(spark, "feature_table"),
        fresh_location(spark, "feature_table_csv"),
        now=DEFAULT_NOW,
    )


def export_csv_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature columns of the stored table exported to CSV, capped at 100 rows."""
    stored = _stored_feature_table(spark, data_dir)
    table = read_stored(spark, stored, FEATURE_SCHEMA)
    path = fresh_location(spark, "feature_table_csv")
    export_csv(table, path, columns=FEATURE_COLUMNS, max_rows=EXPORT_MAX_ROWS)
    return read_csv(spark, path, FEATURE_SCHEMA)

