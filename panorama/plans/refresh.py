"""Keeping the stored feature table current, cleaning it and exporting it.

* ``full_refresh`` rebuilds the table from the nine sources and replaces the
  stored table in full (staged, so a failed build leaves the old one intact).
* ``incremental_refresh`` recomputes the rows dated on or after a lookback
  cutoff and upserts them; older rows keep their values and stamp. Sources are
  cut to the cutoff's year before aggregating, which reaches the Parquet scan
  as a pushed filter, so the refresh reads only recent data.
* ``refresh`` picks the mode: ``full``, ``incremental`` (the default, which
  needs an existing target) or ``auto`` (incremental when the target exists,
  otherwise full).
* ``clean_table`` fills numeric gaps with global medians, drops invalid keys
  and replaces a second stored table; the input table is left unchanged.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.operators.medians import fill_with, medians
from panorama.operators.quality import audit_reports
from panorama.operators.panel import MONTH_KEY, YEAR_KEY, latest, valid_keys
from panorama.plans.features import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    NUMERIC_MEASURES,
    feature_table,
)
from panorama.sources.catalog import SourceCatalog, load_feature_sources
from panorama.sources.tables import (
    TableMissingError,
    export_csv,
    read_stored,
    recover_table,
    replace_table,
    table_exists,
    upsert_table,
)

REFRESH_MODES = ("full", "incremental", "auto")
DEFAULT_LOOKBACK_MONTHS = 2


def lookback_cutoff(as_of: date, months: int = DEFAULT_LOOKBACK_MONTHS) -> date:
    """``as_of`` minus ``months`` calendar months, keeping the day where it exists.

    A day past the end of the target month becomes that month's last day, so
    31 March less one month is the end of February.
    """
    index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return date(year, month, day)


def lookback_filter(
    df: DataFrame, as_of: date | None, months: int = DEFAULT_LOOKBACK_MONTHS
) -> DataFrame:
    """Rows dated on or after the cutoff; ``as_of=None`` means today."""
    if as_of is None:
        cutoff = F.add_months(F.current_date(), -months)
    else:
        cutoff = F.lit(lookback_cutoff(as_of, months))
    return df.filter(F.col("data_referencia") >= cutoff)


def read_feature_table(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, target, FEATURE_SCHEMA)


def full_refresh(catalog: SourceCatalog, target: str, now: datetime | None = None) -> None:
    """Rebuild the whole feature table from the sources and replace the target."""
    sources = load_feature_sources(catalog)
    replace_table(feature_table(sources, now=now), target)


def incremental_refresh(
    catalog: SourceCatalog,
    target: str,
    as_of: date | None = None,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    now: datetime | None = None,
) -> None:
    """Recompute rows on or after the lookback cutoff and upsert them into the target."""
    spark = catalog.spark
    if not table_exists(spark, target):
        raise TableMissingError(f"no feature table at {target}; run a full refresh first")
    day = as_of if as_of is not None else date.today()
    cutoff = lookback_cutoff(day, lookback_months)
    sources = load_feature_sources(catalog)
    recent = feature_table(sources, now=now, from_year=cutoff.year)
    rows = lookback_filter(recent, day, lookback_months)
    upsert_table(rows, target, FEATURE_SCHEMA, MONTH_KEY)


def refresh(
    catalog: SourceCatalog,
    target: str,
    mode: str = "incremental",
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    as_of: date | None = None,
    now: datetime | None = None,
) -> str:
    """Refresh the target in the chosen mode; returns the mode that ran."""
    if mode not in REFRESH_MODES:
        raise ValueError(f"unknown refresh mode {mode!r}; expected one of {REFRESH_MODES}")
    # A run stopped half way is finished or undone before the target is judged.
    recover_table(catalog.spark, target)
    if mode == "full" or (mode == "auto" and not table_exists(catalog.spark, target)):
        full_refresh(catalog, target, now=now)
        return "full"
    incremental_refresh(catalog, target, as_of=as_of, lookback_months=lookback_months, now=now)
    return "incremental"


def clean_table(
    spark: SparkSession, source: str, target: str, exact: bool = False
) -> DataFrame:
    """Write a cleaned copy of the stored feature table and read it back.

    Medians are taken over all input rows, including rows the key rule then
    drops; the per-1,000 rate is filled, not recomputed.
    """
    table = read_feature_table(spark, source)
    filled = fill_with(table, medians(table, NUMERIC_MEASURES, exact=exact))
    cleaned = valid_keys(filled, not_null=YEAR_KEY, month="mes")
    replace_table(cleaned, target)
    return read_feature_table(spark, target)


def validate_and_clean(
    spark: SparkSession, source: str, target: str, reports: str, top_n: int = 30
) -> DataFrame:
    """Audit the stored table for NULL, blank and missing values, then clean it.

    The three reports are stored as small tables under ``reports`` (``null``,
    ``blank`` and ``missing``) before the cleaned table replaces ``target``.
    """
    table = read_feature_table(spark, source)
    # The three reports come from one scan of the table.
    for name, report in audit_reports(table, top_n).items():
        report.coalesce(1).write.mode("errorifexists").parquet(f"{reports}/{name}")
    return clean_table(spark, source, target)


def build_and_export(
    catalog: SourceCatalog, target: str, csv_path: str, now: datetime | None = None
) -> DataFrame:
    """Rebuild the target in full, export it to CSV and return it read back."""
    full_refresh(catalog, target, now=now)
    table = read_feature_table(catalog.spark, target)
    export_csv(table, csv_path, columns=FEATURE_COLUMNS)
    return table


def preview(spark: SparkSession, target: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent rows of the stored table."""
    return latest(read_feature_table(spark, target), "data_referencia", n, tie_break=MONTH_KEY)
