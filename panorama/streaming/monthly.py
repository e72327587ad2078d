"""Structured Streaming: keep the monthly panels and the feature table current.

Payment rows and job movements arrive as append-only streams (new files in a
landing folder, or any other streaming source). Rows for an old month can
arrive late, after newer months, and must still be counted in their own month.

One streaming query does all the work:

1. Both streams are typed and filtered with the batch rules, then stacked in
   one shape with a ``fonte`` column (payments or jobs).
2. Each micro-batch adds its rows to the entries kept beside the query's
   checkpoint, in a folder of its own. Nothing that is already stored is
   rewritten, and no totals are held in memory between batches.
3. The months that the batch touches are totalled again from all their entries,
   first per ``(fonte, month key, beneficiary)``, so a hot municipality does not
   land in one task, then per month key. There is no watermark: a late row for
   any month updates it exactly. The results are upserted into the monthly
   benefits and jobs panels, and optionally into the feature rows of every
   touched key.

A micro-batch replayed after a failure finds its entries stored, or stores them
anew if they were not complete, and writes the same panel rows again; together
with the query's checkpoint this resumes a stopped query without losing or
counting any input twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panorama.functions.expressions import month_start, safe_ratio
from panorama.operators.panel import MONTH_KEY, YEAR_KEY, stack, valid_keys
from panorama.plans.features import FEATURE_SCHEMA, stamp
from panorama.plans.panels import (
    beneficiary_payments,
    economy_annual,
    education_annual,
    normalize_employment,
    population_annual,
    union_payments,
)
from panorama.sources.catalog import FeatureSources
from panorama.sources.tables import (
    folder_names,
    is_any_of,
    read_stored,
    replace_table,
    table_exists,
    upsert_table,
)

PAYMENTS = "pagamentos"
JOBS = "empregos"

_KEY_FIELDS = [
    StructField("id_municipio", StringType()),
    StructField("ano", LongType()),
    StructField("mes", LongType()),
]
_DATE = StructField("data_referencia", DateType())

ENTRY_SCHEMA = StructType(
    [
        StructField("fonte", StringType()),
        *_KEY_FIELDS,
        StructField("beneficiario_id", StringType()),
        StructField("valor_pago", DoubleType()),
        StructField("saldo", LongType()),
        StructField("salario", DoubleType()),
        _DATE,
    ]
)
BENEFITS_SCHEMA = StructType(
    [
        *_KEY_FIELDS,
        StructField("quantidade_beneficiarios", LongType()),
        StructField("valor_pago", DoubleType()),
        _DATE,
    ]
)
EMPLOYMENT_SCHEMA = StructType(
    [
        *_KEY_FIELDS,
        StructField("saldo_emprego", LongType()),
        StructField("media_salario_mensal", DoubleType()),
        _DATE,
    ]
)
ANNUAL_SCHEMA = StructType(
    [
        StructField("id_municipio", StringType()),
        StructField("ano", LongType()),
        StructField("populacao", DoubleType()),
        StructField("pib_per_capita", DoubleType()),
        StructField("indice_gini", DoubleType()),
        StructField("proficiencia_media", DoubleType()),
        StructField("taxa_alfabetizacao", DoubleType()),
    ]
)


@dataclass(frozen=True)
class StreamTables:
    """Folders of the tables one streaming refresh maintains, under ``root``."""

    root: str
    features_path: str | None = None

    @property
    def benefits(self) -> str:
        return f"{self.root}/benefits_monthly"

    @property
    def employment(self) -> str:
        return f"{self.root}/employment_monthly"

    @property
    def annual(self) -> str:
        """Parent of the annual-panel folders, one per query start."""
        return f"{self.root}/annual_panels"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"

    @property
    def entries(self) -> str:
        """Parent of the stored micro-batches; part of the checkpoint, as either needs the other."""
        return f"{self.checkpoint}/entries"

    @property
    def features(self) -> str:
        return self.features_path or f"{self.root}/feature_table"


def read_landing(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Files landing in ``path`` as an append-only stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def stream_rows(
    payment_streams: Sequence[DataFrame] = (), employment_stream: DataFrame | None = None
) -> DataFrame:
    """Valid payment and job rows in one shape, tagged by ``fonte``."""
    parts = []
    if payment_streams:
        pay = beneficiary_payments(union_payments(list(payment_streams)))
        parts.append(
            pay.select(
                F.lit(PAYMENTS).alias("fonte"),
                *MONTH_KEY,
                "beneficiario_id",
                "valor_pago",
                F.lit(None).cast("long").alias("saldo"),
                F.lit(None).cast("double").alias("salario"),
            )
        )
    if employment_stream is not None:
        jobs = valid_keys(normalize_employment(employment_stream), YEAR_KEY, "mes")
        parts.append(
            jobs.select(
                F.lit(JOBS).alias("fonte"),
                *MONTH_KEY,
                F.lit(None).cast("string").alias("beneficiario_id"),
                F.lit(None).cast("double").alias("valor_pago"),
                F.col("sinal_movimentacao").alias("saldo"),
                F.col("salario_mensal").alias("salario"),
            )
        )
    if not parts:
        raise ValueError("no input stream given")
    return stack(parts)


def running_totals(rows: DataFrame) -> DataFrame:
    """Totals so far per source, month key and beneficiary."""
    return rows.groupBy("fonte", *MONTH_KEY, "beneficiario_id").agg(
        F.sum("valor_pago").alias("valor_pago"),
        F.sum("saldo").alias("saldo"),
        F.sum("salario").alias("salario_total"),
        F.count("salario").alias("salarios"),
    )


def _benefits(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("quantidade_beneficiarios"), F.sum("valor_pago").alias("valor_pago")
    )


def _employment(totals: DataFrame) -> DataFrame:
    mean = F.try_divide(F.col("salario_total"), F.col("salarios").cast("double"))
    return totals.select(*MONTH_KEY, F.col("saldo").alias("saldo_emprego"), mean.alias("media_salario_mensal"))


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("data_referencia", month_start(F.col("ano"), F.col("mes")))


def _ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    if not table_exists(spark, path):
        replace_table(spark.createDataFrame([], schema), path)


def _stored_batches(spark: SparkSession, tables: StreamTables) -> dict[int, str]:
    """Folders of the micro-batches whose entries are stored completely."""
    return {
        int(name.partition("-")[0]): f"{tables.entries}/{name}"
        for name in folder_names(spark, tables.entries)
        if table_exists(spark, f"{tables.entries}/{name}")
    }


class PanelMaintainer:
    """The ``foreachBatch`` sink: stores a batch's entries and recomputes touched keys."""

    def __init__(
        self,
        tables: StreamTables,
        annual_folder: str | None = None,
        anchor_month: int | None = 12,
    ):
        self.tables = tables
        # Feature rows are maintained when the stored annual panels are given.
        self.annual_folder = annual_folder
        self.maintain_features = annual_folder is not None
        self.anchor_month = anchor_month

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        stored = _stored_batches(spark, self.tables)
        if batch_id not in stored:
            stored[batch_id] = f"{self.tables.entries}/{batch_id}-{uuid.uuid4().hex}"
            _dated(rows).select(*ENTRY_SCHEMA.fieldNames()).write.parquet(stored[batch_id])
        # Later batches are left out when an earlier one is replayed: they follow.
        paths = [path for batch, path in stored.items() if batch <= batch_id]
        entries = spark.read.schema(ENTRY_SCHEMA).parquet(*paths)
        batch = spark.read.schema(ENTRY_SCHEMA).parquet(stored[batch_id])
        touched = batch.select("fonte", *MONTH_KEY, "data_referencia").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Which sources changed, and in which months: a short list. Months are
            # text here, as Python has no dates after the year 9999.
            months: dict[str, set[str]] = {}
            changed = touched.select("fonte", F.col("data_referencia").cast("string"))
            for row in changed.distinct().collect():
                months.setdefault(row["fonte"], set()).add(row["data_referencia"])
            self._apply(entries, touched, months)
            if self.maintain_features and months:
                all_months = set().union(*months.values())
                self._refresh_features(spark, touched.select(*MONTH_KEY).distinct(), sorted(all_months))
        finally:
            touched.unpersist()

    def _apply(self, entries: DataFrame, touched: DataFrame, months: dict[str, set[str]]) -> None:
        """Total the touched keys of each source again and upsert them into its panel."""
        panels = {
            PAYMENTS: (self.tables.benefits, BENEFITS_SCHEMA, _benefits),
            JOBS: (self.tables.employment, EMPLOYMENT_SCHEMA, _employment),
        }
        for source in months:
            path, schema, panel = panels[source]
            source_months = sorted(months[source])
            of_source = F.col("fonte") == source
            rows = entries.filter(of_source & is_any_of("data_referencia", source_months, "date"))
            keys = touched.filter(of_source).select(*MONTH_KEY)
            rows = rows.join(keys, list(MONTH_KEY), "left_semi")
            if source == PAYMENTS:
                # People seldom have several rows in a month, so combining rows before they
                # are dealt out would only fill the memory of the tasks that read them.
                rows = rows.repartition(*MONTH_KEY, "beneficiario_id")
            totals = running_totals(rows)
            recomputed = _dated(panel(totals)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                upsert_table(
                    recomputed, path, schema, MONTH_KEY, partitions=source_months, materialize=False
                )
            finally:
                recomputed.unpersist()

    def _refresh_features(self, spark: SparkSession, keys: DataFrame, months: list[str]) -> None:
        t = self.tables
        if self.anchor_month is not None:
            months = [m for m in months if m is not None and int(m.split("-")[-2]) == self.anchor_month]
            if not months:
                return
        benefits = read_stored(spark, t.benefits, BENEFITS_SCHEMA).filter(
            is_any_of("data_referencia", months, "date")
        )
        jobs = read_stored(spark, t.employment, EMPLOYMENT_SCHEMA).filter(
            is_any_of("data_referencia", months, "date")
        )
        monthly = (
            benefits.drop("data_referencia")
            .join(keys, list(MONTH_KEY), "left_semi")
            .join(jobs.drop("data_referencia"), list(MONTH_KEY), "inner")
        )
        annual = spark.read.schema(ANNUAL_SCHEMA).parquet(self.annual_folder)
        panel = monthly.join(annual, list(YEAR_KEY), "inner")
        rows = panel.select(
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
            stamp(None).alias("atualizado_em"),
        )
        upsert_table(rows, t.features, FEATURE_SCHEMA, MONTH_KEY)


def store_annual_panels(spark: SparkSession, tables: StreamTables, sources: FeatureSources) -> str:
    """Store the annual panels (population, economy, education); returns their folder.

    They come from tables that are read as given, so they are computed once
    when the query starts, into a new folder, and every micro-batch reads the
    stored copy. A restart recomputes them, picking up changed annual tables.
    """
    folder = f"{tables.annual}/{uuid.uuid4().hex}"
    annual = (
        population_annual(sources.population)
        .join(
            economy_annual(sources.gdp, sources.population, sources.gini),
            list(YEAR_KEY),
            "inner",
        )
        .join(education_annual(sources.proficiency, sources.literacy), list(YEAR_KEY), "inner")
    )
    annual.select(*ANNUAL_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(folder)
    return folder


def start_panel_stream(
    spark: SparkSession,
    tables: StreamTables,
    payment_streams: Sequence[DataFrame] = (),
    employment_stream: DataFrame | None = None,
    feature_sources: FeatureSources | None = None,
    anchor_month: int | None = 12,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the streaming query that maintains the panels (and the feature table).

    ``feature_sources`` supplies the tables read as given (population, GDP,
    Gini, scores, literacy); when it is passed, the feature rows of every
    touched key are recomputed and upserted into ``tables.features``.
    ``trigger`` defaults to processing everything available and stopping.
    """
    _ensure_table(spark, tables.benefits, BENEFITS_SCHEMA)
    _ensure_table(spark, tables.employment, EMPLOYMENT_SCHEMA)
    maintain_features = feature_sources is not None
    annual_folder = None
    if maintain_features:
        annual_folder = store_annual_panels(spark, tables, feature_sources)
        _ensure_table(spark, tables.features, FEATURE_SCHEMA)
    rows = stream_rows(payment_streams, employment_stream)
    writer = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", tables.checkpoint)
        .foreachBatch(PanelMaintainer(tables, annual_folder, anchor_month))
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_benefits(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The maintained benefits panel, in the batch panel's columns."""
    return read_stored(spark, tables.benefits, BENEFITS_SCHEMA).drop("data_referencia")


def read_employment(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The maintained jobs panel, in the batch panel's columns."""
    return read_stored(spark, tables.employment, EMPLOYMENT_SCHEMA).drop("data_referencia")


def read_features(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return read_stored(spark, tables.features, FEATURE_SCHEMA)
