"""Data-quality audits: NULL, blank and missing values per column of any table.

Each audit reads the table's current schema, builds one wide aggregate with a
conditional count per column plus the row count, and turns that single row
into a long report with one ``explode``. The table is therefore scanned once, and
only one partial row per task is shuffled, whatever the table's size.
Percentages are ``count / rows * 100`` and are rounded half-to-even to two
decimals after the top-N cut, which orders by the exact value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panorama.functions.expressions import is_blank, percentage, round_half_even
from panorama.operators.panel import stack


def report_schema(count_name: str, pct_name: str, table_column: bool = False) -> StructType:
    fields = [
        StructField("coluna", StringType()),
        StructField(count_name, LongType()),
        StructField("total_linhas", LongType()),
        StructField(pct_name, DoubleType()),
    ]
    if table_column:
        fields.insert(0, StructField("tabela", StringType()))
    return StructType(fields)


def _column_counts(
    df: DataFrame, predicates: Mapping[str, Column], count_name: str
) -> DataFrame:
    """Long frame ``(coluna, count, total_linhas)`` from one aggregate over ``df``.

    Aggregates are aliased by position, so any column name (dots, spaces,
    backticks) is safe; names come back as string literals.
    """
    names = list(predicates)
    aggs = [F.count_if(pred).alias(f"c{i}") for i, pred in enumerate(predicates.values())]
    wide = df.agg(F.count(F.lit(1)).alias("total_linhas"), *aggs)
    long = wide.select(
        F.col("total_linhas"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("coluna"), F.col(f"c{i}").alias("n"))
                    for i, name in enumerate(names)
                ]
            )
        ).alias("entry"),
    )
    return long.select(
        F.col("entry.coluna").alias("coluna"),
        F.col("entry.n").cast("long").alias(count_name),
        F.col("total_linhas").cast("long").alias("total_linhas"),
    )


def _report(
    df: DataFrame,
    predicate_for: Callable[[StructField], Column | None],
    count_name: str,
    pct_name: str,
    top_n: int,
    keep_clean: bool,
) -> DataFrame:
    spark = df.sparkSession
    predicates: dict[str, Column] = {}
    for field in df.schema.fields:
        pred = predicate_for(field)
        if pred is not None:
            predicates[field.name] = pred
    schema = report_schema(count_name, pct_name)
    if not predicates:
        return spark.createDataFrame([], schema)
    counts = _column_counts(df, predicates, count_name)
    if not keep_clean:
        counts = counts.filter(F.col(count_name) > 0)
    exact = percentage(F.col(count_name), F.col("total_linhas"))
    ranked = counts.withColumn("__pct", exact).orderBy(
        F.col("__pct").desc_nulls_last(), F.col(count_name).desc(), F.col("coluna").asc()
    )
    top = ranked.limit(top_n)
    return top.select(
        "coluna",
        count_name,
        "total_linhas",
        round_half_even(F.col("__pct")).alias(pct_name),
    )


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def null_audit(df: DataFrame, top_n: int = 30) -> DataFrame:
    """NULL count and share per column, worst first; columns without NULLs are left out.

    NaN is a value, not NULL. An empty table gives no rows.
    """
    return _report(
        df,
        lambda f: _quoted(f.name).isNull(),
        "qtd_nulls",
        "percentual_nulls",
        top_n,
        keep_clean=False,
    )


def blank_audit(df: DataFrame, top_n: int = 30) -> DataFrame:
    """Blank count and share per text column, worst first; NULL is not blank.

    A value is blank when nothing remains after trimming the 25 Unicode
    white-space characters. Tables without text columns give an empty report.
    """
    return _report(
        df,
        lambda f: is_blank(_quoted(f.name)) if isinstance(f.dataType, StringType) else None,
        "qtd_vazios",
        "percentual_vazios",
        top_n,
        keep_clean=False,
    )


def missing_audit(df: DataFrame, top_n: int = 30) -> DataFrame:
    """Missing count (NULL, or blank text) and share for every column, clean ones included."""

    def missing(f: StructField) -> Column:
        c = _quoted(f.name)
        if isinstance(f.dataType, StringType):
            return c.isNull() | is_blank(c)
        return c.isNull()

    return _report(df, missing, "qtd_ausentes", "percentual_ausentes", top_n, keep_clean=True)


#: Tasks at most that count the copies of one row before these counts are added up.
COPY_TASKS = 16


def exact_repeats(df: DataFrame) -> DataFrame:
    """One row: how many rows repeat an identical earlier row, and in how many groups.

    Rows are grouped on every column (NULLs compare equal); a group of ``c``
    copies adds ``c - 1`` repeated rows. Rows are first dealt to tasks of even
    size, however many rows a stored file holds, as each task keeps its different
    rows in memory. Copies meet in few of these tasks and are combined there,
    so even a group holding a large share of the table is counted by several.
    """
    columns = [_quoted(f.name) for f in df.schema.fields]
    share = (F.monotonically_increasing_id() % COPY_TASKS).alias("__share")
    dealt = df.repartition(*columns, share)
    groups = dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(
        F.sum("__copies").cast("long").alias("total_linhas"),
        F.sum(F.col("__copies") - 1).cast("long").alias("linhas_repetidas"),
        F.count_if(F.col("__copies") > 1).cast("long").alias("grupos_repetidos"),
        F.max("__copies").cast("long").alias("maior_grupo"),
    ).select(
        F.coalesce("total_linhas", F.lit(0)).alias("total_linhas"),
        F.coalesce("linhas_repetidas", F.lit(0)).alias("linhas_repetidas"),
        "grupos_repetidos",
        F.coalesce("maior_grupo", F.lit(0)).alias("maior_grupo"),
    )


def audit_reports(df: DataFrame, top_n: int = 30) -> dict[str, DataFrame]:
    """The NULL, blank and missing reports of ``df`` from a single scan.

    One aggregate counts NULLs and blanks of every column at once; its one
    row is read back and the three reports are built from it with the same
    ordering, cut and rounding as :func:`null_audit`, :func:`blank_audit` and
    :func:`missing_audit`.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = _quoted(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"b{i}"))
    row = df.agg(F.count(F.lit(1)).alias("total"), *aggs).first()
    total = row["total"]
    counts = {
        "null": [(f.name, row[f"n{i}"]) for i, f in enumerate(fields) if row[f"n{i}"] > 0],
        "blank": [
            (f.name, row[f"b{i}"])
            for i, f in enumerate(fields)
            if isinstance(f.dataType, StringType) and row[f"b{i}"] > 0
        ],
        "missing": [
            (f.name, row[f"n{i}"] + (row[f"b{i}"] if isinstance(f.dataType, StringType) else 0))
            for i, f in enumerate(fields)
        ],
    }
    names = {
        "null": ("qtd_nulls", "percentual_nulls"),
        "blank": ("qtd_vazios", "percentual_vazios"),
        "missing": ("qtd_ausentes", "percentual_ausentes"),
    }
    reports = {}
    for kind, entries in counts.items():
        # The same arithmetic as the column expressions: count / rows * 100.
        shares = [(name, n, (n / total) * 100.0 if total else None) for name, n in entries]
        shares.sort(key=lambda e: (e[2] is None, -(e[2] or 0.0), -e[1], e[0]))
        rows = [
            (name, n, total, None if pct is None else round(pct * 100.0) / 100.0)
            for name, n, pct in shares[:top_n]
        ]
        reports[kind] = spark.createDataFrame(rows, report_schema(*names[kind]))
    return reports


AUDITS: dict[str, Callable[[DataFrame, int], DataFrame]] = {
    "null": null_audit,
    "blank": blank_audit,
    "missing": missing_audit,
}


def audit_tables(
    tables: Mapping[str, DataFrame], audit: Callable[[DataFrame, int], DataFrame], top_n: int = 30
) -> DataFrame:
    """Run one audit on several tables and stack the reports with a ``tabela`` column."""
    reports = [
        audit(df, top_n).select(F.lit(name).alias("tabela"), "*") for name, df in tables.items()
    ]
    return stack(reports)
