"""Helpers on Spark DataFrames that several operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panorama.sources.tables import fresh_location

#: A run of white space or of other characters, as words are told apart.
BLANK = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\f\r"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Compute df once, into a Parquet folder that all executors share.

    What is built on the result doesn't compute df again, also when executors are lost.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_of_row(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """The row's id as a long; rows without one go by a negative key of their text."""
    by_text = -F.abs(F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))) - 1
    return F.coalesce(F.col(id_column).cast("long"), by_text)


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than spaces and tab to carriage return."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, BLANK))).cast("long")


def with_running_total(
    df: DataFrame, order: Sequence[str], amount: str, into: str, name: str = "running"
) -> DataFrame:
    """Add the sum of `amount` over all rows before each row, in the given order.

    Rows are dealt out by ranges of the order, so no task holds them all. Only one sum
    for each range is gathered; their number is that of the shuffle partitions. `order`
    should tell rows apart, else equal rows come in any order, each with a place of its own.
    """
    from pyspark.sql import Window

    dealt = saved(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name
    )
    sums = dealt.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    before, total = [], 0
    for row in sorted(sums.collect()):
        before.append((row["_range"], total))
        total += row["_sum"] or 0
    if not before:
        return dealt.drop("_range").withColumn(into, F.lit(0).cast("long"))
    starts = df.sparkSession.createDataFrame(before, "_range int, _before long")
    inside = (
        Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dealt.join(F.broadcast(starts), "_range")
        .withColumn(into, F.col("_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_range", "_before")
    )
