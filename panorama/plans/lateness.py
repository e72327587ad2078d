"""How late rows arrive, to choose how many months a refresh must look back.

A refresh of recent months misses whatever still changes in older ones. These
reports show how much that is: job movements declared after their deadline,
payments made for an earlier month, and payment rows loaded after rows of a
newer month. All three reduce the large tables to counts per month in one
aggregation, with partial sums before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panorama.operators.panel import YEAR_KEY, stack, valid_keys
from panorama.plans.panels import normalize_payments, parsed_double, parsed_long


def _month_number(year: Column, month: Column) -> Column:
    """Months counted through the years, so that neighbours differ by one."""
    return year * 12 + month


def late_declarations(movements: DataFrame) -> DataFrame:
    """Job movements declared late, per month over all municipalities.

    The rows are those of the monthly jobs panel. ``saldo_fora_prazo`` is the
    net balance of the late rows, NULL when none of them has a value.
    """
    rows = movements.select(
        F.col("id_municipio").cast("string").alias("id_municipio"),
        parsed_long(movements, "ano").alias("ano"),
        parsed_long(movements, "mes").alias("mes"),
        parsed_long(movements, "saldo_movimentacao").alias("saldo"),
        (parsed_long(movements, "indicador_fora_prazo") == 1).alias("fora_prazo"),
    )
    late = F.col("fora_prazo")
    counted = (
        valid_keys(rows, not_null=YEAR_KEY, month="mes")
        .groupBy("ano", "mes")
        .agg(
            F.count(F.lit(1)).alias("total_linhas"),
            F.count_if(late).alias("linhas_fora_prazo"),
            F.sum(F.when(late, F.col("saldo"))).alias("saldo_fora_prazo"),
        )
    )
    share = F.col("linhas_fora_prazo") / F.col("total_linhas") * 100.0
    return counted.withColumn("percentual_fora_prazo", share)


def payment_delay(registers: dict[str, DataFrame]) -> DataFrame:
    """Payments by the months between accrual and reference month, per register.

    ``registers`` maps a table name to its payment register. Rows that lack
    either month are left out. Accrual after the reference month gives a
    negative delay.
    """
    parts = []
    for name, df in registers.items():
        accrued = _month_number(F.col("ano_competencia"), F.col("mes_competencia"))
        paid = _month_number(F.col("ano"), F.col("mes"))
        rows = df.select(
            F.lit(name).alias("tabela"),
            parsed_long(df, "ano_referencia").alias("ano"),
            parsed_long(df, "mes_referencia").alias("mes"),
            parsed_long(df, "ano_competencia").alias("ano_competencia"),
            parsed_long(df, "mes_competencia").alias("mes_competencia"),
            parsed_double(df, "valor_parcela").alias("valor_pago"),
        )
        rows = valid_keys(
            rows,
            not_null=("ano", "ano_competencia"),
            month="mes",
            extra=F.col("mes_competencia").between(1, 12),
        )
        parts.append(rows.withColumn("meses_atraso", paid - accrued))
    return (
        stack(parts)
        .groupBy("tabela", "ano", "mes", "meses_atraso")
        .agg(F.count(F.lit(1)).alias("linhas"), F.sum("valor_pago").alias("valor_pago"))
    )


def late_payments(arrivals: DataFrame) -> DataFrame:
    """Payment rows loaded after rows of a newer month, per register and month.

    A row is late if its register already held a newer month when it was
    loaded; rows dated later than their own load tell nothing about that.
    ``meses_retroativos`` is the lookback, in months before the load, that
    reaches every late row of the month.

    Rows are first summed per load time, and the earliest load of each month
    is compared with that of newer months, a table of one row per register and
    month. So no row is ever paired with other rows.
    """
    rows = normalize_payments(arrivals, keep=("registro", "carregado_em"))
    month = ["registro", "ano", "mes"]
    loads = (
        valid_keys(rows, not_null=("ano",), month="mes")
        .groupBy(*month, "carregado_em")
        .agg(F.count(F.lit(1)).alias("linhas"), F.sum("valor_parcela").alias("valor"))
    )
    loaded = F.col("carregado_em")
    age = _month_number(F.year(loaded), F.month(loaded)) - _month_number(F.col("ano"), F.col("mes"))
    newer = (
        Window.partitionBy("registro")
        .orderBy(F.desc("ano"), F.desc("mes"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_loads = (
        loads.groupBy(*month)
        .agg(F.min(F.when(age >= 0, loaded)).alias("_first"))
        .select(*month, F.min("_first").over(newer).alias("_newer_since"))
    )
    # A load on a later day than the first needs one month more to reach the first.
    lookback = F.greatest(age + F.when(F.dayofmonth(loaded) > 1, 1).otherwise(0), F.lit(0))
    return (
        loads.join(first_loads, month)
        .where(loaded > F.col("_newer_since"))
        .groupBy(*month)
        .agg(
            F.sum("linhas").alias("linhas_atrasadas"),
            F.sum("valor").alias("valor_atrasado"),
            F.max(lookback).cast("long").alias("meses_retroativos"),
        )
    )
