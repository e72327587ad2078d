"""The people behind the payments: who they are, how long they are paid and how many there are.

A payment names its person by a masked personal number, a social number, or both. Counting
the first one given, as the monthly panel does, takes somebody who is paid once under each
for two people. Here rows that carry both numbers tell who a masked number stands for.

All steps group by person, so a municipality with a large share of all rows is spread over
every task; no group holds more than one person's months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panorama.operators.panel import MONTH_KEY, stack, valid_keys
from panorama.plans.panels import normalize_payments

PERSON_KEY = ("id_municipio", "pessoa_id")
COUNTRY = "pais"
NOBODY_PAYS = "nenhum"
#: Size of a stored summary: 2**14 registers keep the estimate within about 0.8 % of the count, as a rule.
SUMMARY_BITS = 14


def is_social_number(c: Column) -> Column:
    """True for exactly eleven digits."""
    return F.coalesce(c.rlike(r"^[0-9]{11}\z"), F.lit(False))


def person_payments(registers: dict[str, DataFrame]) -> DataFrame:
    """Valid payment rows of all registers, each with its `registro` and `pessoa_id`.

    A row's person is its social number. Without one it is the social number that other rows
    of the municipality give for the same masked number, if they agree on one; else whatever
    identifier the row has. Only the few rows without a social number take part in a join.
    """
    rows = stack([normalize_payments(df).withColumn("registro", F.lit(name)) for name, df in registers.items()])
    rows = rows.withColumn("_id", F.coalesce("cpf_favorecido", "nis_favorecido"))
    rows = valid_keys(rows, not_null=("id_municipio", "ano", "_id"), month="mes")
    social = is_social_number(F.col("nis_favorecido"))
    columns = ["registro", *MONTH_KEY, F.col("valor_parcela").alias("valor_pago")]

    # As numbers, since Spark sorts all rows of a task to find the least of texts.
    number = F.col("nis_favorecido").try_cast("long")
    known = (
        rows.where(social & F.col("cpf_favorecido").isNotNull())
        .groupBy("id_municipio", F.col("cpf_favorecido").alias("_mask"))
        .agg(F.min(number).alias("_least"), F.max(number).alias("_most"))
        .where("_least = _most")
        .select("id_municipio", "_mask", F.lpad(F.col("_least").cast("string"), 11, "0").alias("_nis"))
    )
    # No identifier begins with a space, so rows without a masked number find nothing, and their
    # keys differ: NULL keys would all meet in one task.
    mask = F.coalesce("cpf_favorecido", F.concat(F.lit(" "), "nis_favorecido"))
    others = rows.where(~social).withColumn("_mask", mask).join(known, ["id_municipio", "_mask"], "left")
    return rows.where(social).select(*columns, F.col("nis_favorecido").alias("pessoa_id")).unionByName(
        others.select(*columns, F.coalesce("_nis", "_id").alias("pessoa_id"))
    )


def _per_month(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*PERSON_KEY, "ano", "mes").agg(
        F.count(F.lit(1)).alias("pagamentos"), F.sum("valor_pago").alias("valor_pago")
    )


def beneficiary_identity(payments: DataFrame) -> DataFrame:
    """Payments, months and amount of each person of a municipality."""
    return (
        _per_month(payments)
        .groupBy(*PERSON_KEY)
        .agg(
            F.sum("pagamentos").alias("pagamentos"),
            F.count(F.lit(1)).alias("meses"),
            F.sum("valor_pago").alias("valor_pago"),
        )
    )


def _follows(year: Column, month: Column, year_before: Column, month_before: Column) -> Column:
    """Whether a month comes right after another one; NULL if either is missing."""
    next_year = (F.try_add(year_before, F.lit(1)) == year) & (month_before == 12) & (month == 1)
    return ((year_before == year) & (month_before + 1 == month)) | F.coalesce(next_year, F.lit(False))


def benefit_spells(payments: DataFrame) -> DataFrame:
    """Each person's unbroken runs of paid months, with the first month, length and amount.

    `em_aberto` marks runs that reach the newest month of all payments: their end isn't known.
    """
    newest = payments.agg(F.max(F.struct("ano", "mes"))).first()[0]
    if newest is None:
        newest = {"ano": None, "mes": None}
    by_month = Window.partitionBy(*PERSON_KEY).orderBy("ano", "mes")
    goes_on = _follows(F.col("ano"), F.col("mes"), F.lag("ano").over(by_month), F.lag("mes").over(by_month))
    runs = (
        _per_month(payments)
        .withColumn("_first", F.when(goes_on, 0).otherwise(1))
        .withColumn("_run", F.sum("_first").over(by_month))
    )
    is_newest = (F.col("ano") == F.lit(newest["ano"])) & (F.col("mes") == F.lit(newest["mes"]))
    return (
        runs.groupBy(*PERSON_KEY, "_run")
        .agg(
            F.min(F.struct("ano", "mes")).alias("_begin"),
            F.count(F.lit(1)).alias("meses"),
            F.sum("valor_pago").alias("valor_pago"),
            F.bool_or(is_newest).alias("em_aberto"),
        )
        .select(*PERSON_KEY, "_begin.ano", "_begin.mes", "meses", "valor_pago", "em_aberto")
    )


def _scope() -> Column:
    """Where a person's id is valid: everywhere for a social number, else in the municipality only."""
    return F.when(is_social_number(F.col("pessoa_id")), F.lit("")).otherwise(F.col("id_municipio")).alias("_scope")


def region_totals(payments: DataFrame) -> DataFrame:
    """People paid and amount per month, for municipalities, states and the country.

    Counts are exact: whoever several municipalities pay counts once in the state and once in
    the country. A person's rows of a month are put in order of municipality, so that the first
    row of each municipality, of each state and of all can tell that it is. Only these marks are
    added up, first by municipality, and the other levels are built from its few rows.
    """
    month = ["ano", "mes"]
    person = [*month, "pessoa_id", "_scope"]
    # With their number given, Spark doesn't merge tasks: each would have to sort many more rows.
    tasks = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = payments.select("id_municipio", *month, "pessoa_id", "valor_pago", _scope()).repartition(tasks, *person)
    before = F.lag(F.struct("id_municipio")).over(Window.partitionBy(*person).orderBy("id_municipio"))
    state, state_before = F.substring("id_municipio", 1, 2), F.substring("_before.id_municipio", 1, 2)
    first = F.col("_before").isNull()
    amount = F.sum("valor_pago").alias("valor_pago")
    by_municipality = (
        dealt.withColumn("_before", before)
        .groupBy("id_municipio", *month)
        .agg(
            F.count_if(first | ~F.col("_before.id_municipio").eqNullSafe(F.col("id_municipio"))).alias("municipio"),
            F.count_if(first | ~state_before.eqNullSafe(state)).alias("uf"),
            F.count_if(first).alias(COUNTRY),
            amount,
        )
    )
    levels = {"municipio": F.col("id_municipio"), "uf": state, COUNTRY: F.lit(COUNTRY)}
    entities = [
        F.struct(F.lit(level).alias("nivel"), entity.alias("entidade"), F.col(level).alias("pessoas"))
        for level, entity in levels.items()
    ]
    return (
        by_municipality.select(F.inline(F.array(*entities)), *month, "valor_pago")
        .groupBy("nivel", "entidade", *month)
        .agg(F.sum("pessoas").alias("pessoas"), amount)
    )


def programme_transitions(payments: DataFrame) -> DataFrame:
    """How many people go from which programmes to which between two neighbouring months.

    Only months with payments whose next month has some too are looked at. `nenhum` stands for
    no programme: people who start or stop being paid.
    """
    paid = (
        payments.select("ano", "mes", "pessoa_id", _scope(), "registro")
        .groupBy("pessoa_id", "_scope", "ano", "mes")
        .agg(F.array_join(F.array_sort(F.collect_set("registro")), "+").alias("programas"))
    )
    months = payments.select("ano", "mes").distinct()
    by_month = Window.partitionBy("pessoa_id", "_scope").orderBy("ano", "mes")

    def neighbour(step: int) -> Column:
        """The programmes of the person's next or previous paid month, if it is the next or previous at all."""
        year, month = F.lead("ano", step).over(by_month), F.lead("mes", step).over(by_month)
        here = (F.col("ano"), F.col("mes"))
        beside = _follows(year, month, *here) if step > 0 else _follows(*here, year, month)
        return F.coalesce(F.when(beside, F.lead("programas", step).over(by_month)), F.lit(NOBODY_PAYS))

    seen = paid.select("ano", "mes", "programas", neighbour(1).alias("_after"), neighbour(-1).alias("_before"))
    december = F.col("mes") == 12
    following = months.select(
        "ano", "mes", F.when(december, F.try_add("ano", F.lit(1))).otherwise(F.col("ano")).alias("_ano"),
        F.when(december, 1).otherwise(F.col("mes") + 1).alias("_mes"),
    )
    both = following.join(months.toDF("_ano", "_mes"), ["_ano", "_mes"])
    leaving = seen.select("ano", "mes", F.col("programas").alias("de"), F.col("_after").alias("para"))
    coming = seen.where(F.col("_before") == NOBODY_PAYS).select(
        F.col("ano").alias("_ano"), F.col("mes").alias("_mes"), F.lit(NOBODY_PAYS).alias("de"), F.col("programas").alias("para")
    )
    steps = ["ano", "mes", "de", "para"]
    counted = leaving.groupBy(*steps).agg(F.count(F.lit(1)).alias("pessoas")).join(both.select("ano", "mes"), ["ano", "mes"])
    started = coming.groupBy("_ano", "_mes", "de", "para").agg(F.count(F.lit(1)).alias("pessoas")).join(both, ["_ano", "_mes"])
    return stack([counted.select(*steps, "pessoas"), started.select(*steps, "pessoas")])


def store_monthly_summaries(payments: DataFrame, path: str) -> None:
    """Write one small summary of the people paid for each municipality and month."""
    payments.groupBy(*MONTH_KEY).agg(F.hll_sketch_agg("pessoa_id", F.lit(SUMMARY_BITS)).alias("resumo")).write.parquet(path)


def people_reached(spark: SparkSession, path: str, months: int) -> DataFrame:
    """Estimated number of different people paid in each month or the `months` - 1 before it.

    Reads the stored summaries only, so any span can be asked for without the payments.
    """
    stored = spark.read.parquet(path)
    number = F.col("ano").cast("decimal(20,0)") * 12 + F.col("mes")
    back = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    asked = stored.select(*MONTH_KEY, number.alias("_last"), back.alias("_back")).select(
        *MONTH_KEY, (F.col("_last") - F.col("_back")).alias("_numero")
    )
    held = stored.select("id_municipio", number.alias("_numero"), "resumo")
    return (
        asked.join(held, ["id_municipio", "_numero"])
        .groupBy(*MONTH_KEY)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("resumo")).cast("double").alias("pessoas"))
    )
