"""Small hand-made source tables with a hand-worked feature table.

Municipalities A = 3500001, B = 0900002 and C = 3300003. The payment
registers are all text, as exported; every other table is typed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panorama.sources.catalog import FeatureSources

A, B, C = "3500001", "0900002", "3300003"

PAYMENT_TEXT = StructType(
    [
        StructField(name, StringType())
        for name in [
            "id_municipio",
            "sigla_uf",
            "ano_referencia",
            "mes_referencia",
            "ano_competencia",
            "mes_competencia",
            "cpf_favorecido",
            "nis_favorecido",
            "valor_parcela",
        ]
    ]
)


def _pay(mun, ref_y, ref_m, comp_y, comp_m, cpf, nis, amount):
    return (mun, "SP", ref_y, ref_m, comp_y, comp_m, cpf, nis, amount)


OLD = [
    _pay(A, "2020", "12", None, None, "111", "n1", "100"),  # personal number wins
    _pay(A, None, None, "2020", "12", " 111 ", None, "50"),  # period fallback, trimming
    _pay(A, "2020", "12", None, None, "  ", "n2", "x"),  # social number, bad amount
    _pay(A, "2020", "12", None, None, None, "", "999"),  # no identifier: dropped
    _pay(A, "bad", "12", "2020", "12", "333", None, "999"),  # no fallback: dropped
    _pay(A, "2020", "13", None, None, "444", None, "999"),  # bad month: dropped
    _pay(A, "2020", "11", None, None, "111", None, "70"),  # not December
]
NEW = [
    _pay(A, "2021", "12", None, None, "111", None, "200"),
    _pay(B, "2020", "12", None, None, "555", None, "80"),
    _pay(None, "2020", "12", None, None, "666", None, "999"),  # no municipality: dropped
]
BPC = [
    _pay(A, "2020", "12", None, None, "111", None, "25"),  # same person, second programme
    _pay(C, "2020", "12", None, None, "777", None, "10"),  # no scores: lost at the annual join
]


def golden_sources(spark: SparkSession) -> FeatureSources:
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    employment = frame(
        [
            (A, 2020, 12, 1, 1000.0),
            (A, 2020, 12, 1, 2000.0),
            (A, 2020, 12, -1, None),
            (A, 2020, 11, 1, 900.0),
            (A, 2021, 12, -1, 3000.0),
            (B, 2020, 12, 1, None),
            (C, 2020, 12, 1, 500.0),
        ],
        "id_municipio string, ano long, mes long, saldo_movimentacao long, salario_mensal double",
    )
    population = frame(
        [(A, 2020, 1000), (A, 2020, 800), (A, 2021, 2000), (B, 2020, 0), (C, 2020, 100)],
        "id_municipio string, ano long, populacao long",
    )
    gdp = frame(
        [(A, 2020, 40000), (A, 2021, 60000), (B, 2020, 5000), (C, 2020, 1000)],
        "id_municipio string, ano long, pib long",
    )
    gini = frame([(35, 2020, 0.5), (35, 2020, 0.6), (9, 2020, 0.4)], "id_uf long, ano long, gini_pib double")
    proficiency = frame(
        [(A, "SP", 2020, 200.0), (A, "SP", 2020, 300.0), (A, "SP", 2021, 260.0), (B, "XX", 2020, 180.0)],
        "id_municipio string, sigla_uf string, ano long, proficiencia double",
    )
    literacy = frame(
        [("SP", 2020, 90.0), ("SP", 2020, 95.0), ("SP", 2021, 96.0)],
        "sigla_uf string, ano long, taxa_alfabetizacao double",
    )
    return FeatureSources(
        payments_old=frame(OLD, PAYMENT_TEXT),
        payments_new=frame(NEW, PAYMENT_TEXT),
        payments_bpc=frame(BPC, PAYMENT_TEXT),
        employment=employment,
        gdp=gdp,
        population=population,
        gini=gini,
        proficiency=proficiency,
        literacy=literacy,
    )


BENEFITS_MONTHLY = {
    (A, 2020, 11, 1, 70.0),
    (A, 2020, 12, 2, 175.0),
    (A, 2021, 12, 1, 200.0),
    (B, 2020, 12, 1, 80.0),
    (C, 2020, 12, 1, 10.0),
}

# (municipality, date, people, paid, jobs, salary, gdp per capita, gini, population,
#  per 1,000, score, literacy)
FEATURE_ROWS = {
    (A, date(2020, 12, 1), 2, 175.0, 1, 1500.0, 50.0, 0.6, 1000.0, 2.0, 250.0, 95.0),
    (A, date(2021, 12, 1), 1, 200.0, -1, 3000.0, 30.0, None, 2000.0, 0.5, 260.0, 96.0),
    (B, date(2020, 12, 1), 1, 80.0, 1, None, None, 0.4, 0.0, None, 180.0, None),
}

# The same rows after exact-median imputation.
CLEAN_ROWS = {
    (A, date(2020, 12, 1), 2, 175.0, 1, 1500.0, 50.0, 0.6, 1000.0, 2.0, 250.0, 95.0),
    (A, date(2021, 12, 1), 1, 200.0, -1, 3000.0, 30.0, 0.4, 2000.0, 0.5, 260.0, 96.0),
    (B, date(2020, 12, 1), 1, 80.0, 1, 1500.0, 30.0, 0.4, 0.0, 0.5, 180.0, 95.0),
}

MEASURE_COLUMNS = [
    "id_municipio",
    "data_referencia",
    "quantidade_beneficiarios",
    "valor_pago",
    "saldo_emprego",
    "media_salario_mensal",
    "pib_per_capita",
    "indice_gini",
    "populacao",
    "beneficiarios_por_1000_habitantes",
    "proficiencia_media",
    "taxa_alfabetizacao",
]

