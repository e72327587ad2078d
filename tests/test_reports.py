"""Reports on drift, people and yearly figures, on made-up rows and against plain calculations."""

import os

import numpy as np
import pytest

from compare import duck
from panorama import jobs
from panorama.plans import people, people_sql
from panorama.plans.drift import table_drift
from panorama.plans.rates import INPUTS, benefit_rate_model


def test_each_kind_of_drift_is_listed(spark):
    nan, inf = float("nan"), float("inf")
    same = [(1.0, 1.0), (None, None), (nan, nan), (inf, inf), (0.0, -0.0), (1e9, 1e9 + 0.5)]
    other = [(1.0, 1.1), (None, 2.0), (3.0, None), (nan, 1.0), (inf, -inf), (inf, 5.0), (1e9, 1e9 + 2)]
    pairs = same + other
    schema = "id long, valor double"
    stored = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(pairs)] + [(90, 7.0), (91, None)], schema)
    rebuilt = spark.createDataFrame([(i, b) for i, (_, b) in enumerate(pairs)] + [(92, 8.0)], schema)
    found = {row["id"]: (row["valor_armazenado"], row["valor_recalculado"]) for row in table_drift(stored, rebuilt, ["id"], ["valor"]).collect()}
    assert set(found) == {*range(len(same), len(pairs)), 90, 92}
    assert found[90] == (7.0, None) and found[92] == (None, 8.0)
    assert table_drift(stored, stored, ["id"], ["valor"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_reached_is_close_to_the_exact_count(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {row[:3]: row[3] for row in duck(path).execute(people_sql.PEOPLE_WITHIN_A_YEAR_SQL).fetchall()}
    found = {tuple(row)[:3]: row["pessoas"] for row in jobs.people_reached(spark, path).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


REGISTER = (
    "id_municipio string, ano_referencia long, mes_referencia long, ano_competencia long, mes_competencia long, "
    "cpf_favorecido string, nis_favorecido string, valor_parcela double"
)


def test_region_totals_deal_people_out_once(spark, capsys):
    # Made-up people: the first is paid in three municipalities of two states, the second goes by a masked number.
    paid = [
        ("1100015", None, "00000000012", 1.0),
        ("1100015", None, "00000000012", 2.0),
        ("1100023", None, "00000000012", 4.0),
        ("1200013", "***.000.000-**", "00000000012", None),
        ("1200013", "***.000.000-**", None, 8.0),
        ("1200013", "***.111.111-**", None, 16.0),
        ("1100015", "***.111.111-**", None, 32.0),
    ]
    rows = [(place, 2020, 1, 2020, 1, mask, number, amount) for place, mask, number, amount in paid]
    found = people.region_totals(people.person_payments({"registro": spark.createDataFrame(rows, REGISTER)}))
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert sum("Exchange hashpartitioning" in line and "pessoa_id" in line for line in plan.splitlines()) == 1
    assert "SortAggregate" not in plan
    assert {(row["nivel"], row["entidade"]): (row["pessoas"], row["valor_pago"]) for row in found.collect()} == {
        ("municipio", "1100015"): (2, 35.0),
        ("municipio", "1100023"): (1, 4.0),
        ("municipio", "1200013"): (2, 24.0),
        ("uf", "11"): (2, 39.0),
        ("uf", "12"): (2, 24.0),
        ("pais", "pais"): (3, 63.0),
    }


def rate_rows(seed, constant_column=False):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(300):
        x = rng.normal(size=7) * [50, 900, 2e4, 0.1, 1e6, 30, 8] + [0, 2000, 3e4, 0.5, 2e6, 250, 90]
        rate = 40 + 0.1 * x[0] - 0.002 * x[1] + 3e-4 * x[2] + rng.normal()
        values = [None if rng.random() < 0.1 else float(v) for v in x]
        values[3] = 0.5 if constant_column else values[3]
        rows.append((f"{i:07}", 2020 + i % 4, 1 + i % 12, float(rate), *values))
    return rows


@pytest.mark.parametrize("constant_column", [False, True])
def test_rates_are_fitted_by_least_squares(spark, constant_column):
    schema = "id_municipio string, ano long, mes long, beneficiarios_por_1000_habitantes double, " + ", ".join(f"{c} double" for c in INPUTS)
    rows = [*rate_rows(1, constant_column), ("x", 2021, 1, float("nan"), *[1.0] * 7), ("y", 2023, 1, 5.0, float("inf"), *[None] * 6)]
    found = benefit_rate_model(spark.createDataFrame(rows, schema).cache()).toPandas().set_index("id_municipio")
    assert len(found) == len(rows) - 1 and np.isfinite(found.previsto).all()
    assert (found.treino == (found.ano < 2023)).all()
    used = [row for row in rows if row[1] < 2023 and row[0] != "x"]
    x, y = np.array([row[4:] for row in used], dtype=float), np.array([row[3] for row in used])
    for column in x.T:
        known = np.sort(column[np.isfinite(column)])
        column[~np.isfinite(column)] = known[(len(known) - 1) // 2]
    design = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / (x.std(axis=0) + 1e-9)])
    least = ((design @ np.linalg.lstsq(design, y, rcond=None)[0] - y) ** 2).sum()
    taught = found[found.treino]
    assert ((taught.previsto - taught.observado) ** 2).sum() == pytest.approx(least, rel=1e-6)
    assert benefit_rate_model(spark.createDataFrame(rows[:1], schema)).first()["previsto"] is None


def test_rates_of_stored_tables(spark, data_root):
    found = jobs.benefit_rate_model(spark, os.path.join(data_root, "odd")).toPandas()
    assert found.treino.any() and np.isfinite(found.previsto).all()
