"""Comparisons of municipalities on made-up series, and against plain calculations."""

import os

import numpy as np
import pytest

from panorama import jobs
from panorama.operators.ranking import sums_below
from panorama.plans import comparison
from panorama.plans.comparison import benefit_forecast, benefit_inequality, monthly_outliers

BENEFITS = "id_municipio string, ano long, mes long, quantidade_beneficiarios long, valor_pago double"
JOBS = "id_municipio string, ano long, mes long, saldo_emprego long, media_salario_mensal double"


def months(place, values, first_year=2020):
    return [(place, first_year + i // 12, i % 12 + 1, 100, v) for i, v in enumerate(values)]


def test_only_jumps_with_a_full_year_before_them_are_listed(spark):
    jump = [10.0] * 36
    jump[20] = 10.5
    gap = list(jump)
    gap[15] = None
    early = [99.0] + [10.0] * 12
    rows = months("jump", jump) + months("gap", gap) + months("same", [7.0] * 36) + months("early", early)
    rows += months("nan", [float("nan")] + [1.0] * 11 + [5.0])
    found = monthly_outliers(spark.createDataFrame(rows, BENEFITS), spark.createDataFrame([], JOBS)).collect()
    assert [tuple(row) for row in found] == [("jump", 2021, 9, "valor_pago", 10.5, 10.0)]


def test_sums_below_equal_plain_sums(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v), int(n)) for g, v, n in zip(rng.integers(0, 3, 3000), rng.integers(0, 400, 3000), rng.integers(0, 9, 3000))]
    found = sums_below(spark.createDataFrame(rows, "g long, v double, n long"), ["g"], "v", ["n"]).collect()
    assert len(found) == len({row[:2] for row in rows})
    for g, v, n, below in found[::50]:
        assert n == sum(r[2] for r in rows if r[:2] == (g, v))
        assert below == sum(r[2] for r in rows if r[0] == g and r[1] < v)


def test_inequality_of_equal_and_of_scaled_amounts(spark):
    people = spark.createDataFrame([("a", 2020, 10.0), ("b", 2020, 30.0), ("c", 2020, 0.0), ("a", 2019, 5.0)], "id_municipio string, ano long, populacao double")

    def index(a, b):
        rows = [("a", 2020, 1, 1, a), ("b", 2020, 1, 1, b), ("b", 2020, 2, 1, float("nan"))]
        (row,) = benefit_inequality(spark.createDataFrame(rows, BENEFITS), people).collect()
        assert (row["ano"], row["municipios"]) == (2020, 2)
        return row["indice_gini"]

    assert index(20.0, 60.0) == pytest.approx(0, abs=1e-9)
    assert index(40.0, 0.0) == pytest.approx(0.75) == index(4000.0, None)
    assert index(0.0, None) is None


def test_blocks_of_municipalities_give_the_same_peers(spark, data_root, monkeypatch):
    path = os.path.join(data_root, "sf0.01")
    whole = sorted(jobs.comparable_municipalities(spark, path).collect())
    monkeypatch.setattr(comparison, "PEER_BLOCK", 9)
    assert whole and sorted(jobs.comparable_municipalities(spark, path).collect()) == whole


def forecast_error(rows, column="previsto"):
    return sum(abs(r["observado"] - r["previsto"]) for r in rows if r["teste"] and None not in (r["observado"], r["previsto"]))


def test_forecasts_follow_the_season_and_never_see_the_test_year(spark):
    season = [100.0 + 50 * (i % 12) for i in range(48)]
    rows = months("a", season) + months("b", season[:30]) + months("new", [5.0] * 3, 2023)
    rows += months("none", [None] * 40)
    found = benefit_forecast(spark.createDataFrame(rows, BENEFITS)).collect()
    assert len(found) == 4 * 24 and forecast_error([r for r in found if r["id_municipio"] == "a"]) == 0
    assert {(r["id_municipio"], r["teste"]) for r in found if r["previsto"] is None} == {("new", True), ("none", True), ("none", False)}
    assert {(r["ano"], r["teste"]) for r in found} == {(2023, True), (2024, False)}
    changed = [(p, y, m, n, v if y < 2023 or v is None else 9e6 / m) for p, y, m, n, v in rows]
    after = benefit_forecast(spark.createDataFrame(changed, BENEFITS)).collect()
    tested = [sorted((r["id_municipio"], r["mes"], r["previsto"] or -1) for r in rows if r["teste"]) for rows in (found, after)]
    assert tested[0] == tested[1]
    assert benefit_forecast(spark.createDataFrame([], BENEFITS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_are_no_worse_than_the_mean_of_the_last_year(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = jobs.benefit_forecast(spark, path).collect()
    series = {}
    for row in jobs.benefits_monthly(spark, path).collect():
        series.setdefault(row["id_municipio"], {})[row["ano"], row["mes"]] = row["valor_pago"]
    first = min((r["ano"], r["mes"]) for r in found if r["teste"])
    plain = 0.0
    for row in found:
        earlier = [v for month, v in sorted(series[row["id_municipio"]].items()) if month < first and v is not None and np.isfinite(v)]
        if row["teste"] and row["observado"] is not None and earlier:
            plain += abs(row["observado"] - np.mean(earlier[-12:]))
    assert len(found) == 24 * len(series) and 0 < forecast_error(found) <= 1.1 * plain
