"""Streaming maintenance of the monthly panels and the feature table.

Input files are made up for the test from the hand-worked tables; late rows
for an old month land after newer ones, and the query is stopped and resumed.
"""

import glob
import os
import tempfile
from datetime import datetime, timezone

from golden import A, golden_sources
from panorama.plans import features
from panorama.streaming.monthly import (
    PanelMaintainer,
    StreamTables,
    read_benefits,
    read_employment,
    read_features,
    read_landing,
    start_panel_stream,
    stream_rows,
)

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)


def land(spark, rows, schema, landing, name):
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/d")
    os.makedirs(landing, exist_ok=True)
    part = glob.glob(staging + "/d/part-*.parquet")[0]
    os.rename(part, os.path.join(landing, name))


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_streams_equal_batch_after_late_rows_and_a_restart(spark, scratch):
    sources = golden_sources(spark)
    tables = StreamTables(root=os.path.join(scratch, "tables"))
    names = ["payments_old", "payments_new", "payments_bpc", "employment"]
    frames = {n: getattr(sources, n) for n in names}
    rows = {n: frames[n].collect() for n in names}

    # First half of every table lands, the query runs and stops.
    for n in names:
        half = len(rows[n]) // 2
        land(spark, rows[n][half:], frames[n].schema, f"{scratch}/landing/{n}", "a.parquet")

    def run():
        pay = [read_landing(spark, f"{scratch}/landing/{n}", frames[n].schema) for n in names[:3]]
        jobs = read_landing(spark, f"{scratch}/landing/employment", frames["employment"].schema)
        start_panel_stream(spark, tables, pay, jobs, feature_sources=sources).awaitTermination()

    run()
    # The earlier rows arrive late, after the query has already stopped once.
    for n in names:
        half = len(rows[n]) // 2
        land(spark, rows[n][:half], frames[n].schema, f"{scratch}/landing/{n}", "b.parquet")
    run()
    # A rerun with nothing new changes nothing.
    run()

    assert _set(read_benefits(spark, tables)) == _set(features.benefits_panel(sources))
    assert _set(read_employment(spark, tables)) == _set(features.employment_panel(sources))
    streamed = read_features(spark, tables).drop("atualizado_em")
    batch = features.feature_table(sources, now=NOW).drop("atualizado_em")
    assert _set(streamed) == _set(batch)
    assert {r.id_municipio for r in streamed.collect()} >= {A}


def test_a_year_after_9999_does_not_stop_the_stream(spark, scratch):
    jobs = golden_sources(spark).employment
    typo = [{**jobs.first().asDict(), "ano": 20210, "mes": 12}]
    tables = StreamTables(root=os.path.join(scratch, "far-tables"))
    for name in ("a.parquet", "b.parquet"):
        land(spark, typo, jobs.schema, f"{scratch}/far-landing", name)
        landed = read_landing(spark, f"{scratch}/far-landing", jobs.schema)
        start_panel_stream(spark, tables, [], landed).awaitTermination()
    found = read_employment(spark, tables).select("ano", "mes", "saldo_emprego").collect()
    assert [tuple(row) for row in found] == [(20210, 12, 2 * typo[0]["saldo_movimentacao"])]


def test_a_batch_is_added_to_earlier_ones_without_rewriting_them(spark, scratch):
    payments = golden_sources(spark).payments_new
    tables = StreamTables(root=os.path.join(scratch, "added-tables"))

    def stored():
        return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{tables.entries}/*/part-*")}

    def run(name):
        land(spark, payments.collect(), payments.schema, f"{scratch}/added-landing", name)
        landed = read_landing(spark, f"{scratch}/added-landing", payments.schema)
        start_panel_stream(spark, tables, [landed]).awaitTermination()

    run("a.parquet")
    first = stored()
    run("b.parquet")
    assert first and first.items() < stored().items()
    assert not os.path.exists(f"{tables.checkpoint}/state")

    # A batch that is replayed after a stop counts once.
    panel, files = _set(read_benefits(spark, tables)), stored()
    PanelMaintainer(tables)(stream_rows([payments]), 1)
    assert _set(read_benefits(spark, tables)) == panel
    assert stored() == files
