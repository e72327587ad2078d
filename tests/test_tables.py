"""Stored tables: replace, upsert, CSV export; refresh modes; the source catalog."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from golden import golden_sources
from panorama.plans import features, refresh
from panorama.plans.features import FEATURE_SCHEMA
from panorama.sources.catalog import (
    FEATURE_SOURCE_NAMES,
    CatalogError,
    SourceCatalog,
)
from panorama.sources.tables import (
    TableMissingError,
    export_csv,
    read_csv,
    read_stored,
    replace_table,
    table_exists,
    upsert_table,
)

SMALL = "k string, v long, data_referencia date"
NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
D1, D2 = date(2020, 12, 1), date(2021, 12, 1)


def _small(spark, rows):
    return spark.createDataFrame(rows, SMALL)


def _read(spark, path):
    return {tuple(r) for r in read_stored(spark, path, _small(spark, []).schema).collect()}


def test_upsert_updates_inserts_and_keeps(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(_small(spark, [("a", 1, D1), ("b", 2, D1), ("z", 9, D2)]), path, cluster_by=["k"])
    source = _small(spark, [("a", None, D1), ("c", 3, D1)])
    upsert_table(source, path, source.schema, ["k"], cluster_by=["k"])
    expected = {("a", None, D1), ("b", 2, D1), ("c", 3, D1), ("z", 9, D2)}
    assert _read(spark, path) == expected
    upsert_table(source, path, source.schema, ["k"], cluster_by=["k"])
    assert _read(spark, path) == expected


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(_small(spark, [("a", 1, D1), ("z", 9, D2)]), path, cluster_by=["k"])
    untouched = os.path.join(path, f"data_referencia={D2.isoformat()}")
    before = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    upsert_table(_small(spark, [("a", 5, D1)]), path, _small(spark, []).schema, ["k"], cluster_by=["k"])
    after = {f: os.stat(os.path.join(untouched, f)).st_mtime_ns for f in os.listdir(untouched)}
    assert before == after
    assert _read(spark, path) == {("a", 5, D1), ("z", 9, D2)}


def test_upsert_needs_a_target(spark, scratch):
    with pytest.raises(TableMissingError):
        upsert_table(_small(spark, [("a", 1, D1)]), os.path.join(scratch, "none"),
                     _small(spark, []).schema, ["k"])


def test_replace_is_whole_and_a_failed_build_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(_small(spark, [("a", 1, D1), ("b", 2, D2)]), path, cluster_by=["k"])
    replace_table(_small(spark, [("c", 3, D1)]), path, cluster_by=["k"])
    assert _read(spark, path) == {("c", 3, D1)}
    failing = _small(spark, [("d", 4, D1), ("e", 5, D2)]).filter(
        F.when(F.col("k") == "e", F.raise_error(F.lit("stop"))).otherwise(F.lit(True))
    )
    with pytest.raises(Exception):
        replace_table(failing, path, cluster_by=["k"])
    assert _read(spark, path) == {("c", 3, D1)}


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(
        [("0900002", " padded ", 'say "hi", ok', None, 1.5), ("0100000", "", None, 3, None)],
        "id string, a string, b string, n long, x double",
    )
    path = os.path.join(scratch, "csv")
    assert export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in df.collect()}
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0],
                  encoding="utf-8").readline().strip()
    assert header == "id,a,b,n,x"


def test_csv_writes_nothing_for_an_empty_table(spark, scratch):
    path = os.path.join(scratch, "csv")
    assert not export_csv(spark.createDataFrame([], "a string"), path)
    assert not os.path.exists(path)


def test_csv_cap(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(3)], "i long")
    assert export_csv(df, os.path.join(scratch, "c2"), max_rows=2)
    assert read_csv(spark, os.path.join(scratch, "c2"), df.schema).count() == 2
    export_csv(df, os.path.join(scratch, "c0"), max_rows=0)
    assert read_csv(spark, os.path.join(scratch, "c0"), df.schema).count() == 3


@pytest.fixture()
def golden_catalog(spark, scratch):
    sources = golden_sources(spark)
    root = os.path.join(scratch, "sources")
    for name, df in sources.tables().items():
        df.write.parquet(f"{root}/{name}.parquet")
    return SourceCatalog(spark, root=root)


def test_catalog_resolves_and_rejects(golden_catalog):
    for category, name in FEATURE_SOURCE_NAMES.values():
        assert golden_catalog.read(category, name).count() > 0
    with pytest.raises(CatalogError):
        golden_catalog.read("beneficios_cidadao", "missing")
    with pytest.raises(CatalogError):
        golden_catalog.read("missing", "bpc")


def test_refresh_modes(spark, scratch, golden_catalog):
    target = os.path.join(scratch, "feature_table")
    with pytest.raises(ValueError):
        refresh.refresh(golden_catalog, target, mode="sometimes")
    with pytest.raises(TableMissingError):
        refresh.refresh(golden_catalog, target, mode="incremental")
    assert not os.path.exists(target)
    assert refresh.refresh(golden_catalog, target, mode="auto", now=NOW) == "full"
    built = refresh.read_feature_table(spark, target)
    expected = features.feature_table(golden_sources(spark), now=NOW)
    assert {tuple(r) for r in built.collect()} == {tuple(r) for r in expected.collect()}
    later = datetime(2025, 6, 1, tzinfo=timezone.utc)
    mode = refresh.refresh(golden_catalog, target, mode="auto", as_of=date(2022, 2, 1), now=later)
    assert mode == "incremental"
    stamps = {(r.ano, r.atualizado_em) for r in refresh.read_feature_table(spark, target).collect()}
    assert stamps == {(2020, datetime(2025, 1, 1)), (2021, datetime(2025, 6, 1))}


def test_clean_table_drops_invalid_keys_after_taking_medians(spark, scratch):
    source = os.path.join(scratch, "feature_table")
    rows = [
        ("A", 2020, 12, date(2020, 12, 1), 1, *[None] * 9, datetime(2025, 1, 1)),
        ("A", 2021, 12, date(2021, 12, 1), None, *[None] * 9, datetime(2025, 1, 1)),
        ("A", 2022, 13, None, 9, *[None] * 9, datetime(2025, 1, 1)),
        ("B", 2022, 13, None, 9, *[None] * 9, datetime(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    replace_table(df, source)
    cleaned = refresh.clean_table(spark, source, os.path.join(scratch, "clean"), exact=True)
    assert sorted(r.quantidade_beneficiarios for r in cleaned.collect()) == [1, 9]
    assert read_stored(spark, source, FEATURE_SCHEMA).count() == 4
    assert table_exists(spark, os.path.join(scratch, "clean"))


@pytest.mark.parametrize(
    "as_of, months, expected",
    [(date(2021, 3, 31), 1, date(2021, 2, 28)), (date(2024, 3, 31), 1, date(2024, 2, 29)),
     (date(2025, 1, 10), 14, date(2023, 11, 10)), (date(2022, 2, 1), 2, date(2021, 12, 1))],
)
def test_lookback_cutoff(as_of, months, expected):
    assert refresh.lookback_cutoff(as_of, months) == expected


def test_catalog_from_json_reads_table_entries(spark, scratch):
    from panorama.sources.catalog import catalog_from_json

    mapping = catalog_from_json(
        '{"pib": {"gini": {"dataset": "ibge", "table": "gini_uf", "output": "x"},'
        ' "municipio": "gdp"}}'
    )
    assert mapping == {"pib": {"gini": "ibge.gini_uf", "municipio": "gdp"}}
    with pytest.raises(CatalogError):
        catalog_from_json('{"pib": {"gini": {"dataset": "ibge"}}}')
    spark.createDataFrame([(1,)], "x long").createOrReplaceTempView("gini_view")
    catalog = SourceCatalog(spark, mapping={"pib": {"gini": "gini_view"}})
    assert catalog.read("pib", "gini").count() == 1


def test_command_line(spark, scratch, golden_catalog, capsys):
    from panorama.__main__ import main

    target = os.path.join(scratch, "ft")
    main(["refresh", "--sources", golden_catalog.root, "--target", target, "--mode", "auto"], spark)
    assert refresh.read_feature_table(spark, target).count() == 3
    main(["audit", "--table", target, "--kind", "null"], spark)
    assert "media_salario_mensal" in capsys.readouterr().out
    main(["clean", "--table", target, "--target", os.path.join(scratch, "clean"), "--exact"], spark)
    assert read_stored(spark, os.path.join(scratch, "clean"), FEATURE_SCHEMA).count() == 3
    main(["export", "--table", target, "--csv", os.path.join(scratch, "csv"), "--max-rows", "2"], spark)
    assert read_csv(spark, os.path.join(scratch, "csv"), FEATURE_SCHEMA).count() == 2
    with pytest.raises(SystemExit):
        main(["refresh", "--target", target, "--mode", "sometimes"], spark)


def test_upsert_stopped_part_way_completes_on_rerun(spark, scratch, monkeypatch):
    from panorama.sources import tables

    path = os.path.join(scratch, "t")
    replace_table(_small(spark, [("a", 1, D1), ("b", 2, D1), ("z", 9, D2)]), path, cluster_by=["k"])
    source = _small(spark, [("a", 10, D1), ("y", 8, D2)])
    expected = {("a", 10, D1), ("b", 2, D1), ("y", 8, D2), ("z", 9, D2)}

    # Stop during the staged write: the table is untouched.
    failing = source.filter(
        F.when(F.col("k") == "y", F.raise_error(F.lit("stop"))).otherwise(F.lit(True))
    )
    with pytest.raises(Exception):
        upsert_table(failing, path, source.schema, ["k"], cluster_by=["k"], materialize=False,
                     partitions=[D1, D2])
    assert _read(spark, path) == {("a", 1, D1), ("b", 2, D1), ("z", 9, D2)}

    # Stop after one partition was swapped in and the next one moved aside, but
    # before its replacement moved in: a rerun puts it back and finishes.
    real_rename, moves = tables._rename, []

    def stop_after_one_partition(spark_, src, dst):
        if moves and ".staging-" in src:
            raise OSError("stopped")
        real_rename(spark_, src, dst)
        if ".staging-" in src:
            moves.append(dst)

    monkeypatch.setattr(tables, "_rename", stop_after_one_partition)
    with pytest.raises(OSError):
        upsert_table(source, path, source.schema, ["k"], cluster_by=["k"])
    monkeypatch.setattr(tables, "_rename", real_rename)
    upsert_table(source, path, source.schema, ["k"], cluster_by=["k"])
    assert _read(spark, path) == expected


def test_replacement_stopped_between_its_two_moves_is_finished(spark, scratch, monkeypatch):
    from panorama.sources import tables

    path = os.path.join(scratch, "t")
    replace_table(_small(spark, [("a", 1, D1)]), path, cluster_by=["k"])
    real_rename = tables._rename

    def stop_before_moving_in(spark_, src, dst):
        if ".staging-" in src:
            raise OSError("stopped")
        real_rename(spark_, src, dst)

    monkeypatch.setattr(tables, "_rename", stop_before_moving_in)
    with pytest.raises(OSError):
        replace_table(_small(spark, [("b", 2, D2)]), path, cluster_by=["k"])
    monkeypatch.setattr(tables, "_rename", real_rename)
    assert not table_exists(spark, path)
    tables.recover_table(spark, path)
    assert _read(spark, path) == {("b", 2, D2)}


def test_csv_export_refuses_an_existing_location(spark, scratch):
    df = spark.createDataFrame([(1,)], "i long")
    path = os.path.join(scratch, "csv")
    assert export_csv(df, path)
    with pytest.raises(FileExistsError):
        export_csv(df, path)


def test_validate_and_clean_stores_the_three_reports(spark, scratch, golden_catalog):
    from panorama.operators import quality

    source = os.path.join(scratch, "ft")
    refresh.full_refresh(golden_catalog, source, now=NOW)
    reports = os.path.join(scratch, "reports")
    cleaned = refresh.validate_and_clean(spark, source, os.path.join(scratch, "clean"), reports)
    assert cleaned.count() == 3
    table = refresh.read_feature_table(spark, source)
    for kind, audit in quality.AUDITS.items():
        stored = {tuple(r) for r in spark.read.parquet(f"{reports}/{kind}").collect()}
        assert stored == {tuple(r) for r in audit(table).collect()}


def test_leftovers_of_a_stopped_upsert_never_resurrect_removed_rows(spark, scratch, monkeypatch):
    from panorama.sources import tables

    path = os.path.join(scratch, "t")
    replace_table(_small(spark, [("a", 1, D1), ("z", 9, D2)]), path, cluster_by=["k"])
    real_rename = tables._rename

    def stop_before_any_move(spark_, src, dst):
        raise OSError("stopped")

    monkeypatch.setattr(tables, "_rename", stop_before_any_move)
    with pytest.raises(OSError):
        upsert_table(_small(spark, [("y", 8, D2)]), path, _small(spark, []).schema, ["k"],
                     cluster_by=["k"])
    monkeypatch.setattr(tables, "_rename", real_rename)
    # A rebuild that no longer produces the second month, then another upsert.
    replace_table(_small(spark, [("a", 1, D1)]), path, cluster_by=["k"])
    upsert_table(_small(spark, [("b", 2, D1)]), path, _small(spark, []).schema, ["k"],
                 cluster_by=["k"])
    assert _read(spark, path) == {("a", 1, D1), ("b", 2, D1)}
