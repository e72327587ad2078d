"""Command line: build, refresh, audit, clean and export the feature table.

Run it with ``python -m panorama`` where PySpark is installed, or ship the
package to a cluster with ``spark-submit --py-files panorama.zip
panorama/__main__.py ...`` so the cluster's session settings apply::

    python -m panorama refresh --sources s3a://raw --target s3a://features --mode auto
    python -m panorama audit --table s3a://features --kind missing --top-n 30
    python -m panorama clean --table s3a://features --target s3a://features_clean
    python -m panorama export --table s3a://features --csv s3a://exports/f --max-rows 0

Sources are read through the default catalog under ``--sources``
(``<sources>/<table>.parquet``), or through a JSON catalog with ``--catalog``.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from panorama.operators import quality
from panorama.plans import refresh
from panorama.plans.features import FEATURE_COLUMNS
from panorama.sources.catalog import SourceCatalog, catalog_from_json
from panorama.sources.tables import export_csv


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panorama", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    def with_sources(p: argparse.ArgumentParser) -> None:
        p.add_argument("--sources", help="folder holding <table>.parquet for each source")
        p.add_argument("--catalog", help="JSON file mapping category -> name -> table")

    build = commands.add_parser("refresh", help="rebuild or refresh the stored feature table")
    with_sources(build)
    build.add_argument("--target", required=True)
    build.add_argument("--mode", default="incremental", choices=refresh.REFRESH_MODES)
    build.add_argument("--lookback-months", type=int, default=refresh.DEFAULT_LOOKBACK_MONTHS)
    build.add_argument("--as-of", type=date.fromisoformat, help="day the lookback counts from")

    audit = commands.add_parser("audit", help="NULL, blank or missing values per column")
    audit.add_argument("--table", required=True, help="a Parquet table folder")
    audit.add_argument("--kind", default="missing", choices=sorted(quality.AUDITS))
    audit.add_argument("--top-n", type=int, default=30)

    clean = commands.add_parser("clean", help="fill numeric gaps with medians into a new table")
    clean.add_argument("--table", required=True)
    clean.add_argument("--target", required=True)
    clean.add_argument("--exact", action="store_true", help="exact lower medians")

    export = commands.add_parser("export", help="export the feature columns to CSV")
    export.add_argument("--table", required=True)
    export.add_argument("--csv", required=True)
    export.add_argument("--max-rows", type=int, default=0, help="0 exports every row")
    return parser


def _catalog(spark: SparkSession, args: argparse.Namespace) -> SourceCatalog:
    mapping = None
    if args.catalog:
        with open(args.catalog, encoding="utf-8") as handle:
            mapping = catalog_from_json(handle.read())
    return SourceCatalog(spark, root=args.sources, mapping=mapping)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"panorama {args.command}").getOrCreate()
    if args.command == "refresh":
        ran = refresh.refresh(
            _catalog(spark, args),
            args.target,
            mode=args.mode,
            lookback_months=args.lookback_months,
            as_of=args.as_of,
            now=datetime.now(timezone.utc),
        )
        print(f"{ran} refresh of {args.target} done")
    elif args.command == "audit":
        report = quality.AUDITS[args.kind](spark.read.parquet(args.table), args.top_n)
        report.show(args.top_n, truncate=False)
    elif args.command == "clean":
        refresh.clean_table(spark, args.table, args.target, exact=args.exact)
        print(f"clean table written to {args.target}")
    elif args.command == "export":
        table = refresh.read_feature_table(spark, args.table)
        wrote = export_csv(table, args.csv, columns=FEATURE_COLUMNS, max_rows=args.max_rows)
        print(f"exported to {args.csv}" if wrote else "table is empty; nothing written")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
