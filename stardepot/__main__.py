"""Command line: stage CSV exports, build the warehouse, export the extract, run a query.

    python -m stardepot stage --airlines A.csv --airports B.csv --flights C.csv [D.csv ...] --staging DIR
    python -m stardepot build --staging DIR --warehouse DIR
    python -m stardepot export --warehouse DIR --out DIR [--rows 100000]
    python -m stardepot query NAME --landed DIR [--show 20]

``build`` reads the latest committed staging tables; ``query`` reads landed
Parquet tables (carriers, airfields, flight_records) from a folder. Jobs that
number the fact need ``spark.checkpoint.dir`` (pass ``--checkpoint-dir`` when
the session does not name one).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(args) -> SparkSession:
    spark = SparkSession.builder.appName(f"stardepot-{args.command}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    return spark


def _query(name: str):
    from stardepot.plans import (
        aircraft, analyses, cleaning, code_recovery, cube, dashboards, delay_context, fact_layout, models, network,
        sketches, summary, warehouse,
    )

    name = {"rule_violations": "rule_violations_report"}.get(name, name)
    for module in (cleaning, warehouse, cube, dashboards, analyses, aircraft, delay_context, code_recovery, fact_layout,
                   summary, sketches, network, models):
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stardepot", description=__doc__.splitlines()[0])
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the session names none")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("stage", help="load the three CSV exports into staging tables")
    p.add_argument("--airlines", required=True)
    p.add_argument("--airports", required=True)
    p.add_argument("--flights", required=True, nargs="+", help="files in sequence; each binds by its own header")
    p.add_argument("--staging", required=True)
    p = sub.add_parser("build", help="build, check and publish the star schema from the staging tables")
    p.add_argument("--staging", required=True)
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("export", help="write the dashboard extract of the published warehouse as CSV")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--rows", type=int, default=100_000)
    p = sub.add_parser("query", help="run one query over landed Parquet tables and show its rows")
    p.add_argument("name")
    p.add_argument("--landed", required=True)
    p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = _session(args)

    if args.command == "stage":
        from stardepot.plans.staging import stage

        stage(spark, args.airlines, args.airports, args.flights, args.staging).show()
    elif args.command == "build":
        from stardepot.plans.flights import FlightWarehouse
        from stardepot.plans.warehouse import build_warehouse
        from stardepot.sources.tables import read_published

        wh = FlightWarehouse(*(read_published(spark, args.staging, t) for t in ("flight", "airline", "airport")))
        reports = build_warehouse(spark, wh, args.warehouse)
        reports["missing_value_profile"].orderBy("position").show(31, truncate=False)
        reports["row_counts"].show()
        reports["load_audit"].show()
    elif args.command == "export":
        from stardepot.plans.export import export_published

        print(f"rows exported: {export_published(spark, args.warehouse, args.out, args.rows).count()}")
    else:
        _query(args.name)(spark, args.landed).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
