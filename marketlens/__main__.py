"""Command line: load raw exports, build the warehouse, store chart datasets, cut a sample, run a query.

    python -m marketlens load    SOURCE TARGET [--format csv|parquet] [--file TABLE=NAME ...]
    python -m marketlens build   SOURCE TARGET [--partition-by-date]
    python -m marketlens screen  SOURCE TARGET
    python -m marketlens release SOURCE TARGET [--screened] [--name EXPORT]
    python -m marketlens charts  SOURCE TARGET
    python -m marketlens sample  SOURCE TARGET [--orders 40]
    python -m marketlens query   NAME SOURCE [--output PATH]

SOURCE is a folder of the eight raw exports (``<name>.parquet``, or
``<name>.csv`` with ``--format csv``; ``--file`` names an export that is called
otherwise); TARGET is the folder that receives the stored tables. ``screen``
separates rows unfit for the warehouse, and ``release`` puts a build into use if
its checks pass, with ``--screened`` one of the fit rows only. Each command prints what it stored; ``query`` prints all rows of
a named query as CSV or, with ``--output``, writes them as Parquet.
"""

from __future__ import annotations

import argparse
import csv
import sys

from marketlens.operators import subset
from marketlens.operators.quarantine import kept_tables, quarantine_rows
from marketlens.plans import queries
from marketlens.plans.releases import offer_release
from marketlens.plans.warehouse import build_chart_datasets, build_warehouse
from marketlens.session import build_session, work_root
from marketlens.sources.raw import load_dataset, read_raw_tables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]; default: the session's")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "build", "screen", "release", "charts", "sample"):
        command = commands.add_parser(name)
        command.add_argument("source")
        command.add_argument("target")
        command.add_argument("--format", default="parquet", choices=("parquet", "csv"))
        command.add_argument("--file", action="append", default=[], metavar="TABLE=NAME", type=lambda pair: tuple(pair.split("=", 1)))
        if name == "sample":
            command.add_argument("--orders", type=int, default=40)
        if name == "build":
            command.add_argument("--partition-by-date", action="store_true")
        if name == "release":
            command.add_argument("--screened", action="store_true")
            command.add_argument("--name", default=None)
    query = commands.add_parser("query")
    query.add_argument("name")
    query.add_argument("source")
    query.add_argument("--output", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "query":
        run = getattr(queries, args.name, None)
        if run is None or args.name.startswith("_"):
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        result = run(spark, args.source)
        if args.output:
            result.write.parquet(args.output)
        else:
            lines = csv.writer(sys.stdout)
            lines.writerow(result.columns)
            lines.writerows(result.toLocalIterator())
        return 0

    raw = read_raw_tables(spark, args.source, args.format, dict(args.file))
    if args.command == "load":
        report = load_dataset(spark, raw, args.target)
    elif args.command == "screen":
        report = quarantine_rows(raw, args.target.rstrip("/"))
    elif args.command == "release":
        if args.screened:
            screened = work_root(spark, "screened")
            quarantine_rows(raw, screened)
            raw = kept_tables(spark, screened)
        report = offer_release(spark, raw, args.target, args.name or args.source)
    elif args.command == "build":
        report, _ = build_warehouse(spark, raw, args.target, partition_by_date=args.partition_by_date)
    elif args.command == "charts":
        report = build_chart_datasets(spark, raw, args.target)
    else:
        counts = subset.export_sample(raw, args.target.rstrip("/"), args.orders)
        report = spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
    report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
