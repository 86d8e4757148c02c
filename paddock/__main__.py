"""Command line: load drops into a lake, or run a report over a folder of feed tables.

    python -m paddock load --feeds DIR --lake ROOT --drop 2021-03-28 [--tag NAME] [--source-format tables|files]
    python -m paddock table presentation.driver_standings --lake ROOT [--tag NAME] [--out PATH] [--show N]
    python -m paddock report NAME --tables DIR [--out PATH] [--show N]
    python -m paddock list
"""

from __future__ import annotations

import argparse
import importlib
import sys

from paddock.lake import Lake

REPORT_MODULES = ("presentation", "analysis", "ingestion", "reports", "quality", "tables")


def _reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        mod = importlib.import_module(f"paddock.queries.{module}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                found[name] = fn
            elif callable(fn) and name.startswith(("ingest_", "circuit_races_")) and not name.startswith("_"):
                found[name] = fn
    return found


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("paddock").getOrCreate()


def load(args) -> None:
    from paddock.plans.drops import FailedLoad, load_drop
    from paddock.sources.feeds import FolderFeeds, TableFeeds

    spark = _session()
    source = TableFeeds(spark, args.feeds) if args.source_format == "tables" else FolderFeeds(spark, args.feeds)
    try:
        load_drop(spark, source, Lake(root=args.lake, tag=args.tag), args.data_source, args.drop).show(truncate=False)
    except FailedLoad as failure:
        sys.exit(str(failure))


def table(args) -> None:
    """Show or export a stored table, or one of the dominance views, of a loaded lake."""
    from paddock.plans import publish

    spark = _session()
    lake = Lake(root=args.lake, tag=args.tag)
    lake.attach(spark)
    if lake.exists(spark, "presentation", "calculated_race_results"):
        publish.publish_dominance_views(spark, lake)
    layer, _, name = args.name.partition(".")
    _deliver(spark.table(lake.table(layer, name)), args)


def _deliver(df, args) -> None:
    if args.out:
        df.write.parquet(args.out)  # fails if the folder exists
    else:
        df.show(args.show, truncate=False)


def report(args) -> None:
    reports = _reports()
    if args.name not in reports:
        sys.exit(f"unknown report {args.name!r}; see `python -m paddock list`")
    _deliver(reports[args.name](_session(), args.tables), args)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paddock", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load", help="load one drop of all eight feeds and refresh the presentation tables")
    p.add_argument("--feeds", required=True, help="delivered feeds: a folder of tables or of dated drop folders")
    p.add_argument("--source-format", choices=("tables", "files"), default="tables")
    p.add_argument("--lake", required=True, help="root folder of the lake (shared storage on a cluster)")
    p.add_argument("--tag", default="", help="suffix of the lake's database names")
    p.add_argument("--drop", required=True, help="drop date, yyyy-MM-dd")
    p.add_argument("--data-source", default="racing_feed")
    p.set_defaults(run=load)
    t = sub.add_parser("table", help="show or export a stored table of a lake")
    t.add_argument("name", help="layer.table, such as presentation.driver_standings")
    t.add_argument("--lake", required=True)
    t.add_argument("--tag", default="")
    t.add_argument("--out", help="write the rows as Parquet to this new folder instead of printing them")
    t.add_argument("--show", type=int, default=20)
    t.set_defaults(run=table)
    r = sub.add_parser("report", help="run one report over a folder of feed tables")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", help="write the result as Parquet to this new folder instead of printing it")
    r.add_argument("--show", type=int, default=20)
    r.set_defaults(run=report)
    lst = sub.add_parser("list", help="list the reports")
    lst.set_defaults(run=lambda _: print("\n".join(sorted(_reports()))))
    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
