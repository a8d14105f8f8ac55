"""Command line: run one query over a folder of raw tables, or check every query against its reference SQL.

    python -m haulstar run top_lanes /data/carrier/2025-06-30 --show 20
    python -m haulstar run driver_summary /data/carrier/2025-06-30 --store /data/warehouse/star --set driver_id=DRV00000042
    python -m haulstar run fct_route_trips /data/carrier/2025-06-30 --out /data/out/route_trips
    python -m haulstar check /data/carrier/2025-06-30
"""

from __future__ import annotations

import argparse
import sys

from haulstar import entrypoints as ep
from haulstar.session import build_session


def _query(name: str):
    fn = getattr(ep, name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown query {name!r}")
    return fn


def _parameter(text: str) -> tuple[str, str | int | float]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haulstar")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    run.add_argument("--store", help="read the marts stored in this folder instead of building them from the raw tables")
    run.add_argument("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE", dest="parameters",
                     help="a parameter of the query, such as driver_id=... or n=20")
    check = sub.add_parser("check", help="compare every query that has reference SQL with DuckDB")
    check.add_argument("folder")
    check.add_argument("queries", nargs="*")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "run":
        options = dict(args.parameters) | ({"store": args.store} if args.store else {})
        df = _query(args.query)(spark, args.folder, **options)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    # Only the check needs DuckDB, which clusters may lack.
    from haulstar.plans.compare import compare_rows, duckdb_connection, reference_rows, spark_rows
    from haulstar.plans.reference import REFERENCE_QUERIES, reference_sql

    con = duckdb_connection(args.folder)
    failed = 0
    for name in args.queries or REFERENCE_QUERIES:
        problems = compare_rows(spark_rows(_query(name)(spark, args.folder)), reference_rows(con, reference_sql(name)))
        print(f"{'ok  ' if not problems else 'FAIL'} {name} {'; '.join(problems)}")
        failed += bool(problems)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
