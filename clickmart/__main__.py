"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m clickmart list
    python -m clickmart run revenue_by_country /data/shop_export --show 20
    python -m clickmart run build_products /data/shop_export --output /data/clean
    python -m clickmart run normalize_all /data/shop_export --output /data/clean

With ``--output`` a job that builds a table writes it there; a report is then
written as ``<output>/<job>.parquet``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from clickmart import jobs


def available_jobs() -> dict:
    """Public job functions: those taking (spark, tables_dir, ...)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="folder to write the result table(s) into")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--master", default=None, help="Spark master, such as local[*]")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from clickmart.session import build_session

    spark = build_session(args.master or "local[*]")
    fn = registry[args.job]
    takes_output = "output_dir" in inspect.signature(fn).parameters
    if takes_output and args.output:
        result = fn(spark, args.tables_dir, output_dir=args.output)
    else:
        result = fn(spark, args.tables_dir)
        if args.output:
            result.write.parquet(os.path.join(args.output, f"{args.job}.parquet"))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
