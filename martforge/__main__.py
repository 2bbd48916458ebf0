"""Command line: run the whole warehouse, or one job, over a folder of landed tables.

    python -m martforge build  /path/to/landed          # bronze, silver, calendar, marts, checks
    python -m martforge run    /path/to/landed revenue_by_channel [--rows 50]
    python -m martforge list                             # job names

Tables are written under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martforge import jobs
from martforge.plans import analytics, customers, orders, supply


def _jobs() -> dict:
    found = {}
    for module in (analytics, customers, orders, supply, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="run the whole warehouse")
    b.add_argument("root")
    r = sub.add_parser("run", help="run one job and show its rows")
    r.add_argument("root")
    r.add_argument("job")
    r.add_argument("--rows", type=int, default=50)
    sub.add_parser("list", help="list job names")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    available = _jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0

    from martforge.session import build_session
    spark = build_session(args.master)
    if args.command == "build":
        jobs.warehouse_build(spark, args.root).show(100, truncate=False)
        return 0
    if args.job not in available:
        print(f"unknown job {args.job}; see `python -m martforge list`", file=sys.stderr)
        return 2
    available[args.job](spark, args.root).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
