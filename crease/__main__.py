"""Run one league report from the command line.

    python -m crease <report> <data_dir> [--out FOLDER] [--show N] [--master URL]

The report runs with its default parameters over the tables in
``<data_dir>``.  With ``--out`` the result is written there as Parquet (the
folder must not exist yet); otherwise the first ``--show`` rows are printed.
``python -m crease --list`` prints the report names.
"""

from __future__ import annotations

import argparse
import sys

from crease import jobs
from crease.plans import request
from crease.plans.report import ANALYSES
from crease.sources.tables import load_tables


def _reports() -> list[str]:
    hidden = {"load_tables", "read_table", "run_report"}
    return sorted(n for n in dir(jobs) if not n.startswith("_") and n not in hidden
                  and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crease", description="Run one league report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters",
                        help="a parameter of the report; may be repeated")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(_reports()))
        return 0
    if args.report not in _reports() or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir; see --list")
    from crease.session import build_session
    spark = build_session(args.master)
    if args.report in ANALYSES:
        try:
            result = request.requested(load_tables(spark, args.data_dir), args.report, args.parameters)
        except ValueError as wrong:
            parser.error(str(wrong))
    elif args.parameters:
        parser.error(f"{args.report} takes no parameters")
    else:
        result = getattr(jobs, args.report)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.orderBy(*request.order_of(args.report, result)).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
