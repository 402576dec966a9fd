"""Run one job from the command line.

    python -m tradelake <job> <data_dir> [--show N] [--out PATH] [--master URL]

``<job>`` is a job name such as ``load_history`` or ``task_state`` (see
``python -m tradelake --list``); ``<data_dir>`` holds the landing and stored
tables as ``<table>.parquet``. The result is shown, or written as Parquet to
``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from types import ModuleType

from tradelake.plans import dictionaries, dividends, fetching, history, ledger, prices, reports, securities
from tradelake.session import build_session
from tradelake.streaming import dividends as dividend_stream
from tradelake.streaming import history as history_stream
from tradelake.streaming import ledger as ledger_stream
from tradelake.streaming import topics

MODULES = (
    securities, dictionaries, history, dividends, reports, prices, ledger, fetching, topics, ledger_stream, history_stream, dividend_stream,
)


def is_job(value: object, module: ModuleType) -> bool:
    """Whether ``value`` is a function of ``module`` that takes (spark, data_dir)."""
    return (
        inspect.isfunction(value)
        and value.__module__ == module.__name__
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    )


JOBS = {name: value for module in MODULES for name, value in vars(module).items() if is_job(value, module)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradelake", description="Run one tradelake job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
