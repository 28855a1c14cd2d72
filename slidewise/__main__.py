"""Run one job over a folder of landed tables.

    python -m slidewise list
    python -m slidewise run sliding_average_shipped /data/landing --out /data/results/shipped
    python -m slidewise run late_data_replay /data/landing --show 20

``run`` builds the job's DataFrame and either writes it as Parquet to
``--out`` or prints its first rows.  The session is taken from the
environment (``spark-submit`` settings) when one exists.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slidewise.plans import (late_jobs, lines_jobs, readings_jobs, series_jobs, sink_jobs, stream_jobs, topic_jobs,
                             windowed)
from slidewise.session import apply_defaults

_MODULES = (windowed, late_jobs, readings_jobs, topic_jobs, lines_jobs, series_jobs, sink_jobs, stream_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plans: name -> function of (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and not name.endswith("_frame")
                    and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slidewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding readings, messages, reading_lines and series")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"slidewise-{args.job}").getOrCreate()
    apply_defaults(spark)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
