"""Run one job from the command line.

    python -m tidewater list
    python -m tidewater taxi_questions /data/tables --show 20
    python -m tidewater attribution_report /data/tables --out /shared/report --format csv
    spark-submit -m tidewater ...   (or any launcher that runs this module on a cluster)

Every job of ``tidewater.jobs`` that takes (spark, folder of tables) is available by name.
Without ``--local`` the session comes from the launcher's configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidewater.jobs import attribution, streams, trips, user_records
from tidewater.session import local_session

_MODULES = [trips, attribution, user_records, streams]
_HELPERS = {"run_attribution", "facts_with_time", "rejects_with_time", "stream_dir"}


def available_jobs() -> dict:
    """Job name → function taking (spark, data_dir)."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS
                    and params[:2] == ["spark", "data_dir"]):
                jobs.setdefault(name, fn)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="store the result at this path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of --out")
    parser.add_argument("--local", help="run on a local session with this many cores (or '*')")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see 'list'")
    spark = local_session(cores=args.local) if args.local else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
