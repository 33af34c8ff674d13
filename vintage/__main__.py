"""Run a job from the command line.

    python -m vintage list
    python -m vintage run <job> <tables folder> <output folder>
    python -m vintage ingest <landing folder> <bronze folder> <checkpoint folder>

``run`` writes the job's result as Parquet; ``ingest`` appends every unseen
landing file to bronze.  The session comes from ``spark-submit`` (or a local
session when run directly); set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_table() -> dict:
    from vintage.jobs import export, fetch, gold, landing, refresh, runs, serving, silver, streams, temperatures
    from vintage.plans import daily_run

    table = {}
    for module in (fetch, export, landing, silver, refresh, gold, serving, runs, streams, temperatures):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base"]:
                    table[name] = fn
    table["daily_run_end_to_end"] = daily_run.daily_run_end_to_end
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vintage")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")
    ing = sub.add_parser("ingest")
    ing.add_argument("landing")
    ing.add_argument("bronze")
    ing.add_argument("checkpoint")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(job_table().items()):
            summary = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name}: {summary}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("vintage").getOrCreate()
    if args.command == "run":
        jobs = job_table()
        if args.job not in jobs:
            print(f"unknown job {args.job}; see `python -m vintage list`", file=sys.stderr)
            return 2
        jobs[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    else:
        from vintage.schemas import LANDING
        from vintage.streaming.ingest import ingest_files

        print(ingest_files(spark, args.landing, args.bronze, args.checkpoint, LANDING))
    return 0


if __name__ == "__main__":
    sys.exit(main())
