"""Run one job from the command line and write its result.

    python -m orderlake list
    spark-submit --py-files orderlake.zip orderlake/__main__.py run revenue_by_category \
        --tables s3a://b/tables --out s3a://b/out/rev

Jobs are the functions of ``orderlake.plans.reports`` and ``orderlake.plans.ingest`` that take
(spark, tables_dir). The result is written as Parquet (or ``--format csv``/``json``) into a
new folder; an existing ``--out`` is never replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake.plans import ingest, reports


def available_jobs() -> dict:
    jobs = {}
    for module in (reports, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description="Run an orderlake job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the stored tables")
    run.add_argument("--out", required=True, help="a new folder to write the result into")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
