"""Command line for the layer jobs, streams and reports.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files layercake.zip \\
        layercake/__main__.py full-refresh \\
        --data <folder with raw_users.parquet> --out <layers folder> [--as-of 2025-04-10]
    ... full-refresh --csv <folder of CSV files> --out <layers folder>
    ... daily-refresh --data <folder> --out <folder> --day 2025-04-09
    ... resume-refresh --data <folder> --out <folder>
    ... ingest --landing <landed files> --out <folder> [--files-per-batch 1]
    ... merge --landing <landed files> --out <folder> [--as-of 2025-04-10]
    ... report dedup.hot_email_report --data <folder> --out <folder>

A report is any job ``layercake.plans.<module>.<function>`` taking (spark, data_dir);
its result is written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from pyspark.sql import SparkSession

from layercake.operators.cleaning import REQUIRED_COLUMNS
from layercake.plans import history, layers
from layercake.sources.csv import read_arrivals
from layercake.sources.tables import read_raw_users
from layercake.streaming import ingest, merge


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="layercake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="rebuild bronze, silver and gold")
    source = full.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--csv", help="registrations as CSV files, whose columns may stand in any order")
    full.add_argument("--out", required=True)
    full.add_argument("--as-of", default=dt.date.today().isoformat())
    daily = sub.add_parser("daily-refresh", help="the scheduled run for one landing day (resumable)")
    daily.add_argument("--data", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--day", required=True)
    resume = sub.add_parser("resume-refresh", help="finish the daily runs that stopped or were left out")
    resume.add_argument("--data", required=True)
    resume.add_argument("--out", required=True)
    for name in ("ingest", "merge"):
        s = sub.add_parser(name, help=f"run the {name} stream over the files landed so far")
        s.add_argument("--landing", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--files-per-batch", type=int, default=1)
        if name == "merge":
            s.add_argument("--as-of", default=dt.date.today().isoformat())
    rep = sub.add_parser("report", help="run a report job and write its result")
    rep.add_argument("job", help="<module>.<function> under layercake.plans")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"layercake {args.command}")
        .config("spark.ui.enabled", "false")  # batch jobs: no web server
        .getOrCreate()
    )
    if args.command == "full-refresh":
        raw = read_arrivals(spark, args.csv, REQUIRED_COLUMNS) if args.csv else read_raw_users(spark, args.data)
        gold = layers.full_refresh_job(raw, layers.LayerPaths(args.out), args.as_of)
        gold.show(truncate=False)
    elif args.command == "daily-refresh":
        history.daily_refresh_job(read_raw_users(spark, args.data), args.day, args.out).show(truncate=False)
    elif args.command == "resume-refresh":
        for day in history.resume_refresh_job(read_raw_users(spark, args.data), args.out):
            print(f"finished {day}")
    elif args.command == "ingest":
        ingest.run_ingest(spark, args.landing, args.out, args.files_per_batch)
    elif args.command == "merge":
        merge.run_merge(spark, args.landing, args.out, args.as_of, args.files_per_batch)
    else:
        module, _, function = args.job.rpartition(".")
        job = getattr(importlib.import_module(f"layercake.plans.{module}"), function)
        job(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
