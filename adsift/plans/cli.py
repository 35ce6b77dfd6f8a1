"""Shared command-line wiring for the batch and streaming jobs.

Every job is run as `python -m adsift.plans.<module> <job> --input DIR
--output DIR [options]`, where DIR holds the input tables as
`<name>.parquet`.  The result is written to the output location and its row
count printed.
"""

from __future__ import annotations

import argparse
import functools
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adsift.session import build_session

Job = Callable[..., DataFrame]


def writing(query: Job) -> Job:
    """The job that writes a query's result to its output folder, which must be new."""
    @functools.wraps(query)
    def job(spark: SparkSession, input_dir: str, output: str, **options) -> DataFrame:
        query(spark, input_dir, **options).write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return job


def run_jobs(jobs: dict[str, Job], argv: list[str] | None = None, module: str = "") -> None:
    parser = argparse.ArgumentParser(prog=f"python -m {module}")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder the job writes to")
    parser.add_argument("--store", help="existing store to merge into or to read from")
    parser.add_argument("--from-day", help="first day to report, yyyy-MM-dd")
    parser.add_argument("--to-day", help="last day to report, yyyy-MM-dd")
    parser.add_argument("--jdbc-url", help="database to publish to; without it, one in memory")
    parser.add_argument("--jdbc-table", help="table to overwrite there")
    parser.add_argument("--jdbc-driver", help="class name of the database driver")
    parser.add_argument("--wanted", help="tags that an audience must have, separated by commas")
    parser.add_argument("--unwanted", help="tags that an audience must not have")
    parser.add_argument("--advertiser", type=int, help="advertiser whose clicks count; all by default")
    parser.add_argument("--least-support", type=float, help="least share of users that must have both tags")
    parser.add_argument("--reach-days", type=int, help="number of days over which people are counted")
    parser.add_argument("--device-ids", help="device ids to erase, separated by commas")
    parser.add_argument("--day", help="day of the new events, or first day to predict, yyyy-MM-dd")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    options = {"store_dir": args.store, "advertiser": args.advertiser, "least_support": args.least_support,
               "reach_days": args.reach_days, "day": args.day, "jdbc_url": args.jdbc_url, "table": args.jdbc_table,
               "jdbc_properties": {"driver": args.jdbc_driver} if args.jdbc_driver else None,
               "days": (args.from_day, args.to_day) if args.from_day or args.to_day else None}
    options |= {name: tuple(filter(None, tags.split(","))) for name, tags in
                (("wanted", args.wanted), ("unwanted", args.unwanted),
                                             ("device_ids", args.device_ids)) if tags is not None}
    extra = {name: value for name, value in options.items() if value is not None}
    if unknown := extra.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no such option: {', '.join(sorted(unknown))}")
    spark: SparkSession = build_session(f"adsift-{args.job}", args.master)
    result = jobs[args.job](spark, args.input, args.output, **extra)
    print(f"{args.job}: {result.count()} rows written to {args.output}")
