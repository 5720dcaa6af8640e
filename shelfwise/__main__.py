"""Run one job from the command line:

    python -m shelfwise annual_profit /data/retail --output /data/reports/annual_profit

or on a cluster, with the package zipped onto the executors' path:

    spark-submit --py-files shelfwise.zip shelfwise/__main__.py annual_profit /data/retail --output ...

The job reads the raw tables at the location; its result is written as Parquet
to ``--output`` (replacing what is there) or, without it, shown on the console.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfwise.plans import jobs
from shelfwise.plans.session import apply_cluster_settings


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run one shelfwise job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("location", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --output")
    parser.add_argument("--cluster-settings", action="store_true",
                        help="apply the large-cluster session settings the session was not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    if args.cluster_settings:
        apply_cluster_settings(spark)
    result = getattr(jobs, args.job)(spark, args.location)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
