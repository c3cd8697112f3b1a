"""Run one job from the command line and write its result as Parquet.

    python -m marquee QUERY DATA_DIR OUT_DIR
    python -m marquee --list

QUERY is a function of ``marquee.jobs`` taking (spark, data_dir).  The
session comes from ``spark-submit`` or the environment's defaults; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

import marquee.jobs as jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.query and args.data_dir and args.out_dir) or args.query not in job_names():
        parser.error("give QUERY DATA_DIR OUT_DIR, with QUERY one of --list")
    spark = SparkSession.builder.appName(f"marquee-{args.query}").getOrCreate()
    getattr(jobs, args.query)(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
