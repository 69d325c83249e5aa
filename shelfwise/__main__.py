"""Run one job over a data folder and write its result as Parquet.

    spark-submit --py-files shelfwise.zip shelfwise/__main__.py genres.genre_report /data/store /out/genre_report
    python -m shelfwise sales.genre_sales_revenue /data/store /out/genre_sales --mode overwrite

The job is named ``<module>.<function>`` inside ``shelfwise.plans``; every job
takes the session and the data folder and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    if not module_name or not function:
        raise SystemExit(f"name a job as <module>.<function>, for example genres.genre_report, not {name!r}")
    try:
        module = importlib.import_module(f"shelfwise.plans.{module_name}")
    except ModuleNotFoundError:
        raise SystemExit(f"no job module shelfwise.plans.{module_name}") from None
    job = getattr(module, function, None)
    if job is None or function.startswith("_") or not callable(job):
        raise SystemExit(f"no job {function!r} in shelfwise.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> inside shelfwise.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"shelfwise {args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
