"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files shiftmetrics.zip -m shiftmetrics daily_stats /data/in /data/out/daily
    python -m shiftmetrics --list
"""

from __future__ import annotations

import argparse
import inspect

from shiftmetrics import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shiftmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_stats")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not (args.folder and args.output):
        parser.error("give a job from --list, an input folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shiftmetrics-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
