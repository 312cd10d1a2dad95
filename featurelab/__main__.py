"""Run one job from the command line and write its result as Parquet.

    python -m featurelab JOB TABLES_DIR OUT_PATH [--master local[*]] [--overwrite]
    python -m featurelab --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from featurelab.plans import classify, observations, people, ratings, text

_MODULES = [text, observations, people, ratings, classify]


def available_jobs() -> dict:
    """Every plan function taking ``(spark, tables_dir)``, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_optional:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m featurelab", description="Run a featurelab job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit when launched by spark-submit")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir or not args.out_path:
        parser.error("give a job name (see --list), a tables folder and an output path")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"featurelab-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
