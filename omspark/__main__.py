"""Run one job from the command line.

    python -m omspark <job> <source_dir> [--show N] [--output PATH] [--format parquet]

``job`` is any job in :mod:`omspark.jobs` (``python -m omspark --list`` shows
them). The result is shown, or written to ``--output`` in the given format.
The Spark session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from omspark import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m omspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    table = available_jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.source_dir:
        parser.error(f"unknown job or missing source_dir: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"omspark-{args.job}").getOrCreate()
    result = table[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
