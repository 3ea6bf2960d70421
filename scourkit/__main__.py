"""Run a job from the command line.

    python -m scourkit list
    python -m scourkit run postings_report_fold --tables /data/exports --out /data/reports/fold
    python -m scourkit run season_top_words --tables /data/exports --show 20

``--tables`` is a folder with one Parquet file per source table. With
``--out`` the result is written (Parquet by default, replacing the folder);
with ``--show`` the first rows are printed. The Spark session comes from
``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scourkit.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scourkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one Parquet file per table")
    run.add_argument("--out", help="write the result to this folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m scourkit list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"scourkit {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
