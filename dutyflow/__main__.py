"""Command line: ``python -m dutyflow <job> --tables DIR --output DIR``.

Runs one of the jobs of :mod:`dutyflow.jobs` with the active (or a new) Spark session and prints
its preview. Use ``spark-submit`` options to choose the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dutyflow.jobs import JOBS, ORIGIN_JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dutyflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="folder to write the results to")
    parser.add_argument("--origin", default="CHN", help="origin code to look for (import-report, origin-matches)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"dutyflow-{args.job}").getOrCreate()
    extra = {"origin": args.origin} if args.job in ORIGIN_JOBS else {}
    JOBS[args.job](spark, args.tables, args.output, **extra).show(truncate=False)


if __name__ == "__main__":
    main()
