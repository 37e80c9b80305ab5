"""Command line: run the daily risk report or any job of the catalog.

    python -m cohortlens.cli report --data DIR --table PATH [--run-date YYYY-MM-DD] [--no-write]
    python -m cohortlens.cli job NAME --data DIR [--out PATH]
    python -m cohortlens.cli list

On a cluster, submit it with spark-submit and set spark.checkpoint.dir to a
shared folder; without a cluster it starts a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import catalog
from cohortlens.plans.output_jobs import run_report
from cohortlens.session import local_session


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return local_session()


def print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated under a header, fetching one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="score today's cohort and store the run date's report partition")
    rep.add_argument("--data", required=True, help="folder holding the source tables")
    rep.add_argument("--table", required=True, help="results table, partitioned by ds")
    rep.add_argument("--run-date", default=None, help="run date, default today")
    rep.add_argument("--no-write", action="store_true", help="print the rows instead of writing them")
    job = sub.add_parser("job", help="run one job of the catalog")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", default=None, help="write the result as Parquet here instead of printing it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(catalog()):
            print(name)
        return 0
    spark = _session()
    if args.command == "report":
        df = run_report(spark, args.data, args.table, args.run_date, write=not args.no_write)
        if args.no_write:
            print_rows(df)
        else:
            print(f"{df.count()} rows stored for ds={df.select('ds').first()[0] if df.take(1) else args.run_date}")
        return 0
    jobs = catalog()
    if args.name not in jobs:
        print(f"unknown job {args.name}; see 'list'", file=sys.stderr)
        return 2
    df = jobs[args.name](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        print_rows(df)
    return 0


if __name__ == "__main__":
    sys.exit(main())
