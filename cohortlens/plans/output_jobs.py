"""Runs that store their results: the dated report table, CSV export, a
backfill over past run dates and the scoring-feature history.

Each writes whole partitions (or a whole folder), so rerunning a date, or
restarting after a stop, leaves exactly one copy of that date's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.plans.cohort_jobs import scoring_features
from cohortlens.plans.report import REPORT_COLUMNS, band_history_changes, risk_report
from cohortlens.session import scratch_dir, side_by_side
from cohortlens.sources.sinks import partition_path, path_exists, read_csv, read_partitioned, write_csv, write_partition
from cohortlens.spec import as_date

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sa_scholar_id", T.LongType()),
        T.StructField("scholar_grade", T.StringType()),
        T.StructField("school_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("commute", T.StringType()),
        T.StructField("new_scholar", T.BooleanType()),
        T.StructField("gender_female", T.BooleanType()),
        T.StructField("ell_status", T.BooleanType()),
        T.StructField("sped_status", T.BooleanType()),
        T.StructField("frpl_status", T.BooleanType()),
        T.StructField("tardy_percent", T.DoubleType()),
        T.StructField("absent_percent", T.DoubleType()),
        T.StructField("total_sus", T.LongType()),
        T.StructField("total_rep", T.LongType()),
        T.StructField("attrition_probability", T.DoubleType()),
        T.StructField("attrition_risk", T.StringType()),
        T.StructField("first_driver", T.StringType()),
        T.StructField("second_driver", T.StringType()),
        T.StructField("third_driver", T.StringType()),
        T.StructField("ds", T.StringType()),
    ]
)
assert tuple(REPORT_SCHEMA.fieldNames()) == REPORT_COLUMNS

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("sa_scholar_id", T.LongType()),
        T.StructField("last_sa_day", T.DateType()),
        T.StructField("new_scholar", T.BooleanType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("attrited", T.BooleanType()),
        T.StructField("gender_female", T.BooleanType()),
        T.StructField("ell_status", T.BooleanType()),
        T.StructField("sped_status", T.BooleanType()),
        T.StructField("frpl_status", T.BooleanType()),
        T.StructField("tardy_percent", T.DoubleType()),
        T.StructField("absent_percent", T.DoubleType()),
        T.StructField("total_days", T.LongType()),
        T.StructField("total_rep", T.LongType()),
        T.StructField("total_sus", T.LongType()),
        T.StructField("scholar_grade", T.StringType()),
        T.StructField("school_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("commute", T.IntegerType()),
    ]
)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: Spark leaves a _SUCCESS marker
    only when the job commits."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def run_report(spark: SparkSession, data_dir: str, table_path: str, run_date=None, write: bool = True) -> DataFrame:
    """Entry point of a daily run.

    The run date (default today) sets the scoring as-of date; training is as
    of 365 days earlier. With ``write`` the rows replace the run date's
    ``ds`` partition of the results table and the stored partition is
    returned; without it the rows are returned and nothing is written.
    """
    day = as_date(run_date)
    # A stored partition has no order, and sorting would build the features twice.
    report = risk_report(spark, data_dir, day, ordered=not write)
    if not write:
        return report
    write_partition(report, table_path, "ds", day.isoformat())
    return read_partitioned(spark, table_path, REPORT_SCHEMA).filter(F.col("ds") == day.isoformat())


DEFAULT_RUNS = (dt.date(2023, 11, 14), dt.date(2023, 11, 15), dt.date(2023, 11, 14))


def dated_report_partition(spark: SparkSession, data_dir: str, table_path: str | None = None, run_dates: Iterable = DEFAULT_RUNS) -> DataFrame:
    """The results table after a run for each run date in turn (a date run
    twice replaces its own partition)."""
    path = table_path or scratch_dir(spark, "risk-report")
    for day in run_dates:
        run_report(spark, data_dir, path, day)
    return read_partitioned(spark, path, REPORT_SCHEMA)


def report_csv_export(spark: SparkSession, data_dir: str, path: str | None = None, run_date=None) -> DataFrame:
    """Write the report as CSV files with a header line (replacing the
    folder) and return the rows read back with the report's types."""
    folder = path or scratch_dir(spark, "risk-report-csv")
    write_csv(risk_report(spark, data_dir, as_date(run_date, dt.date(2023, 11, 15))), folder)
    return read_csv(spark, folder, REPORT_SCHEMA)


BACKFILL_RUNS = (dt.date(2023, 9, 20), dt.date(2023, 10, 17), dt.date(2023, 11, 15))


def as_of_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None, run_dates: Iterable = BACKFILL_RUNS) -> DataFrame:
    """Recompute the report for past run dates, each with its own model, into
    the dated results table, several dates at a time. Dates whose partition is already
    committed are skipped, so a restarted backfill resumes where it stopped."""
    path = table_path or scratch_dir(spark, "risk-backfill")
    days = dict.fromkeys(map(as_date, run_dates))
    missing = [day for day in days if not committed(spark, partition_path(path, "ds", day.isoformat()))]
    side_by_side(spark, lambda day: run_report(spark, data_dir, path, day), missing)
    return read_partitioned(spark, path, REPORT_SCHEMA)


def risk_report_history_changes(spark: SparkSession, data_dir: str, table_path: str | None = None, run_dates: Iterable = BACKFILL_RUNS) -> DataFrame:
    """Per student, the run dates on which the stored risk band changed from
    their previous stored run, read from the dated results table after the
    backfill of ``run_dates`` (dates already stored are not recomputed)."""
    return band_history_changes(as_of_backfill(spark, data_dir, table_path, run_dates))


HISTORY_RUNS = (dt.date(2023, 11, 13), dt.date(2023, 11, 14), dt.date(2023, 11, 15), dt.date(2023, 11, 14))


def merge_feature_history(spark: SparkSession, data_dir: str, table_path: str, run_date) -> None:
    """Merge one day's scoring features into the history table keyed by
    (student, run date): the run date's rows are replaced as a whole, so
    students the run no longer produces disappear and other dates stay."""
    day = as_date(run_date)
    write_partition(scoring_features(spark, data_dir, day), table_path, "run_date", day.isoformat())


def feature_history_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None, run_dates: Iterable = HISTORY_RUNS) -> DataFrame:
    """The feature history table after merging each run date in turn."""
    path = table_path or scratch_dir(spark, "feature-history")
    for day in run_dates:
        merge_feature_history(spark, data_dir, path, day)
    return read_partitioned(spark, path, FEATURE_SCHEMA)
