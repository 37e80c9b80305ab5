"""Writers and stored runs: partition replacement, CSV round trips, resumable
backfill and the feature history."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import functions as F

from cohortlens.plans import output_jobs as O
from cohortlens.plans.cohort_jobs import scoring_features
from cohortlens.sources.sinks import read_csv, read_partitioned, write_csv, write_partition
from conftest import data_dir

# Made-up report rows with awkward text: commas, quotes, line breaks,
# non-ASCII letters, empty text and nulls.
AWKWARD = ["1 Main St, Apt 2", 'The "Annex"', "line one\nline two", "Vĩnh Phúc Street", "", None, "  padded  "]


def report_rows(spark, ds, n=len(AWKWARD), prob=0.5):
    rows = []
    for i in range(n):
        rows.append((1000 + i, "K", "S1", AWKWARD[i % len(AWKWARD)], ">60 min", True, False, None, False, True, 0.25, 0.1,
                     0, 1, prob + i / 100, "40-60%", "absent_percent", "commute", "school_name", ds))
    return spark.createDataFrame(rows, O.REPORT_SCHEMA)


def test_partition_rewrite_replaces_only_its_date(spark, work_dir):
    path = f"{work_dir}/report-table"
    write_partition(report_rows(spark, "2023-11-14"), path, "ds", "2023-11-14")
    write_partition(report_rows(spark, "2023-11-15"), path, "ds", "2023-11-15")
    write_partition(report_rows(spark, "2023-11-14", n=3, prob=0.1), path, "ds", "2023-11-14")
    table = read_partitioned(spark, path, O.REPORT_SCHEMA)
    counts = {r.ds: r["count"] for r in table.groupBy("ds").count().collect()}
    assert counts == {"2023-11-14": 3, "2023-11-15": len(AWKWARD)}
    assert table.columns == O.REPORT_SCHEMA.fieldNames()
    write_partition(report_rows(spark, "2023-11-14").limit(0), path, "ds", "2023-11-14")
    assert read_partitioned(spark, path, O.REPORT_SCHEMA).filter(F.col("ds") == "2023-11-14").count() == 0
    assert O.committed(spark, f"{path}/ds=2023-11-15") and not O.committed(spark, f"{path}/ds=2023-01-01")


def test_csv_round_trip_keeps_awkward_text(spark, work_dir):
    df = report_rows(spark, "2023-11-15")
    path = f"{work_dir}/report-csv"
    write_csv(df, path)
    write_csv(df, path)  # a rerun replaces the folder's contents
    back = read_csv(spark, path, O.REPORT_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    first_line = spark.read.text(path).filter(F.col("value").startswith("sa_scholar_id")).first().value
    assert first_line.split(",") == O.REPORT_SCHEMA.fieldNames()


def test_feature_history_merge_is_idempotent(spark, work_dir):
    path = f"{work_dir}/history"
    folder = data_dir("sf0.001")
    days = [dt.date(2023, 11, 14), dt.date(2023, 11, 15)]
    for day in days + [days[0]]:
        O.merge_feature_history(spark, folder, path, day)
    table = read_partitioned(spark, path, O.FEATURE_SCHEMA)
    expected = scoring_features(spark, folder, days[0]).unionByName(scoring_features(spark, folder, days[1]))
    assert sorted(table.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_backfill_runs_dates_at_the_same_time(spark, work_dir, monkeypatch):
    both, path = threading.Barrier(2, timeout=60), f"{work_dir}/backfill-both"

    def report(spark, data_dir, table_path, day):
        both.wait()
        O.write_partition(spark.createDataFrame([], O.REPORT_SCHEMA), table_path, "ds", day.isoformat())

    monkeypatch.setattr(O, "run_report", report)
    days = [dt.date(2023, 11, 14), dt.date(2023, 11, 15), dt.date(2023, 11, 14)]
    assert O.as_of_backfill(spark, "unused", path, days).count() == 0
    assert all(O.committed(spark, f"{path}/ds={day}") for day in days)


def test_backfill_resumes_with_dates_not_yet_written(spark, work_dir, monkeypatch):
    path = f"{work_dir}/backfill"
    calls = []

    def fake_run(spark_, data_dir_, table_path, run_date=None, write=True):
        calls.append(run_date)
        write_partition(report_rows(spark_, run_date.isoformat(), n=2), table_path, "ds", run_date.isoformat())

    monkeypatch.setattr(O, "run_report", fake_run)
    d1, d2 = dt.date(2023, 9, 20), dt.date(2023, 10, 17)
    O.as_of_backfill(spark, data_dir("sf0.001"), path, [d1])
    out = O.as_of_backfill(spark, data_dir("sf0.001"), path, [d1, d2])
    assert calls == [d1, d2]
    assert {r.ds for r in out.select("ds").distinct().collect()} == {"2023-09-20", "2023-10-17"}


def test_dated_report_partition_end_to_end(spark, work_dir):
    from cohortlens.plans.report import risk_report

    folder = data_dir("sf0.001")
    runs = [dt.date(2023, 11, 14), dt.date(2023, 11, 15), dt.date(2023, 11, 14)]
    table = O.dated_report_partition(spark, folder, f"{work_dir}/dated", runs)
    assert {r.ds for r in table.select("ds").distinct().collect()} == {"2023-11-14", "2023-11-15"}
    assert table.groupBy("sa_scholar_id", "ds").count().filter("count > 1").count() == 0
    fresh = risk_report(spark, folder, dt.date(2023, 11, 15)).drop("attrition_probability", "attrition_risk", "first_driver", "second_driver", "third_driver")
    stored = table.filter(F.col("ds") == "2023-11-15").select(*fresh.columns)
    assert sorted(stored.collect(), key=repr) == sorted(fresh.collect(), key=repr)
