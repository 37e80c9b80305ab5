"""Plan shape: no cartesian products, no Python in the feature build, date
filters at the scan, and the fixed-size calendar broadcast."""

from __future__ import annotations

from cohortlens.plans import audit_jobs, output_jobs
from cohortlens.plans.features import build_features
from cohortlens.plans.students import status_periods
from cohortlens.sources.tables import SCHEMAS, load_sources, read_table
from cohortlens.spec import SCORING
from cohortlens.streaming.status_jobs import nightly_versions
from conftest import data_dir
from helpers import D, status_row


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_feature_plan_shape(spark):
    f = build_features(load_sources(spark, data_dir("sf0.001")), SCORING)
    text = plan_text(f)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "LessThanOrEqual(date_key,2023-11-15)" in text and "GreaterThanOrEqual(date_key,2023-08-07)" in text
    assert "BroadcastHashJoin" in text


def test_feature_plan_reads_the_status_slice_once(spark):
    f = build_features(load_sources(spark, data_dir("sf0.001")), SCORING)
    scans = [line for line in plan_text(f).splitlines() if "FileScan" in line and "daily_status" in line]
    assert len(scans) == 1


def test_feature_scan_reads_only_needed_columns(spark):
    f = build_features(load_sources(spark, data_dir("sf0.001")), SCORING)
    text = plan_text(f)
    status_scans = [line for line in text.splitlines() if "daily_status" in line and "ReadSchema" in line]
    assert status_scans
    for line in status_scans:
        assert "loaded_at" not in line and "school_yr" not in line


def test_status_periods_are_ordered_once_and_counted_by_hash(spark):
    text = plan_text(status_periods(read_table(spark, data_dir("sf0.001"), "daily_status")))
    assert text.count("Exchange") == 1
    after_the_days = text[: text.index("Generate")]
    assert "HashAggregate" in after_the_days and "Sort" not in after_the_days


def test_orphans_are_found_without_joins_or_sorts(spark):
    text = plan_text(audit_jobs.orphan_references(spark, data_dir("sf0.001")))
    assert "Join" not in text and "Sort" not in text


def test_nights_are_dealt_out_once(spark):
    text = plan_text(nightly_versions(read_table(spark, data_dir("sf0.001"), "daily_status")))
    assert text.count("Exchange") == 1 and text.count(" Sort [") == 1


def test_newest_versions_are_dealt_out_once_by_date(spark):
    text = plan_text(audit_jobs.latest_by_date(read_table(spark, data_dir("sf0.001"), "daily_status")))
    assert text.count("Exchange") == 1 and "hashpartitioning(date_key" in text and "Sort [date_key" in text


def test_checked_rows_are_written_with_all_reasons_open(spark, work_dir, monkeypatch):
    name, seen, opened = "spark.sql.maxConcurrentOutputFileWriters", [], audit_jobs.open_partitions
    before = spark.conf.get(name)

    def spy(session, count):
        seen.append(count)
        return opened(session, count)

    monkeypatch.setattr(audit_jobs, "open_partitions", spy)
    day = D(2022, 9, 1)
    rows = [status_row(1, day), status_row(None, day), status_row(1, None), status_row(1, day, grade="PK"), status_row(1, day, status="?"), status_row(1, day, status="A", excused="?")]
    written = audit_jobs.validate_status(spark.createDataFrame(rows, SCHEMAS["daily_status"]), f"{work_dir}/all-reasons")
    assert sorted(row.reason for row in written.collect()) == sorted(audit_jobs.REASONS)
    assert seen == [len(audit_jobs.REASONS)] and spark.conf.get(name) == before


def test_stored_reports_are_not_sorted(spark, work_dir, monkeypatch):
    asked = []

    def report(session, data, day, ordered=True):
        asked.append(ordered)
        return session.createDataFrame([], output_jobs.REPORT_SCHEMA)

    monkeypatch.setattr(output_jobs, "risk_report", report)
    output_jobs.run_report(spark, "", f"{work_dir}/unsorted", D(2023, 11, 15))
    output_jobs.run_report(spark, "", "", D(2023, 11, 15), write=False)
    assert asked == [False, True]
