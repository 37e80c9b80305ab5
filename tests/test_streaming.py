"""Streaming jobs fed in arrival order, stopped and resumed: the final tables
equal the batch results, with nothing lost or counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens.plans.summary_jobs import attendance_code_counts
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs as S
from conftest import data_dir


def append_chunk(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_attendance_counts_resume_without_double_counting(spark, work_dir):
    src = f"{work_dir}/stream-src-status"
    folder = f"{src}/daily_status.parquet"
    status = read_table(spark, data_dir("sf0.001"), "daily_status")
    cuts = ["2022-12-01", "2023-06-01"]
    ts = F.col("loaded_at")
    chunks = [status.filter(ts < cuts[0]), status.filter((ts >= cuts[0]) & (ts < cuts[1])), status.filter(ts >= cuts[1])]
    base = f"{work_dir}/stream-attendance"
    append_chunk(chunks[0], folder)
    first = S.streaming_attendance_counts(spark, src, base, max_files_per_trigger=1)
    assert first.count() > 0
    append_chunk(chunks[1], folder)
    append_chunk(chunks[2], folder)
    S.streaming_attendance_counts(spark, src, base, max_files_per_trigger=1)
    final = S.streaming_attendance_counts(spark, src, base)  # nothing new: unchanged
    expected = S.attendance_count_updates(status).select(*S.ATTENDANCE_COLUMNS)
    assert sorted(final.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_school_days_update_when_late_rows_arrive(spark, work_dir):
    src = f"{work_dir}/stream-src-days"
    folder = f"{src}/daily_status.parquet"
    status = read_table(spark, data_dir("sf0.001"), "daily_status")
    late = F.datediff(F.to_date("loaded_at"), F.col("date_key")) > 0
    append_chunk(status.filter(~late), folder)
    base = f"{work_dir}/stream-days"
    S.streaming_school_daily_attendance(spark, src, base)
    append_chunk(status.filter(late), folder)
    final = S.streaming_school_daily_attendance(spark, src, base)
    expected = attendance_code_counts(status, ["date_key", "school_cd"]).select(*S.SCHOOL_DAY_COLUMNS)
    assert sorted(final.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_incident_copies_count_once_across_batches(spark, work_dir):
    src = f"{work_dir}/stream-src-incidents"
    folder = f"{src}/incidents.parquet"
    inc = read_table(spark, data_dir("sf0.001"), "incidents")
    append_chunk(inc, folder)
    base = f"{work_dir}/stream-incidents"
    S.streaming_incident_counts(spark, src, base)
    append_chunk(inc, folder)  # every incident arrives a second time
    final = S.streaming_incident_counts(spark, src, base)
    name = F.col("incidenttype_nm")
    rep, sus = name.startswith("REPRIMAND"), name.startswith("SUSPENSION")
    expected = inc.filter(rep | sus).groupBy(F.col("idnumber").alias("sa_scholar_id")).agg(
        F.countDistinct(F.when(rep, F.col("incident_id"))).alias("reprimands"),
        F.countDistinct(F.when(sus, F.col("incident_id"))).alias("suspensions"),
    )
    assert sorted(final.collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert os.path.isdir(f"{base}/checkpoint")


def test_exit_table_matches_any_arrival_order(spark, work_dir):
    src = f"{work_dir}/stream-src-exits"
    folder = f"{src}/exits.parquet"
    exits = read_table(spark, data_dir("odd"), "exits")
    for part in exits.orderBy(F.col("recorded_at").desc()).randomSplit([0.5, 0.5], seed=3):
        append_chunk(part, folder)
    final = S.streaming_latest_exit(spark, src, f"{work_dir}/stream-exits", max_files_per_trigger=1)
    expected = S.exit_updates(exits)
    assert sorted(final.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_reading_takes_the_newest_snapshot_and_later_batches_only(spark, work_dir, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 3)
    src = f"{work_dir}/stream-src-snapshots"
    folder = f"{src}/exits.parquet"
    exits = read_table(spark, data_dir("odd"), "exits")
    base = f"{work_dir}/stream-snapshots"
    paths = S.StreamPaths(base)
    expected = sorted(S.exit_updates(exits).collect(), key=repr)
    for part in exits.randomSplit([1.0] * 5, seed=4):
        append_chunk(part, folder)
    S.streaming_latest_exit(spark, src, base, max_files_per_trigger=1)
    append_chunk(exits, folder)  # all rows a second time, after a stop
    final = S.streaming_latest_exit(spark, src, base, max_files_per_trigger=1)
    assert sorted(final.collect(), key=repr) == expected
    assert S.last_batch(spark, paths) == 5
    append_chunk(exits.limit(1), folder)
    again = S.streaming_latest_exit(spark, src, base)
    assert sorted(again.collect(), key=repr) == expected
    read = {path.split("stream-snapshots/")[1].rsplit("/", 1)[0] for path in again.inputFiles()}
    assert read == {"snapshots/batch_id=5", "table/batch_id=6"}


def test_last_batch_is_found_at_every_length(spark, work_dir):
    paths = S.StreamPaths(f"{work_dir}/stream-lengths")
    for n in range(9):
        os.makedirs(paths.batch(n))
        assert S.last_batch(spark, paths) == n
