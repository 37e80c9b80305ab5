"""Rows without a date, student, load time or incident id, which upserts, audits and counts must neither lose nor mix up."""

from __future__ import annotations

import datetime as dt

from cohortlens.plans.audit_jobs import school_changes, status_duplicate_audit, upsert_status_versions
from cohortlens.plans.features import point_in_time
from cohortlens.session import scratch_dir
from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming.jobs import streaming_incident_counts
from conftest import data_dir
from helpers import D, make_sources, status_row

DAY = D(2022, 9, 5)


def stored(spark, name, rows, folder=None):
    """A folder of tables with one of them, for jobs that read one."""
    folder = folder or scratch_dir(spark, "tables")
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_merge_keeps_stored_rows_without_a_date(spark):
    path = scratch_dir(spark, "clean")

    def merge(rows, exists):
        return upsert_status_versions(spark.createDataFrame(rows, SCHEMAS["daily_status"]), path, exists)

    merge([status_row(1, None), status_row(2, None), status_row(2, DAY)], False)
    merged = merge([status_row(3, None)], True)
    assert sorted((r.sa_scholar_id, r.date_key) for r in merged.collect() if r.date_key is None) == [(1, None), (2, None), (3, None)]
    assert merged.count() == 4


def test_repeated_rows_without_student_or_date_are_audited(spark):
    rows = [status_row(None, DAY), status_row(None, DAY, status="T"), status_row(1, None), status_row(1, None), status_row(1, DAY)]
    found = {(r.sa_scholar_id, r.date_key): (r.row_count, r.distinct_statuses, r.exact_repeats) for r in status_duplicate_audit(spark, stored(spark, "daily_status", rows)).collect()}
    assert found == {(None, DAY): (2, 2, 0), (1, None): (2, 1, 1)}


def test_a_row_without_a_date_is_neither_first_nor_last_school(spark):
    rows = [status_row(1, None, school="A"), status_row(1, DAY, school="B"), status_row(1, D(2022, 9, 6), school="C")]
    found = school_changes(spark, stored(spark, "daily_status", rows)).first()
    assert (found.schools, found.first_school, found.last_school) == (3, "B", "C")


def test_rows_without_a_load_time_were_known_all_along(spark):
    rows = [status_row(1, DAY, loaded=None), status_row(2, DAY, loaded=dt.datetime(2022, 9, 5, 23, 59)), status_row(3, DAY, loaded=dt.datetime(2022, 9, 6))]
    known = point_in_time(make_sources(spark, data_dir("sf0.001"), status=rows), DAY)
    assert sorted(r.sa_scholar_id for r in known.daily_status.collect()) == [1, 2]


def test_one_incident_id_counts_once_per_student_and_kind(spark):
    at = dt.datetime(2022, 9, 5, 10)
    rows = [(7, 1, "REPRIMAND - VERBAL", at), (7, 1, "REPRIMAND - VERBAL", at), (7, 1, "SUSPENSION - IN SCHOOL", at),
            (7, 2, "REPRIMAND - VERBAL", at), (None, 2, "REPRIMAND - VERBAL", at), (None, 3, "SUSPENSION - IN SCHOOL", at)]
    found = {tuple(r) for r in streaming_incident_counts(spark, stored(spark, "incidents", rows)).collect()}
    assert found == {(1, 1, 1), (2, 1, 0), (3, 0, 0)}
