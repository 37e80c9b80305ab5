"""Calendar coverage on hand-made status rows (made up for the tests), written
as Parquet beside a copy of the test calendar, checked against expected
counts and the reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb

from cohortlens.plans.audit_jobs import calendar_coverage
from cohortlens.plans.reference_sql import reference_sql
from cohortlens.sources.tables import SCHEMAS, read_table
from conftest import data_dir
from helpers import status_row

D = dt.date


def test_rows_outside_the_grade_windows(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="coverage-", dir=work_dir)
    # Training-year windows of the test calendar: grade 3 from 2022-08-15 to 2023-06-16, K ('0') from 2022-08-15.
    status = [
        status_row(1, D(2022, 8, 15), grade="3", school="A"),  # first day: inside
        status_row(1, D(2022, 8, 12), grade="3", school="A"),  # before the first day
        status_row(1, D(2023, 6, 20), grade="3", school="A"),  # after the last day
        status_row(2, D(2022, 8, 12), grade="K", school="A"),  # before grade 0's first day
        status_row(2, D(2022, 9, 1), grade="PK", school="A"),  # no calendar row
        status_row(2, D(2022, 9, 1), grade=None, school="A"),  # no grade
        status_row(3, D(2022, 9, 1), grade="3", school="A", status="N/A"),  # not countable
        status_row(3, D(2022, 9, 2), grade="3", school="A", status=None),  # not countable
        status_row(3, D(2022, 9, 1), grade="3", school="B", year=None),  # no year
        status_row(3, D(2022, 9, 1), grade="3", school=None),  # null school is a group
        status_row(3, D(2022, 9, 1), grade="3", school=None, status="X"),  # other codes count
    ]
    spark.createDataFrame(status, SCHEMAS["daily_status"]).write.parquet(os.path.join(folder, "daily_status.parquet"))
    read_table(spark, data_dir("sf0.001"), "school_calendar").write.parquet(os.path.join(folder, "school_calendar.parquet"))

    got = {(r.school_yr, r.school_cd): tuple(r)[2:] for r in calendar_coverage(spark, folder).collect()}
    assert got == {
        ("2022-2023", "A"): (6, 2, 2, 1, 5, D(2022, 8, 12), D(2023, 6, 20)),
        (None, "B"): (1, 1, 0, 0, 1, D(2022, 9, 1), D(2022, 9, 1)),
        ("2022-2023", None): (2, 0, 0, 0, 0, D(2022, 9, 1), D(2022, 9, 1)),
    }

    con = duckdb.connect()
    for t in ("daily_status", "school_calendar"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = {(r[0], r[1]): tuple(r[2:]) for r in con.execute(reference_sql("calendar_coverage")).fetchall()}
    assert got == want
