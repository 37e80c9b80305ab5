"""Status periods and the reasons for missing scores, on made-up students."""

from __future__ import annotations

import datetime as dt

from cohortlens.plans import students
from cohortlens.sources.tables import SCHEMAS
from helpers import D, LOADED, profile_row, status_row

LATER = LOADED + dt.timedelta(days=1)


def periods(spark, rows, attribute):
    found = students.status_periods(spark.createDataFrame(rows, SCHEMAS["daily_status"])).where(f"attribute = '{attribute}'")
    return sorted((r.sa_scholar_id, r.value, r.valid_from.day, r.valid_to.day, r.days) for r in found.collect())


def test_periods_end_only_where_the_value_changes(spark):
    days = [(1, "S1"), (2, None), (5, "S1"), (6, "S2"), (9, "S1")]
    rows = [status_row(1, D(2022, 9, day), school=school) for day, school in days]
    assert periods(spark, rows * 2, "school_cd") == [(1, "S1", 1, 5, 2), (1, "S1", 9, 9, 1), (1, "S2", 6, 6, 1)]
    assert periods(spark, rows, "frpl_status") == [(1, "true", 1, 9, 5)]


def test_last_loaded_value_of_a_day_counts_then_the_smallest(spark):
    day = D(2022, 9, 1)
    rows = [status_row(1, day, grade="1"), status_row(1, day, grade="3", loaded=LATER), status_row(1, day, grade="2", loaded=LATER)]
    rows.append(status_row(1, day, grade=None, loaded=LATER + dt.timedelta(days=1)))
    assert periods(spark, rows, "scholar_grade") == [(1, "2", 1, 1, 1)]


def test_no_rows_give_an_empty_history(spark, work_dir):
    folder = f"{work_dir}/no-status"
    spark.createDataFrame([], SCHEMAS["daily_status"]).write.parquet(f"{folder}/daily_status.parquet")
    assert students.student_status_history(spark, folder).count() == 0


def test_every_reason_for_a_missing_score(spark, work_dir):
    start, as_of, end = D(2023, 8, 14), D(2023, 11, 15), D(2024, 6, 14)
    usual = dict(year="2023-2024")
    rows = [status_row(sid, day, **usual) for sid in (1, 2, 3, 4, 7, 8) for day in (D(2023, 9, 5), as_of)]
    rows += [status_row(5, D(2023, 9, 5), status="T", **usual)]
    rows += [status_row(6, day, grade="9", **usual) for day in (D(2023, 9, 5), as_of)]
    # Grade 5 starts in September: the only countable day of student 9 is before it.
    rows += [status_row(9, D(2023, 8, 20), grade="5", status="A", **usual), status_row(9, as_of, grade="5", status="N/A", **usual)]
    rows += [status_row(10, as_of, status="N/A", **usual)]
    profiles = [profile_row(sid) for sid in (1, 5, 6, 7, 8, 9, 10)] + [profile_row(3, pre="Yes"), profile_row(4, last=D(2023, 10, 1)), profile_row(4, pre="Yes")]
    tables = {
        "daily_status": rows * 2,
        "profiles": profiles,
        "exits": [(7, D(2023, 8, 16), "2023-2024", None, LOADED)],
        "school_calendar": [("2023-2024", "3", start, end), ("2023-2024", "5", D(2023, 9, 4), end)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{work_dir}/reasons/{name}.parquet")
    found = {r.sa_scholar_id: (r.reason, r.last_attended_day) for r in students.missing_from_report(spark, f"{work_dir}/reasons").collect()}
    assert found == {
        2: ("no_profile", as_of),
        3: ("preregistered", as_of),
        4: ("roster_departed", as_of),
        5: ("no_status_on_date", D(2023, 9, 5)),
        6: ("no_calendar", as_of),
        7: ("early_leaver", as_of),
        9: ("no_countable_day", None),
    }
