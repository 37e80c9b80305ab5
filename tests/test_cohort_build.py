"""The cohort and feature build on small hand-made tables (made up for the
tests), one student per edge case, with the training calendar and an as-of
date of 2022-11-15 unless stated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.features import FEATURE_COLUMNS, CohortBuild
from cohortlens.spec import SCORING, TRAINING
from conftest import data_dir
from helpers import D, make_sources, profile_row, status_row

AS_OF = TRAINING.as_of


@pytest.fixture(scope="module")
def cal_dir():
    return data_dir("sf0.001")


def days(sid, start, n, **kw):
    return [status_row(sid, start + dt.timedelta(days=i), **kw) for i in range(n)]


def rows_by_id(df, key="sa_scholar_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_enrollment_rules(spark, cal_dir):
    status = [status_row(i, AS_OF) for i in range(1, 8)] + [status_row(8, AS_OF - dt.timedelta(days=1))]
    profiles = [
        profile_row(1, last=D(2022, 11, 15)),  # gone on the as-of date: out
        profile_row(2, last=D(2022, 11, 16)),  # in
        profile_row(3, last=None),  # in
        profile_row(4, pre="Yes"),  # preregistered: out
        profile_row(5, pre=None),  # unknown: out
        profile_row(6, pre=" No"),  # not exactly 'No': out
        profile_row(8),  # no status row on the as-of date: out
    ]
    src = make_sources(spark, cal_dir, status=status, profiles=profiles)
    got = {r.sa_scholar_id for r in CohortBuild(src, TRAINING).cohort.collect()}
    assert got == {2, 3}


def test_window_bounds_and_status_filter(spark, cal_dir):
    status = [
        status_row(1, D(2022, 8, 16), grade="1"),
        status_row(1, D(2022, 8, 17), grade="1"),
        status_row(1, AS_OF, grade="1"),
        status_row(1, D(2022, 11, 16), grade="1"),
        status_row(1, D(2022, 9, 1), grade="1", status=None),
        status_row(1, D(2022, 9, 2), grade="1", status="N/A"),
        status_row(2, AS_OF, grade="PK"),
    ]
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(1), profile_row(2)])
    b = CohortBuild(src, TRAINING)
    win = b.window_days.collect()
    assert sorted(r.date_key for r in win) == [D(2022, 8, 17), AS_OF]
    pairs = rows_by_id(b.pairs)
    assert pairs[2]["start_date"] is None and pairs[2]["scholar_grade"] == "PK"


def test_counts_and_rates(spark, cal_dir):
    start = D(2022, 9, 1)
    codes = [("P", "False")] * 6 + [("T", "False")] * 2 + [("A", "False"), ("A", "True"), ("A", None), ("X", "False"), ("N/A", "False")]
    status = [status_row(1, start + dt.timedelta(days=i), status=s, excused=e) for i, (s, e) in enumerate(codes)]
    status += [status_row(1, AS_OF)]  # enrolled on the as-of date: one more P
    status += [status_row(2, D(2022, 9, 1), status="X"), status_row(2, AS_OF, status="X")]
    status += [status_row(3, D(2022, 9, 1), status="T"), status_row(3, D(2022, 9, 2)), status_row(3, AS_OF)]
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(i) for i in (1, 2, 3)])
    r = rows_by_id(CohortBuild(src, TRAINING).rates)
    assert (r[1]["present_days"], r[1]["tardy_days"], r[1]["absent_days"], r[1]["excused_absent_days"], r[1]["total_days"]) == (7, 2, 1, 1, 11)
    assert r[1]["tardy_percent"] == round(2 / 9, 4) and r[1]["absent_percent"] == round(1 / 11, 4)
    assert (r[2]["total_days"], r[2]["tardy_percent"], r[2]["absent_percent"]) == (0, 0.0, 0.0)
    assert r[3]["tardy_percent"] == 0.3333


def test_latest_status_ignores_later_not_applicable(spark, cal_dir):
    status = [status_row(1, D(2022, 11, 14), school="A"), status_row(1, AS_OF, school="B", status="N/A")]
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(1)])
    assert CohortBuild(src, TRAINING).latest_status.first().school_cd == "A"


def test_latest_status_ties_prefer_smallest_with_nulls_last(spark, cal_dir):
    status = [status_row(1, AS_OF, school=None), status_row(1, AS_OF, school="B"), status_row(1, AS_OF, school="A", ell=True),
              status_row(1, AS_OF, school="A", ell=None), status_row(1, AS_OF, school="A", ell=False)]
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(1)])
    r = CohortBuild(src, TRAINING).latest_status.first()
    assert (r.school_cd, r.ell_status) == ("A", False)


def test_latest_exit_undated_record_wins(spark, cal_dir):
    exits = [(1, D(2023, 1, 10), "2022-2023"), (1, D(2023, 3, 1), "2022-2023"),
             (2, D(2023, 1, 10), "2022-2023"), (2, None, "2022-2023"), (2, D(2023, 3, 1), "2022-2023"),
             (3, D(2023, 1, 10), None), (3, D(2023, 2, 10), "2023-2024")]
    src = make_sources(spark, cal_dir, exits=exits)
    got = rows_by_id(CohortBuild(src, TRAINING).exits)
    assert got[1]["last_sa_day"] == D(2023, 3, 1) and got[2]["last_sa_day"] is None and 3 not in got


def test_latest_enrollment_and_first_address(spark, cal_dir):
    enr = [(1, "2022-2023", "New", D(2022, 9, 1)), (1, "2022-2023", "Returning", D(2023, 2, 1)),
           (2, "2022-2023", "RETURNING", D(2022, 9, 1)), (2, "2022-2023", "New", D(2022, 9, 1)), (2, "2022-2023", "new", D(2022, 9, 1)),
           (3, "2022-2023", "Returning", D(2022, 9, 1)), (3, "2022-2023", None, None)]
    contacts = [(1, "9 Oak"), (1, "10 Elm"), (1, None), (2, None), (3, "  9 Elm"), (3, "10 Elm"), (4, "ALDER"), (4, "Alder")]
    src = make_sources(spark, cal_dir, enrollments=enr, contacts=contacts)
    b = CohortBuild(src, TRAINING)
    e = rows_by_id(b.enrollment)
    assert (e[1]["new_v_returning"], e[2]["new_v_returning"], e[3]["new_v_returning"]) == ("Returning", "New", None)
    a = rows_by_id(b.addresses)
    assert (a[1]["address"], a[2]["address"], a[3]["address"], a[4]["address"]) == ("10 Elm", None, "  9 Elm", "ALDER")


def test_collapse_keeps_earliest_start_and_counts_candidates(spark, cal_dir):
    status = [status_row(1, AS_OF, grade="1"), status_row(1, AS_OF, grade="3"), status_row(1, D(2022, 10, 3), grade="3")]
    profiles = [profile_row(1, gender="Female"), profile_row(1, gender="Male")]
    commutes = [(1, "700", ""), (1, "", "100"), (1, "", "")]
    src = make_sources(spark, cal_dir, status=status, profiles=profiles, commutes=commutes)
    b = CohortBuild(src, TRAINING)
    c = b.collapse.first()
    assert (c.candidates, c.scholar_grade, c.commute, c.gender_female) == (12, "3", 1, False)
    f = b.features.first()
    assert (f.scholar_grade, f.commute, f.gender_female, f.start_date) == ("3", 1, False, D(2022, 8, 15))


def test_early_leavers_are_dropped(spark, cal_dir):
    status = [status_row(1, AS_OF), status_row(2, AS_OF)]
    exits = [(1, D(2022, 8, 21), "2022-2023"), (2, D(2022, 8, 22), "2022-2023")]
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(1), profile_row(2)], exits=exits)
    b = CohortBuild(src, TRAINING)
    assert [r.sa_scholar_id for r in b.early_leavers.collect()] == [1]
    assert [r.sa_scholar_id for r in b.features.collect()] == [2]


def test_incident_windows_in_scoring_year(spark, cal_dir):
    incidents = [
        (1, 1, "REPRIMAND - VERBAL", dt.datetime(2023, 8, 7, 9, 0)),
        (2, 1, "SUSPENSION - DAY", dt.datetime(2023, 8, 7, 9, 0)),
        (3, 2, "SUSPENSION - DAY", dt.datetime(2023, 11, 15, 23, 59)),
        (4, 2, "Reprimand - Verbal", dt.datetime(2023, 9, 1, 9, 0)),
        (5, 2, " SUSPENSION - OUT OF SCHOOL", dt.datetime(2023, 9, 1, 9, 0)),
        (6, 2, "REPRIMAND", dt.datetime(2023, 11, 16, 0, 0)),
        (7, 3, None, dt.datetime(2023, 9, 1, 9, 0)),
        (8, 4, "REPRIMAND - VERBAL", dt.datetime(2023, 9, 1)),
        (8, 4, "REPRIMAND - VERBAL", dt.datetime(2023, 9, 1)),
    ]
    src = make_sources(spark, cal_dir, incidents=incidents)
    got = {r.sa_scholar_id: (r.total_rep, r.total_sus) for r in CohortBuild(src, SCORING).incidents.collect()}
    assert got == {1: (1, 0), 2: (0, 1), 4: (2, 0)}


def test_feature_row_shape_and_defaults(spark, cal_dir):
    status = [status_row(1, AS_OF, grade="K", ell=None)]
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(1, gender=None)])
    f = CohortBuild(src, TRAINING).features
    assert tuple(f.columns) == FEATURE_COLUMNS
    r = f.first()
    assert (r.scholar_grade, r.new_scholar, r.gender_female, r.total_rep, r.total_sus, r.commute, r.address, r.run_date) == (
        "0", True, False, 0, 0, 7, None, AS_OF)


def test_later_rows_change_nothing_and_order_does_not_matter(spark):
    from cohortlens.sources.tables import load_sources

    src = load_sources(spark, data_dir("sf0.001"))
    base = CohortBuild(src, SCORING).features
    later = src.daily_status.filter(F.col("date_key") > F.lit(SCORING.as_of))
    shifted = later.withColumn("attendance_status", F.lit("A")).withColumn("excused", F.lit("False"))
    reordered = src.daily_status.filter(F.col("date_key") <= F.lit(SCORING.as_of)).unionByName(shifted).repartition(7, "school_cd")
    again = CohortBuild(src.with_status(reordered), SCORING).features
    assert sorted(base.collect(), key=repr) == sorted(again.collect(), key=repr)


def test_feature_laws_on_odd_tables(spark):
    from cohortlens.sources.tables import load_sources

    f = CohortBuild(load_sources(spark, data_dir("odd")), TRAINING).features
    stats = f.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("sa_scholar_id").alias("ids"),
        F.min("tardy_percent"), F.max("tardy_percent"), F.min("absent_percent"), F.max("absent_percent"),
        F.min("commute"), F.max("commute"),
        F.sum(F.col("gender_female").isNull().cast("int")).alias("null_gender"),
        F.sum((F.col("total_rep").isNull() | F.col("total_sus").isNull()).cast("int")).alias("null_counts"),
    ).first()
    assert stats["n"] == stats["ids"] > 0
    assert 0 <= stats[2] <= stats[3] <= 1 and 0 <= stats[4] <= stats[5] <= 1
    assert 1 <= stats[6] <= stats[7] <= 7
    assert stats["null_gender"] == 0 and stats["null_counts"] == 0
