"""Who is in the cohort on the as-of date, and which of their days count.

The cohort is taken from one day of daily status, so its size is the number of
students, not of student-days. The year-to-date slice of daily status is the
largest input of every build; it is filtered on literal date bounds (which
reach the Parquet scan) and joined to the cohort with a size-checked broadcast,
so that in the common case the raw student-days are never shuffled: they are
reduced per student on the map side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where, day_number, month_day_year, normalize_grade, nulls_last
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize
from cohortlens.sources.tables import STUDENT

NOT_APPLICABLE = "N/A"
PRESENT, TARDY, ABSENT = "P", "T", "A"
EXCUSED_YES, EXCUSED_NO = "True", "False"
NOT_PREREGISTERED = "No"


def qualifying_profiles(profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Profile rows of students enrolled on ``as_of``: not preregistered and
    with no roster last day on or before it. Text is compared exactly."""
    last = F.col("last_sa_day")
    return profiles.filter(
        (F.col("ispreregistered") == NOT_PREREGISTERED) & (last.isNull() | (last > F.lit(as_of)))
    )


def status_on(daily_status: DataFrame, as_of: dt.date) -> DataFrame:
    """Status rows dated exactly ``as_of``, grade normalized ('K' -> '0')."""
    return daily_status.filter(F.col("date_key") == F.lit(as_of)).select(
        STUDENT, normalize_grade("scholar_grade").alias("scholar_grade"), "school_cd"
    )


def active_roster(daily_status: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Every pair of a status row on ``as_of`` and a qualifying profile row of
    the same student. Repeated rows on either side multiply."""
    prof = qualifying_profiles(profiles, as_of).select(STUDENT, "last_sa_day")
    return status_on(daily_status, as_of).join(prof, STUDENT, "inner").select(
        STUDENT, "scholar_grade", "school_cd", "last_sa_day"
    )


def enrolled_cohort(daily_status: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (student, grade) pairs enrolled on ``as_of``.

    Written as distinct pairs semi-joined to the qualifying profiles, which
    equals the distinct roster without multiplying rows first.
    """
    pairs = status_on(daily_status, as_of).select(STUDENT, "scholar_grade").distinct()
    prof = qualifying_profiles(profiles, as_of).select(STUDENT)
    return pairs.join(prof, STUDENT, "left_semi")


def year_calendar(calendar: DataFrame, school_year: str) -> DataFrame:
    """Grade -> (start_date, end_date) for one school year. One row per grade;
    the table holds at most one row per year and grade."""
    return (
        calendar.filter(F.col("school_year") == school_year)
        .select("scholar_grade", "start_date", "end_date")
        .dropDuplicates(["scholar_grade"])
    )


def calendar_from_text(calendar_text: DataFrame) -> DataFrame:
    """A calendar given as text (school_year, scholar_grade, start and end as
    month-day-year text) in the shape of the ``school_calendar`` table."""
    return calendar_text.select(
        "school_year",
        "scholar_grade",
        month_day_year("start_date").alias("start_date"),
        month_day_year("end_date").alias("end_date"),
    )


def grade_calendar_lookup(cohort: DataFrame, calendar: DataFrame, school_year: str) -> DataFrame:
    """Each cohort pair with its grade's first and last day. A grade without
    a calendar row (such as 'PK' or null) keeps its row with null dates.

    The calendar has one row per grade and year and does not grow with the
    data, so broadcasting it is always safe.
    """
    cal = F.broadcast(year_calendar(calendar, school_year))
    return cohort.join(cal, "scholar_grade", "left").select(STUDENT, "scholar_grade", "start_date", "end_date")


def earliest_start(calendar: DataFrame, school_year: str) -> dt.date | None:
    """First day of the school year over all grades: a literal lower bound
    on the status dates a build reads. The calendar is a fixed, tiny table."""
    row = year_calendar(calendar, school_year).agg(F.min("start_date")).first()
    return row[0] if row else None


def countable_status(daily_status: DataFrame, lo: dt.date | None, as_of: dt.date) -> DataFrame:
    """Status rows that can fall in some grade's window: dated within
    [lo, as_of], status neither null nor 'N/A'. The bounds are literals so
    Parquet row groups outside them are skipped."""
    cond = (F.col("date_key") <= F.lit(as_of)) & (F.col("attendance_status") != NOT_APPLICABLE)
    if lo is not None:
        cond = cond & (F.col("date_key") >= F.lit(lo))
    return daily_status.filter(cond)


def attendance_window_days(
    daily_status: DataFrame,
    pairs: DataFrame,
    calendar: DataFrame,
    school_year: str,
    as_of: dt.date,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Each cohort pair's countable status rows from its grade's first day up
    to the earlier of its last day and ``as_of``, both ends included.

    ``pairs`` is the output of ``grade_calendar_lookup``. Rows of the student
    count whatever their own grade, school or school year; a student with two
    cohort grades has their days once per grade. ``extra`` names further
    status columns to carry (such as ``loaded_at``).
    """
    lo = earliest_start(calendar, school_year)
    if lo is None:
        return _empty_window(daily_status, pairs, extra)
    status = countable_status(daily_status, lo, as_of).select(
        STUDENT, "date_key", "school_cd", "ell_status", "sped_status", "frpl_status", "attendance_status", "excused",
        *extra,
    )
    dated = materialize(pairs.filter(F.col("start_date").isNotNull()))
    joined = join_checked(status, dated, STUDENT, "inner")
    d = F.col("date_key")
    in_window = (d >= F.col("start_date")) & (d <= F.least(F.col("end_date"), F.lit(as_of)))
    return joined.filter(in_window).select(
        STUDENT,
        "scholar_grade",
        "start_date",
        "end_date",
        "date_key",
        "school_cd",
        "ell_status",
        "sped_status",
        "frpl_status",
        "attendance_status",
        "excused",
        *extra,
    )


def _empty_window(daily_status: DataFrame, pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    s = daily_status.select(
        STUDENT, "date_key", "school_cd", "ell_status", "sped_status", "frpl_status", "attendance_status", "excused",
        *extra,
    )
    return pairs.join(s, STUDENT, "inner").filter(F.lit(False)).select(
        STUDENT, "scholar_grade", "start_date", "end_date", "date_key", "school_cd", "ell_status",
        "sped_status", "frpl_status", "attendance_status", "excused", *extra,
    )


def status_order_key():
    """Latest day first; ties to the smallest (school, ell, sped, frpl) with
    text in code-point order, false before true, nulls last."""
    return F.struct(
        (-day_number("date_key")).alias("d"),
        *[c.alias(f"k{i}") for i, c in enumerate(
            nulls_last("school_cd") + nulls_last("ell_status") + nulls_last("sped_status") + nulls_last("frpl_status")
        )],
        F.col("school_cd").alias("school_cd"),
        F.col("ell_status").alias("ell_status"),
        F.col("sped_status").alias("sped_status"),
        F.col("frpl_status").alias("frpl_status"),
    )


def attendance_summary(window_days: DataFrame, more_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (student, grade) and value of ``more_keys``: the day counts and the
    key of the latest status row, in one pass over the window rows.

    Counting is exact: 'true', 'FALSE', a null excused and any other status
    code count nowhere, yet the pair keeps its row. Repeated rows count each
    time. ``total_days`` adds the four disjoint counts.
    """
    s, e = F.col("attendance_status"), F.col("excused")
    pair = (STUDENT, "scholar_grade", "start_date", "end_date", *more_keys)
    # Counts and a date fit a hash aggregate; the ordering by text below would
    # sort its input, so it gets one row per pair and set of statuses.
    by_status = window_days.groupBy(*pair, "school_cd", "ell_status", "sped_status", "frpl_status").agg(
        F.max("date_key").alias("date_key"),
        count_where(s == PRESENT).alias("present_days"),
        count_where(s == TARDY).alias("tardy_days"),
        count_where(s.isin(PRESENT, TARDY)).alias("total_for_tardy"),
        count_where((s == ABSENT) & (e == EXCUSED_NO)).alias("absent_days"),
        count_where((s == ABSENT) & (e == EXCUSED_YES)).alias("excused_absent_days"),
    )
    counts = ("present_days", "tardy_days", "total_for_tardy", "absent_days", "excused_absent_days")
    agg = by_status.groupBy(*pair).agg(*[F.sum(c).alias(c) for c in counts], F.min(status_order_key()).alias("latest_key"))
    total = F.col("present_days") + F.col("tardy_days") + F.col("absent_days") + F.col("excused_absent_days")
    return agg.withColumn("total_days", total.cast("long"))


COUNT_COLUMNS = ("present_days", "tardy_days", "total_for_tardy", "absent_days", "excused_absent_days", "total_days")


def attendance_counts(summary: DataFrame) -> DataFrame:
    return summary.select(STUDENT, "scholar_grade", "start_date", "end_date", *COUNT_COLUMNS)


def latest_status(summary: DataFrame) -> DataFrame:
    """Per student, school and support statuses of their latest countable day
    over all cohort grades together. The min of per-grade minima is the
    overall minimum, so this needs no second pass over the days."""
    per_student = summary.groupBy(STUDENT).agg(F.min("latest_key").alias("k"))
    return per_student.select(
        STUDENT,
        F.col("k.school_cd").alias("school_cd"),
        F.col("k.ell_status").alias("ell_status"),
        F.col("k.sped_status").alias("sped_status"),
        F.col("k.frpl_status").alias("frpl_status"),
    )
