"""How long students stay, how many will, and students who stayed longer than their records say."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import SENIOR_GRADE, attrition_label, normalize_grade
from cohortlens.operators.cohort import NOT_APPLICABLE, PRESENT, TARDY
from cohortlens.operators.keys import join_checked
from cohortlens.operators.sides import latest_exit_by
from cohortlens.plans.features import build_features
from cohortlens.session import materialize
from cohortlens.sources.tables import STUDENT, Sources, load_sources
from cohortlens.spec import SCORING, TRAINING

GRADE = ["school_year", "scholar_grade"]


def enrollment_spells(sources: Sources) -> DataFrame:
    """One row per student, school year and grade with a countable day in the
    grade's calendar: the weeks in which the student came and, if they left
    before the year ended, went. Weeks count from the grade's first day."""
    status = F.col("attendance_status")
    rows = sources.daily_status.where(status.isNotNull() & (status != NOT_APPLICABLE))
    rows = rows.select(STUDENT, "date_key", normalize_grade("scholar_grade").alias("scholar_grade"))
    calendar = sources.calendar.select(*GRADE, "start_date", "end_date").distinct()
    inside = rows.join(F.broadcast(calendar), "scholar_grade").where(F.col("date_key").between(F.col("start_date"), F.col("end_date")))
    first = inside.groupBy(STUDENT, *GRADE, "start_date", "end_date").agg(F.min("date_key").alias("first_day"))
    last = F.col("last_sa_day")
    left = (last >= F.col("first_day")) & attrition_label("scholar_grade", last, "end_date")
    spells = first.join(latest_exit_by(sources.exits, [STUDENT, "school_year"]), [STUDENT, "school_year"], "left")
    return spells.select(STUDENT, *GRADE, week_of("first_day").alias("entry_week"), F.when(left, week_of("last_sa_day")).alias("exit_week"))


def week_of(day: str | F.Column) -> F.Column:
    return F.floor(F.datediff(day, "start_date") / 7).cast("int")


def share_staying() -> F.Column:
    """Part of the students at risk in a week who did not leave in it."""
    return F.when(F.col("at_risk") > 0, 1 - F.col("departures") / F.col("at_risk")).otherwise(F.lit(1.0))


def product_limit(spells: DataFrame, weeks: DataFrame) -> DataFrame:
    """Share of students still enrolled after each week, per school year and grade (Kaplan and Meier, 1958, with late entry).

    ``weeks`` has every week to report. A student is at risk from the week they
    enter to the one they leave in. The share multiplies, week by week, the part
    of those at risk who did not leave.
    """
    moves = F.explode(F.array(
        F.struct(F.col("entry_week").alias("week"), F.lit(1).alias("entries"), F.lit(0).alias("departures")),
        F.struct(F.col("exit_week").alias("week"), F.lit(0).alias("entries"), F.lit(1).alias("departures")),
    ))
    weekly = spells.select(*GRADE, moves.alias("m")).select(*GRADE, "m.*").where("week is not null")
    weekly = weekly.groupBy(*GRADE, "week").agg(F.sum("entries").alias("entries"), F.sum("departures").alias("departures"))
    all_weeks = weeks.join(weekly.select(*GRADE).distinct(), GRADE, "left_semi").join(weekly, [*GRADE, "week"], "left").fillna(0, ["entries", "departures"])
    to_date = Window.partitionBy(*GRADE).orderBy("week")
    at_risk = F.sum("entries").over(to_date) - F.sum("departures").over(to_date) + F.col("departures")
    return all_weeks.withColumn("at_risk", at_risk).select(
        *GRADE, "week", "at_risk", F.col("departures").cast("long").alias("departures"), F.product(share_staying()).over(to_date).alias("retention")
    )


def curve_of(sources: Sources) -> DataFrame:
    """The retention curve of every school year and grade of the calendar."""
    weeks = sources.calendar.select(*GRADE, "start_date", "end_date").distinct()
    weeks = weeks.select(*GRADE, F.explode(F.sequence(F.lit(0), week_of("end_date"))).alias("week"))
    return product_limit(enrollment_spells(sources), weeks)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school year and grade, the share of students still enrolled after each
    week of the grade's calendar. Students who join late count from then on."""
    return curve_of(load_sources(spark, data_dir))


def forecast(students: DataFrame, curve: DataFrame, as_of: dt.date, until: dt.date) -> DataFrame:
    """Per school and month end after ``as_of``, how many of ``students`` are
    expected to be still enrolled, and how many were.

    ``curve`` has one school year's weekly departures per grade. A student stays
    with the chance that students of the grade had in the same weeks of that
    year; grades and weeks that the curve lacks lose nobody.
    """
    # Students of a school and grade share their chances, so they are counted before the months multiply them.
    left_on = F.when(F.col("attrited"), F.col("last_sa_day")).alias("left_on")
    groups = students.groupBy("school_name", "scholar_grade", "start_date", left_on).agg(F.count(F.lit(1)).alias("n"))
    weeks = curve.groupBy("scholar_grade").agg(F.sort_array(F.collect_list(F.struct("week", share_staying().alias("stay")))).alias("weeks"))
    months = F.sequence(F.trunc(F.lit(as_of), "month"), F.lit(until), F.expr("interval 1 month"))
    ends = F.filter(F.transform(months, F.last_day), lambda day: (day > F.lit(as_of)) & (day <= F.lit(until)))
    by_month = groups.join(F.broadcast(weeks), "scholar_grade", "left").select("*", F.explode(ends).alias("month_end"))
    ahead = F.filter("weeks", lambda w: (w["week"] > week_of(F.lit(as_of))) & (w["week"] <= week_of("month_end")))
    chance = F.coalesce(F.aggregate(ahead, F.lit(1.0), lambda product, w: product * w["stay"]), F.lit(1.0))
    gone = F.coalesce(F.col("left_on") <= F.col("month_end"), F.lit(False))
    return by_month.groupBy("school_name", "month_end").agg(
        F.sum("n").alias("students"),
        F.sum(F.col("n") * chance).alias("expected_students"),
        F.sum(F.when(gone, 0).otherwise(F.col("n"))).alias("actual_students"),
    )


def enrollment_forecast(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2024, 5, 31)) -> DataFrame:
    """How many of each school's current students will be enrolled at each month
    end up to ``until``, by last year's retention, beside how many were."""
    sources = load_sources(spark, data_dir)
    last_year = curve_of(sources).where(F.col("school_year") == TRAINING.school_year)
    return forecast(build_features(sources, SCORING), last_year, SCORING.as_of, until)


def departure_days(sources: Sources) -> DataFrame:
    """Every day on which a student is said to have left: by the roster, and by
    the exit records of each school year, with the range of days to hold against it."""
    undated = F.max(F.col("last_sa_day").isNull())
    no_date = F.lit(None).cast("date")
    roster = sources.profiles.groupBy(STUDENT).agg(F.max("last_sa_day").alias("departure_day"), undated.alias("undated")).where("not undated")
    roster = roster.select(F.lit("roster").alias("source"), STUDENT, F.lit(None).cast("string").alias("school_year"), "departure_day", no_date.alias("from_day"), no_date.alias("to_day"))
    years = sources.calendar.groupBy("school_year").agg(F.min("start_date").alias("from_day"), F.max("end_date").alias("to_day"))
    exits = latest_exit_by(sources.exits, [STUDENT, "school_year"]).where("last_sa_day is not null").join(F.broadcast(years), "school_year")
    return roster.unionByName(exits.select(F.lit("exits").alias("source"), STUDENT, "school_year", F.col("last_sa_day").alias("departure_day"), "from_day", "to_day"))


def attended_after_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students who were present or tardy after the day they supposedly left, per
    source of that day. Seniors' departures are recorded a day early, so their
    next day does not count."""
    sources = load_sources(spark, data_dir)
    days = sources.daily_status.where(F.col("attendance_status").isin(PRESENT, TARDY)).select(STUDENT, "date_key", "scholar_grade")
    day = F.col("date_key")
    grace = F.when(F.col("scholar_grade").eqNullSafe(SENIOR_GRADE), 1).otherwise(0)
    later = join_checked(days, materialize(departure_days(sources)), STUDENT).where(
        (day > F.date_add("departure_day", grace)) & (F.col("from_day").isNull() | day.between(F.col("from_day"), F.col("to_day")))
    )
    # One row per student-day first, so that repeated rows never reach a single task together.
    once = later.select("source", STUDENT, "school_year", "departure_day", "date_key").distinct()
    found = once.groupBy("source", STUDENT, "school_year", "departure_day").agg(F.count("*").alias("attended_days"), F.max("date_key").alias("last_attended_day"))
    return found.select("source", STUDENT, "school_year", "departure_day", "attended_days", "last_attended_day")
