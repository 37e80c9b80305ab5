"""Feature rows for many as-of dates from one scan of daily status.

A single-date build reads the year to date. Building each month end of a year
that way would read most days ten times. Here every countable day is added up
once, in the period that ends with the next as-of date; running totals over a
student's periods, at most one per date, then give each date's year to date.
Each date's rows equal those of its own single-date build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import attrition_label, count_where, covering_years, normalize_grade, rounded_rate
from cohortlens.operators import cohort as C
from cohortlens.operators import sides as S
from cohortlens.operators.keys import first_per_key, join_checked
from cohortlens.plans.features import feature_rows, one_row_per_student
from cohortlens.session import materialize
from cohortlens.sources.tables import STUDENT, Sources, load_sources, school_years
from cohortlens.spec import CohortSpec, spec_of_year, spec_on

YEAR, DATE = "school_year", "run_date"
Years = Iterable[tuple[str, dt.date, dt.date]]


def month_end_specs(daily_status: DataFrame, years: Years) -> list[CohortSpec]:
    """A build for every calendar month of every school year: as of the last day with status rows in both."""
    months = daily_status.select("date_key", F.explode(covering_years("date_key", years)).alias(YEAR)).groupBy(YEAR, F.trunc("date_key", "month")).agg(F.max("date_key").alias("last"))
    first_day = {name: start for name, start, _ in years}
    return [spec_of_year(row["last"], row[YEAR], first_day[row[YEAR]]) for row in months.orderBy("last", YEAR).collect()]


def enrolled_pairs(sources: Sources, specs: list[CohortSpec], dates: DataFrame) -> DataFrame:
    """Student and grade enrolled on each as-of date, with the grade's first and last day in that date's school year."""
    on_dates = sources.daily_status.where(F.col("date_key").isin(sorted({s.as_of for s in specs})))
    pairs = on_dates.select(STUDENT, normalize_grade("scholar_grade").alias("scholar_grade"), F.col("date_key").alias(DATE)).distinct()
    left = F.col("last_sa_day")
    profiles = sources.profiles.where(F.col("ispreregistered") == C.NOT_PREREGISTERED).select(F.col(STUDENT).alias("profile"), "last_sa_day").distinct()
    enrolled = pairs.join(profiles, (F.col(STUDENT) == F.col("profile")) & (left.isNull() | (left > F.col(DATE))), "left_semi")
    calendar = sources.calendar.select(YEAR, "scholar_grade", "start_date", "end_date").dropDuplicates([YEAR, "scholar_grade"])
    return enrolled.join(F.broadcast(dates), DATE).join(F.broadcast(calendar), [YEAR, "scholar_grade"])


def running_summary(sources: Sources, specs: list[CohortSpec], pairs: DataFrame) -> DataFrame:
    """Each pair's attendance counts and latest status from the grade's first day to the as-of date. Pairs without a countable day are left out."""
    grade = [STUDENT, YEAR, "scholar_grade", "start_date", "end_date"]
    grades = materialize(pairs.select(*grade).distinct())
    first = grades.agg(F.min("start_date")).first()[0]
    status = C.countable_status(sources.daily_status, first, max(s.as_of for s in specs))
    status = status.select(STUDENT, "date_key", "school_cd", "ell_status", "sped_status", "frpl_status", "attendance_status", "excused")
    day = F.col("date_key")
    days = join_checked(status, grades, STUDENT).where(day.between(F.col("start_date"), F.col("end_date")))
    in_order = sorted(specs, key=lambda s: s.as_of)
    period = F.coalesce(*[F.when((F.col(YEAR) == s.school_year) & (day <= F.lit(s.as_of)), F.lit(s.as_of)) for s in in_order])
    periods = C.attendance_summary(days.withColumn(DATE, period).where(F.col(DATE).isNotNull()), (YEAR, DATE))

    so_far = Window.partitionBy(*grade).orderBy(DATE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = pairs.select(*grade, DATE, F.lit(True).alias("asked"))
    totals = periods.unionByName(asked, allowMissingColumns=True).select(
        *grade,
        DATE,
        "asked",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in C.COUNT_COLUMNS],
        F.min("latest_key").over(so_far).alias("latest_key"),
    )
    return totals.where("asked and latest_key is not null").drop("asked")


def running_incidents(incidents: DataFrame, students: DataFrame) -> DataFrame:
    """Reprimands and suspensions of each student up to each as-of date, from the days on which that year's counts start."""
    name, day = F.col("incidenttype_nm"), F.col("day")
    counted = incidents.where(name.startswith(S.REPRIMAND_PREFIX) | name.startswith(S.SUSPENSION_PREFIX))
    daily = counted.groupBy(STUDENT, F.to_date("incident_dt").alias("day")).agg(
        count_where(name.startswith(S.REPRIMAND_PREFIX)).alias("rep"), count_where(name.startswith(S.SUSPENSION_PREFIX)).alias("sus")
    )
    joined = students.join(daily, STUDENT).where(day <= F.col(DATE))
    return joined.groupBy(STUDENT, YEAR, DATE).agg(
        F.sum(F.when(day >= F.col("reprimand_start"), F.col("rep"))).alias("total_rep"),
        F.sum(F.when(day >= F.col("suspension_start"), F.col("sus"))).alias("total_sus"),
    )


def feature_panel(sources: Sources, specs: list[CohortSpec]) -> DataFrame:
    """The feature rows of all ``specs``, which must not be empty; run_date tells them apart."""
    spark = sources.daily_status.sparkSession
    rows = [(s.as_of, s.school_year, s.reprimand_start, s.suspension_start, s.grace_days) for s in specs]
    dates = spark.createDataFrame(rows, f"{DATE} date, {YEAR} string, reprimand_start date, suspension_start date, grace_days int")
    pairs = materialize(enrolled_pairs(sources, specs, dates))
    rates = running_summary(sources, specs, pairs).withColumns({
        "tardy_percent": rounded_rate("tardy_days", "total_for_tardy"),
        "absent_percent": rounded_rate("absent_days", "total_days"),
    })
    exits = S.latest_exit_by(sources.exits, [STUDENT, YEAR])
    labelled = rates.join(exits, [STUDENT, YEAR], "left").join(F.broadcast(dates.select(DATE, YEAR, "grace_days")), [DATE, YEAR])
    labelled = labelled.withColumn("attrited", attrition_label("scholar_grade", "last_sa_day", "end_date"))
    early = F.coalesce(F.col("last_sa_day") < F.date_add("start_date", F.col("grace_days")), F.lit(False))
    base = one_row_per_student(labelled, early, (YEAR, DATE))

    enrollments = sources.enrollments.withColumnRenamed("school_yr", YEAR)
    enrollment = first_per_key(enrollments, [STUDENT, YEAR], S.enrollment_order(), ["new_v_returning"])
    students = pairs.select(STUDENT, YEAR, DATE, "reprimand_start", "suspension_start").distinct()
    wide = (
        base.join(enrollment, [STUDENT, YEAR], "left")
        .join(running_incidents(sources.incidents, students), [STUDENT, YEAR, DATE], "left")
        .join(S.first_address(sources.contacts), STUDENT, "left")
        .join(S.student_commutes(sources.commutes).select(STUDENT, "commute"), STUDENT, "left")
        .join(S.student_genders(sources.profiles).select(STUDENT, "gender_female"), STUDENT, "left")
    )
    return feature_rows(wide)


def month_end_feature_panel(spark: SparkSession, data_dir: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Labelled feature rows of every student enrolled at each month end of every
    school year, or on each of ``dates``; a date that no school year of the
    calendar covers is an error."""
    sources, years = load_sources(spark, data_dir), school_years(spark, data_dir)
    specs = month_end_specs(sources.daily_status, years) if dates is None else [spec_on(day, years) for day in sorted(set(dates))]
    if not specs:
        raise ValueError("there is no as-of date: daily status has no row in any school year of the calendar")
    return feature_panel(sources, specs)
