"""Jobs over the cohort and feature build, each ``(spark, data_dir, ...)``.

Defaults are the scoring cohort (as of 2023-11-15, school year 2023-2024)
unless a job is about labels, where the training cohort (as of 2022-11-15,
2022-2023) is the default. Every job reads the whole source tables under
``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as C
from cohortlens.operators import sides as S
from cohortlens.operators import streaks as R
from cohortlens.plans.features import FEATURE_COLUMNS, CohortBuild, point_in_time
from cohortlens.session import scratch_dir
from cohortlens.sources.tables import STUDENT, load_sources, school_years
from cohortlens.spec import SCORING, TRAINING, CohortSpec, as_date, spec_on


def cohort_build(spark: SparkSession, data_dir: str, spec: CohortSpec) -> CohortBuild:
    return CohortBuild(load_sources(spark, data_dir), spec)


def _spec(spark: SparkSession, data_dir: str, default: CohortSpec, as_of=None, school_year: str | None = None) -> CohortSpec:
    """``default`` without an as-of date; with one, the build in the school year
    that the calendar gives it, unless a year is named."""
    if as_of is not None and school_year is None:
        return spec_on(as_date(as_of), school_years(spark, data_dir))
    spec = default.at(as_date(as_of, default.as_of))
    return spec if school_year is None else CohortSpec(spec.as_of, school_year, spec.reprimand_start, spec.suspension_start, spec.grace_days)


def active_roster(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Status rows on the as-of date of enrolled, not preregistered, not yet
    gone students, paired with each of their qualifying profile rows."""
    src = load_sources(spark, data_dir)
    return C.active_roster(src.daily_status, src.profiles, as_date(as_of, SCORING.as_of))


def enrolled_cohort(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct (student, grade) pairs enrolled on the as-of date."""
    src = load_sources(spark, data_dir)
    return C.enrolled_cohort(src.daily_status, src.profiles, as_date(as_of, SCORING.as_of))


def grade_calendar_lookup(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Each cohort pair with its grade's first and last calendar day."""
    return cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year)).pairs


def attendance_window_days(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Each cohort pair's countable status rows inside its grade's window."""
    return cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year)).window_days


def attendance_counts(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Present, tardy, unexcused and excused absent days per cohort pair."""
    return cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year)).counts


def absence_streaks(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Per cohort member with counted days this year: the longest and the
    current run of consecutive unexcused absences, an early-warning signal
    that rates averaged over the year hide."""
    b = cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year))
    s = b.spec
    rows = C.attendance_window_days(
        b.sources.daily_status, b.pairs, b.sources.calendar, s.school_year, s.as_of, extra=("loaded_at",)
    )
    return R.absence_streaks(rows)


def _rates(build: CohortBuild) -> DataFrame:
    return build.rates.select(STUDENT, "scholar_grade", "total_days", "tardy_percent", "absent_percent")


def attendance_rates(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Tardy and unexcused absence rates so far this year per cohort pair."""
    return _rates(cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year)))


def point_in_time_attendance_rates(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Attendance rates as known at the end of the as-of day: status rows
    loaded later are ignored, also when finding who is enrolled."""
    spec = _spec(spark, data_dir, SCORING, as_of, school_year)
    src = point_in_time(load_sources(spark, data_dir), spec.as_of)
    return _rates(CohortBuild(src, spec))


def latest_status(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """School and support statuses from each cohort member's latest countable day."""
    return cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year)).latest_status


def latest_exit(spark: SparkSession, data_dir: str, school_year: str = SCORING.school_year) -> DataFrame:
    """Effective exit date per student for one school year."""
    return S.latest_exit(load_sources(spark, data_dir).exits, school_year)


def latest_enrollment(spark: SparkSession, data_dir: str, school_year: str = SCORING.school_year) -> DataFrame:
    """Most recent new-or-returning status per student for one school year."""
    return S.latest_enrollment(load_sources(spark, data_dir).enrollments, school_year).select(STUDENT, "new_v_returning")


def first_address(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """One address per cohort member who has contact rows: the first in text order."""
    b = cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year))
    members = b.counts.select(STUDENT)
    return b.addresses.join(members, STUDENT, "left_semi")


def commute_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commute seconds per commute record: transit time, else walking time."""
    return S.commute_records(load_sources(spark, data_dir).commutes).select(STUDENT, "commute_time")


def commute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commute code and display label per commute record."""
    return S.commute_records(load_sources(spark, data_dir).commutes)


def incident_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Reprimands and suspensions per student inside the counting windows."""
    spec = _spec(spark, data_dir, SCORING, as_of)
    return cohort_build(spark, data_dir, spec).incidents


def new_student_flag(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Whether each cohort pair counts as new to the school network this year."""
    return cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year)).new_flags


def attrition_label(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Whether each cohort pair left before the grade's last calendar day."""
    b = cohort_build(spark, data_dir, _spec(spark, data_dir, TRAINING, as_of, school_year))
    return b.labelled.select(STUDENT, "scholar_grade", "last_sa_day", "end_date", "attrited")


def early_leaver_exclusion(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Cohort pairs left out because the exit falls in the grade's first week."""
    b = cohort_build(spark, data_dir, _spec(spark, data_dir, TRAINING, as_of, school_year))
    return b.early_leavers.select(STUDENT, "scholar_grade", "start_date", "last_sa_day")


def feature_row_collapse(spark: SparkSession, data_dir: str, as_of=None, school_year: str | None = None) -> DataFrame:
    """Students with several candidate feature rows, how many, and the kept one."""
    b = cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of, school_year))
    return b.collapse.filter(F.col("candidates") > 1)


def _written(df: DataFrame, path: str | None, label: str) -> DataFrame:
    """``df`` written as a Parquet table, which replaces the one at ``path``, and read back."""
    target = path or scratch_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def training_features(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Last year's cohort: one labelled feature row per student, written to
    ``path`` (or a new folder in the work folder) and read back."""
    features = cohort_build(spark, data_dir, _spec(spark, data_dir, TRAINING, as_of)).features.select(*FEATURE_COLUMNS)
    return _written(features, path, "training-features")


def scoring_features(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """This year's cohort: one feature row per currently enrolled student,
    written and read back like the training rows."""
    features = cohort_build(spark, data_dir, _spec(spark, data_dir, SCORING, as_of)).features.select(*FEATURE_COLUMNS)
    return _written(features, path, "scoring-features")
