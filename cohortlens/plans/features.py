"""One feature row per student of a cohort, as of the spec's date.

The plan, for both the training and the scoring cohort:

    daily status on as-of day  ->  enrolled (student, grade) pairs
    pairs + calendar           ->  each pair's first and last day
    year-to-date status slice  ->  per pair: day counts, rates, latest status
    exits of the year          ->  effective exit, label, early-leaver filter
    pairs left                 ->  one per student (earliest start, then grade)
    + enrollment, incidents, address, commute, gender (all one row per student)

Every side relation is reduced to one row per student before it is joined, so
the joins are one-to-one on the student key and need no deduplication after.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    COMMUTE_OTHER,
    attrition_label,
    new_student_flag,
    rounded_rate,
    start_of_day,
)
from cohortlens.operators import cohort as C
from cohortlens.operators import sides as S
from cohortlens.sources.tables import STUDENT, Sources
from cohortlens.spec import CohortSpec

FEATURE_COLUMNS = (
    "sa_scholar_id",
    "last_sa_day",
    "new_scholar",
    "start_date",
    "end_date",
    "run_date",
    "attrited",
    "gender_female",
    "ell_status",
    "sped_status",
    "frpl_status",
    "tardy_percent",
    "absent_percent",
    "total_days",
    "total_rep",
    "total_sus",
    "scholar_grade",
    "school_name",
    "address",
    "commute",
)


def one_row_per_student(labelled: DataFrame, early: F.Column, more_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per student (and value of ``more_keys``) from labelled rows per grade.

    Keeps the grade row with the earliest start, then the smallest grade, among
    those that are not ``early``, counts those grade rows, and takes the latest
    status over all grade rows (early ones included). Doing all three in one
    aggregate keeps the year-to-date status slice to a single scan.
    """
    payload = [
        "start_date",
        "scholar_grade",
        "end_date",
        "total_days",
        "tardy_percent",
        "absent_percent",
        "last_sa_day",
        "attrited",
        "absent_days",
        "excused_absent_days",
    ]
    agg = labelled.groupBy(STUDENT, *more_keys).agg(
        F.sum(F.when(~early, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("grade_rows"),
        F.min(F.when(~early, F.struct(*[F.col(c) for c in payload]))).alias("k"),
        F.min("latest_key").alias("status"),
    )
    return agg.filter(F.col("grade_rows") > 0).select(
        STUDENT,
        *more_keys,
        "grade_rows",
        *[F.col(f"k.{c}").alias(c) for c in payload],
        *[F.col(f"status.{c}").alias(c) for c in ("school_cd", "ell_status", "sped_status", "frpl_status")],
    )


def feature_rows(wide: DataFrame) -> DataFrame:
    """The columns of the feature table from students joined to all their side relations."""
    zero = F.lit(0).cast("long")
    return wide.select(
        STUDENT,
        "last_sa_day",
        new_student_flag("new_v_returning", "scholar_grade").alias("new_scholar"),
        "start_date",
        "end_date",
        "run_date",
        "attrited",
        F.coalesce(F.col("gender_female"), F.lit(False)).alias("gender_female"),
        "ell_status",
        "sped_status",
        "frpl_status",
        "tardy_percent",
        "absent_percent",
        "total_days",
        F.coalesce(F.col("total_rep"), zero).alias("total_rep"),
        F.coalesce(F.col("total_sus"), zero).alias("total_sus"),
        "scholar_grade",
        F.col("school_cd").alias("school_name"),
        "address",
        F.coalesce(F.col("commute"), F.lit(COMMUTE_OTHER)).cast("int").alias("commute"),
    )


class CohortBuild:
    """The relations of one cohort build, each a lazy DataFrame plan.

    Intermediate steps are exposed so that the jobs that report on a step
    (rates, labels, exclusions, collapse) share the exact plan the feature
    table uses.
    """

    def __init__(self, sources: Sources, spec: CohortSpec):
        self.sources = sources
        self.spec = spec

    @cached_property
    def cohort(self) -> DataFrame:
        return C.enrolled_cohort(self.sources.daily_status, self.sources.profiles, self.spec.as_of)

    @cached_property
    def pairs(self) -> DataFrame:
        return C.grade_calendar_lookup(self.cohort, self.sources.calendar, self.spec.school_year)

    @cached_property
    def window_days(self) -> DataFrame:
        return C.attendance_window_days(
            self.sources.daily_status, self.pairs, self.sources.calendar, self.spec.school_year, self.spec.as_of
        )

    @cached_property
    def summary(self) -> DataFrame:
        return C.attendance_summary(self.window_days)

    @cached_property
    def counts(self) -> DataFrame:
        return C.attendance_counts(self.summary)

    @cached_property
    def rates(self) -> DataFrame:
        """Counts with tardy and unexcused-absence rates (and the latest
        status key, for the per-student pass)."""
        return self.summary.select(
            STUDENT,
            "scholar_grade",
            "start_date",
            "end_date",
            *C.COUNT_COLUMNS,
            "latest_key",
            rounded_rate("tardy_days", "total_for_tardy").alias("tardy_percent"),
            rounded_rate("absent_days", "total_days").alias("absent_percent"),
        )

    @cached_property
    def latest_status(self) -> DataFrame:
        return C.latest_status(self.summary)

    @cached_property
    def exits(self) -> DataFrame:
        return S.latest_exit(self.sources.exits, self.spec.school_year)

    @cached_property
    def labelled(self) -> DataFrame:
        """Rates per (student, grade) with the effective exit and the label."""
        return self.rates.join(self.exits, STUDENT, "left").withColumn(
            "attrited", attrition_label("scholar_grade", "last_sa_day", "end_date")
        )

    def _early(self) -> F.Column:
        last = F.col("last_sa_day")
        return last.isNotNull() & (last < F.date_add(F.col("start_date"), self.spec.grace_days))

    @cached_property
    def early_leavers(self) -> DataFrame:
        """(student, grade) rows dropped because the exit falls within the
        grade's first ``grace_days`` days."""
        return self.labelled.filter(self._early())

    @cached_property
    def kept(self) -> DataFrame:
        return self.labelled.filter(~self._early())

    @cached_property
    def countable_students(self) -> DataFrame:
        """Students of the cohort with countable days, and whether they get a
        feature row (``has_features``) or are early leavers in every grade."""
        return self.labelled.groupBy(STUDENT).agg(F.max(~self._early()).alias("has_features"))

    @cached_property
    def enrollment(self) -> DataFrame:
        return S.latest_enrollment(self.sources.enrollments, self.spec.school_year)

    @cached_property
    def new_flags(self) -> DataFrame:
        """Per (student, grade): latest enrollment status and the new-student flag."""
        e = self.enrollment.select(STUDENT, "new_v_returning")
        return self.counts.select(STUDENT, "scholar_grade").join(e, STUDENT, "left").select(
            STUDENT,
            "scholar_grade",
            "new_v_returning",
            new_student_flag("new_v_returning", "scholar_grade").alias("new_scholar"),
        )

    @cached_property
    def incidents(self) -> DataFrame:
        s = self.spec
        return S.incident_counts(self.sources.incidents, s.as_of, s.reprimand_start, s.suspension_start)

    @cached_property
    def addresses(self) -> DataFrame:
        return S.first_address(self.sources.contacts)

    @cached_property
    def commutes(self) -> DataFrame:
        return S.student_commutes(self.sources.commutes)

    @cached_property
    def genders(self) -> DataFrame:
        return S.student_genders(self.sources.profiles)

    @cached_property
    def per_student(self) -> DataFrame:
        """One row per student, from one pass over the per-grade summary."""
        return one_row_per_student(self.labelled, self._early())

    @cached_property
    def collapse(self) -> DataFrame:
        """Per student: the number of candidate feature rows (grade rows x
        profile rows x commute rows, each at least one) and the kept one.

        The kept candidate is the smallest by (start_date, grade, commute,
        gender flag). The three choices are independent, so it is the
        smallest grade row with the smallest commute code and the smallest
        gender flag; the candidates are counted, never enumerated.
        """
        one = F.lit(1).cast("long")
        g = self.genders
        c = self.commutes
        rows = self.per_student.select(STUDENT, "grade_rows", "scholar_grade")
        joined = rows.join(g, STUDENT, "left").join(c, STUDENT, "left")
        candidates = (
            F.col("grade_rows")
            * F.greatest(F.coalesce(F.col("profile_rows"), one), one)
            * F.greatest(F.coalesce(F.col("commute_rows"), one), one)
        )
        return joined.select(
            STUDENT,
            candidates.cast("long").alias("candidates"),
            "scholar_grade",
            F.coalesce(F.col("commute"), F.lit(COMMUTE_OTHER)).cast("int").alias("commute"),
            F.coalesce(F.col("gender_female"), F.lit(False)).alias("gender_female"),
        )

    @cached_property
    def features(self) -> DataFrame:
        """The feature table: one row per student, columns in FEATURE_COLUMNS order."""
        base = self.per_student
        enr = self.enrollment.select(STUDENT, "new_v_returning")
        inc = self.incidents
        addr = self.addresses
        com = self.commutes.select(STUDENT, "commute")
        gen = self.genders.select(STUDENT, "gender_female")
        wide = (
            base.join(enr, STUDENT, "left")
            .join(inc, STUDENT, "left")
            .join(addr, STUDENT, "left")
            .join(com, STUDENT, "left")
            .join(gen, STUDENT, "left")
        )
        return feature_rows(wide.withColumn("run_date", F.lit(self.spec.as_of).cast("date")))


def build_features(sources: Sources, spec: CohortSpec) -> DataFrame:
    """Feature table of the cohort described by ``spec``."""
    return CohortBuild(sources, spec).features


def point_in_time(sources: Sources, as_of: dt.date) -> Sources:
    """The sources as the warehouse knew them at the end of ``as_of``: status
    rows loaded on a later day are ignored everywhere. Rows without a load time stay."""
    cut = start_of_day(as_of + dt.timedelta(days=1))
    return sources.with_status(sources.daily_status.filter(F.col("loaded_at").isNull() | (F.col("loaded_at") < cut)))
