"""Summaries of the cohorts, labels, exits, attendance and risk report.

Each job is ``(spark, data_dir, ...)`` and is a grouped aggregate over a
relation the library already builds; grouping by school tolerates a school
holding a large share of the rows because every aggregate here is computed
partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where
from cohortlens.operators import cohort as C
from cohortlens.operators import sides as S
from cohortlens.operators.cohort import ABSENT, NOT_APPLICABLE, PRESENT, TARDY
from cohortlens.operators.keys import join_checked
from cohortlens.plans.features import CohortBuild, build_features
from cohortlens.plans.report import risk_report
from cohortlens.session import materialize
from cohortlens.sources.tables import STUDENT, load_sources, read_table
from cohortlens.spec import SCORING, TRAINING

BANDS = (("band_0_20", "0-20%"), ("band_20_40", "20-40%"), ("band_40_60", "40-60%"), ("band_60_80", "60-80%"), ("band_over_80", ">80%"))
SEGMENT_FEATURES = ("new_scholar", "gender_female", "ell_status", "sped_status", "frpl_status", "commute", "scholar_grade", "school_name")
DRIFT_FEATURES = ("new_scholar", "gender_female", "ell_status", "sped_status", "tardy_percent", "absent_percent", "total_rep", "total_sus", "commute")


def _rate(leavers: str, students: str) -> F.Column:
    return (F.col(leavers) / F.col(students)).cast("double")


def grade_attrition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last year's attrition rate per grade of the training cohort."""
    f = build_features(load_sources(spark, data_dir), TRAINING)
    agg = f.groupBy("scholar_grade").agg(F.count(F.lit(1)).alias("students"), count_where(F.col("attrited")).alias("leavers"))
    return agg.select("scholar_grade", "students", "leavers", _rate("leavers", "students").alias("attrition_rate"))


def unpivot(df: DataFrame, features, keep: list[str]) -> DataFrame:
    """One row per (row, feature): the feature's name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])
    return df.select(*keep, F.explode(pairs).alias("fv")).select(*keep, "fv.feature", "fv.value")


def attrition_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last year's attrition rate for every value of each categorical or
    yes-or-no feature; nulls are a value of their own."""
    f = build_features(load_sources(spark, data_dir), TRAINING)
    long = unpivot(f, SEGMENT_FEATURES, ["attrited"])
    agg = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("students"), count_where(F.col("attrited")).alias("leavers"))
    return agg.select("feature", "value", "students", "leavers", _rate("leavers", "students").alias("attrition_rate"))


def school_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: this year's cohort size, mean rates, incidents and new students."""
    f = build_features(load_sources(spark, data_dir), SCORING)
    return f.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("tardy_percent").alias("mean_tardy_percent"),
        F.avg("absent_percent").alias("mean_absent_percent"),
        F.sum("total_rep").cast("long").alias("reprimands"),
        F.sum("total_sus").cast("long").alias("suspensions"),
        count_where(F.col("new_scholar")).alias("new_students"),
    )


def school_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: scored students per risk band and mean probability."""
    r = risk_report(spark, data_dir, ordered=False)
    return r.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("students"),
        *[count_where(F.col("attrition_risk") == label).alias(name) for name, label in BANDS],
        F.avg("attrition_probability").alias("mean_probability"),
    )


def school_driver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: how often each feature is the leading driver."""
    r = risk_report(spark, data_dir, ordered=False)
    return r.groupBy("school_name", F.col("first_driver").alias("driver")).agg(F.count(F.lit(1)).alias("students"))


def risk_watchlist_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-risk students of each school (ties to the smaller id).

    ``row_number() <= k`` is planned as a window group limit, which keeps
    only k rows per school in every task before the shuffle, so a school
    with a large share of students costs no more than any other.
    """
    r = risk_report(spark, data_dir, ordered=False)
    w = Window.partitionBy("school_name").orderBy(F.col("attrition_probability").desc(), F.col(STUDENT).asc())
    ranked = r.select("school_name", STUDENT, "attrition_probability", "attrition_risk", "first_driver", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(
        "school_name", F.col("rank").cast("int"), STUDENT, "attrition_probability", "attrition_risk", "first_driver"
    )


def monthly_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per school year and month of their effective exit (null month
    for an undated effective exit)."""
    exits = load_sources(spark, data_dir).exits.filter(F.col("school_year").isNotNull())
    effective = S.latest_exit_by(exits, [STUDENT, "school_year"])
    month = F.trunc("last_sa_day", "month").alias("exit_month")
    return effective.groupBy("school_year", month).agg(F.count(F.lit(1)).alias("students"))


def attendance_code_counts(daily_status: DataFrame, keys: list) -> DataFrame:
    """Counts of each attendance code exactly as recorded, per ``keys``."""
    s = F.col("attendance_status")
    return daily_status.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(s == PRESENT).alias("present"),
        count_where(s == TARDY).alias("tardy"),
        count_where(s == ABSENT).alias("absent"),
        count_where(s == NOT_APPLICABLE).alias("not_applicable"),
        count_where(s.isNull() | ~s.isin(PRESENT, TARDY, ABSENT, NOT_APPLICABLE)).alias("other"),
    )


def school_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and day: rows and counts of each attendance code."""
    return attendance_code_counts(read_table(spark, data_dir, "daily_status"), ["date_key", "school_cd"])


def incident_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident type names as recorded, with counts and which count uses them."""
    inc = read_table(spark, data_dir, "incidents")
    name = F.col("incidenttype_nm")
    counted = (
        F.when(name.startswith(S.REPRIMAND_PREFIX), F.lit("reprimand"))
        .when(name.startswith(S.SUSPENSION_PREFIX), F.lit("suspension"))
        .otherwise(F.lit("none"))
    )
    agg = inc.groupBy("incidenttype_nm").agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("idnumber").alias("students"))
    return agg.select("incidenttype_nm", "row_count", "students", counted.alias("counted_as"))


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-cohort students whose enrollment, commute or contact records
    are dated after the training as-of date yet still feed their features."""
    src = load_sources(spark, data_dir)
    a = TRAINING.as_of
    cohort = build_features(src, TRAINING).select(STUDENT)
    enr = S.latest_enrollment(src.enrollments, TRAINING.school_year)
    sides = {
        "enrollments": enr.filter(F.col("date_key").isNull() | (F.col("date_key") > F.lit(a))).select(STUDENT),
        "commutes": src.commutes.filter(F.to_date("computed_at") > F.lit(a)).select(STUDENT).distinct(),
        "contacts": src.contacts.filter(F.to_date("updated_at") > F.lit(a)).select(STUDENT).distinct(),
    }
    flagged = cohort
    for name, ids in sides.items():
        flagged = flagged.join(ids.withColumn(f"_{name}", F.lit(True)), STUDENT, "left")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("cohort_students"),
        *[count_where(F.col(f"_{name}").isNotNull()).alias(name) for name in sides],
    )
    rows = F.array(*[F.struct(F.lit(name).alias("source"), F.col(name).alias("students_after_as_of")) for name in sides])
    return totals.select("cohort_students", F.explode(rows).alias("r")).select(
        F.col("r.source").alias("source"), "cohort_students", F.col("r.students_after_as_of").alias("students_after_as_of")
    )


def daily_enrollment_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every date and school, distinct students enrolled that day.

    A student qualifies on day D when a profile row says not preregistered
    and has no last day on or before D. That is D < the latest such last day
    (a null counting as never), so profiles reduce to one bound per student
    and each status row is tested against it: no per-day join of profiles.
    """
    src = load_sources(spark, data_dir)
    far = F.lit("9999-12-31").cast("date")
    bound = (
        src.profiles.filter(F.col("ispreregistered") == C.NOT_PREREGISTERED)
        .groupBy(STUDENT)
        .agg(F.max(F.coalesce(F.col("last_sa_day"), far)).alias("enrolled_until"))
    )
    days = src.daily_status.select(STUDENT, "date_key", "school_cd").distinct()
    q = join_checked(days, materialize(bound), STUDENT, "inner").filter(F.col("date_key") < F.col("enrolled_until"))
    return q.groupBy("date_key", "school_cd").agg(F.count(F.lit(1)).alias("students"))


def cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade of this year's cohort: students, those also in last year's
    cohort under any grade, and those new to it."""
    src = load_sources(spark, data_dir)
    now = C.enrolled_cohort(src.daily_status, src.profiles, SCORING.as_of)
    before = C.enrolled_cohort(src.daily_status, src.profiles, TRAINING.as_of).select(STUDENT).distinct().withColumn("_seen", F.lit(True))
    flagged = now.join(before, STUDENT, "left")
    agg = flagged.groupBy("scholar_grade").agg(
        F.count(F.lit(1)).alias("students"), count_where(F.col("_seen").isNotNull()).alias("from_last_year")
    )
    return agg.select("scholar_grade", "students", "from_last_year", (F.col("students") - F.col("from_last_year")).alias("new_to_cohort"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades and schools of this year's cohort never seen in last year's
    training rows (null always counts as unseen), with their row counts."""
    src = load_sources(spark, data_dir)
    train = unpivot(build_features(src, TRAINING), ("scholar_grade", "school_name"), [])
    score = unpivot(build_features(src, SCORING), ("scholar_grade", "school_name"), [])
    seen = train.filter(F.col("value").isNotNull()).distinct()
    counts = score.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(seen, ["feature", "value"], "left_anti")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and null count of each numeric and yes-or-no input, last year's
    training rows against this year's scoring rows."""
    src = load_sources(spark, data_dir)

    def stats(df: DataFrame, side: str) -> DataFrame:
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in DRIFT_FEATURES])).alias("fv")
        ).select("fv.feature", "fv.v")
        return long.groupBy("feature").agg(F.avg("v").alias(f"{side}_mean"), count_where(F.col("v").isNull()).alias(f"{side}_nulls"))

    t = stats(build_features(src, TRAINING), "train")
    s = stats(build_features(src, SCORING), "score")
    return t.join(s, "feature", "full_outer").select("feature", "train_mean", "score_mean", "train_nulls", "score_nulls")


# Missing at least this share of the days counted so far makes a student
# chronically absent (excused and unexcused absences together).
CHRONIC_ABSENCE_SHARE = 0.1


def chronic_absence_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school of this year's cohort: students with counted days, and how
    many missed at least 10% of them, excused or not. Each student counts
    once, at the school of their latest countable day, with the day counts
    of the grade row the feature build keeps."""
    counts = CohortBuild(load_sources(spark, data_dir), SCORING).per_student
    missed = F.col("absent_days") + F.col("excused_absent_days")
    chronic = (F.col("total_days") > 0) & (missed >= F.lit(CHRONIC_ABSENCE_SHARE) * F.col("total_days"))
    agg = counts.groupBy(F.col("school_cd").alias("school_name")).agg(
        count_where(F.col("total_days") > 0).alias("students"), count_where(chronic).alias("chronically_absent")
    )
    return agg.select(
        "school_name", "students", "chronically_absent",
        F.when(F.col("students") > 0, F.col("chronically_absent") / F.col("students")).alias("chronic_share"),
    )


def approx_commute_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate commute-time quantiles over all commute records (rank
    error about 1/accuracy), computed with a mergeable sketch."""
    levels = [0.1, 0.25, 0.5, 0.75, 0.9]
    rec = S.commute_records(load_sources(spark, data_dir).commutes).filter(F.col("commute_time").isNotNull())
    q = rec.agg(F.percentile_approx("commute_time", levels, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("quantile"), F.col("q").alias("commute_time"))
    return q.select(F.explode(pairs).alias("p")).select(F.col("p.quantile").alias("quantile"), F.col("p.commute_time").alias("commute_time"))


def approx_distinct_students(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students per school and school year (HyperLogLog++)."""
    st = read_table(spark, data_dir, "daily_status")
    return st.groupBy("school_cd", "school_yr").agg(F.approx_count_distinct(STUDENT, rsd).alias("students"))


def approx_absence_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of this year's unexcused
    absence rates per school."""
    f = build_features(load_sources(spark, data_dir), SCORING)
    q = f.groupBy("school_name").agg(F.percentile_approx("absent_percent", [0.5, 0.9], accuracy).alias("q"))
    return q.select("school_name", F.col("q")[0].alias("absent_p50"), F.col("q")[1].alias("absent_p90"))
