"""Students over time: dated periods of their statuses, and who is missing from the risk report and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import local_micros
from cohortlens.operators.cohort import NOT_APPLICABLE, NOT_PREREGISTERED, PRESENT, TARDY, qualifying_profiles
from cohortlens.plans.features import CohortBuild
from cohortlens.session import scratch_dir
from cohortlens.sources.tables import STUDENT, load_sources, read_table, school_years
from cohortlens.spec import SCORING

STATUS_ATTRIBUTES = ("scholar_grade", "school_cd", "ell_status", "sped_status", "frpl_status")
HISTORY_SCHEMA = f"{STUDENT} bigint, value string, valid_from date, valid_to date, days bigint, attribute string"


def status_periods(daily_status: DataFrame) -> DataFrame:
    """Each student's statuses as periods: one row per run of dates with the same value of an attribute.

    Of several values on one date the last loaded counts, then the smallest.
    Dates without a value neither end a period nor count as its days. Rows
    without a student or date are ignored.

    Rows are dealt out and ordered by student and date once, which serves both the
    reduction to one row per date and the periods of all attributes. Periods are
    counted by hash, so memory does not grow with their days.
    """
    loaded = F.col("loaded_at")
    newest = [loaded.isNull().alias("unloaded"), (-local_micros(loaded)).alias("age")]

    def value_of_day(name: str):
        value = F.col(name).cast("string")
        return F.min(F.when(value.isNotNull(), F.struct(*newest, value.alias("value"))))["value"].alias(name)

    known = daily_status.where(F.col(STUDENT).isNotNull() & F.col("date_key").isNotNull())
    known = known.select(STUDENT, "date_key", "loaded_at", *STATUS_ATTRIBUTES).repartition(STUDENT)
    days = known.groupBy(STUDENT, "date_key").agg(*map(value_of_day, STATUS_ATTRIBUTES))
    so_far = Window.partitionBy(STUDENT).orderBy("date_key")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    changed = [(F.col(a).isNotNull() & ~F.col(a).eqNullSafe(F.last(a, ignorenulls=True).over(before))).cast("int").alias(f"{a}_new") for a in STATUS_ATTRIBUTES]
    days = days.select("*", *changed)
    days = days.select("*", *[F.sum(f"{a}_new").over(so_far).alias(f"{a}_period") for a in STATUS_ATTRIBUTES])
    each = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), F.col(f"{a}_period").alias("period")) for a in STATUS_ATTRIBUTES])
    rows = days.select(STUDENT, "date_key", F.inline(each)).where("value is not null")
    # A period has one value; as a key it needs no ordering of the rows, which picking one of its texts would.
    periods = rows.groupBy(STUDENT, "attribute", "period", "value").agg(
        F.min("date_key").alias("valid_from"), F.max("date_key").alias("valid_to"), F.count("*").alias("days")
    )
    return periods.select(STUDENT, "attribute", "value", "valid_from", "valid_to", "days")


def student_status_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the periods of all students' grades, schools and support statuses as a table, and return it.

    The table has one partition per attribute, so a lookup of one reads no other.
    """
    path = table_path or scratch_dir(spark, "status-history")
    status_periods(read_table(spark, data_dir, "daily_status")).write.mode("overwrite").partitionBy("attribute").parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(STUDENT, "attribute", "value", "valid_from", "valid_to", "days")


def missing_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with a countable status this school year who get no risk score, the first reason for it, and their last attended day.

    All relations are reduced to one row per student before they are joined.
    """
    sources, spec = load_sources(spark, data_dir), SCORING
    build = CohortBuild(sources, spec)
    first_day = {name: start for name, start, _ in school_years(spark, data_dir)}.get(spec.school_year)
    day, code = F.col("date_key"), F.col("attendance_status")
    this_year = sources.daily_status.where(day.between(F.lit(first_day).cast("date"), F.lit(spec.as_of)) & F.col(STUDENT).isNotNull())
    seen = this_year.groupBy(STUDENT).agg(
        F.max(code != NOT_APPLICABLE).alias("seen"),
        F.max(day == F.lit(spec.as_of)).alias("on_date"),
        F.max(F.when(code.isin(PRESENT, TARDY), day)).alias("last_attended_day"),
    ).where("seen")
    profiles = sources.profiles.groupBy(STUDENT).agg(F.coalesce(F.max(F.col("ispreregistered") == NOT_PREREGISTERED), F.lit(False)).alias("registered"))
    on_roster = qualifying_profiles(sources.profiles, spec.as_of).select(STUDENT).distinct().withColumn("on_roster", F.lit(True))
    calendar = build.pairs.where("start_date is not null").select(STUDENT).distinct().withColumn("has_calendar", F.lit(True))
    wide = seen
    for side in (profiles, on_roster, calendar, build.countable_students):
        wide = wide.join(side, STUDENT, "left")
    reason = (
        F.when(F.col("registered").isNull(), "no_profile")
        .when(~F.col("registered"), "preregistered")
        .when(F.col("on_roster").isNull(), "roster_departed")
        .when(~F.col("on_date"), "no_status_on_date")
        .when(F.col("has_calendar").isNull(), "no_calendar")
        .when(F.col("has_features").isNull(), "no_countable_day")
        .otherwise("early_leaver")
    )
    return wide.where(~F.coalesce("has_features", F.lit(False))).select(STUDENT, reason.alias("reason"), "last_attended_day")
