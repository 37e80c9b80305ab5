"""Side relations reduced to one row per student before they meet the cohort.

Each reducer is a grouped aggregate on the student key, computed partially on
the map side, so duplicates and hot keys are collapsed before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    COMMUTE_OTHER,
    commute_bucket,
    commute_label,
    commute_seconds,
    count_where,
    day_number,
    gender_flag,
    nulls_last,
    start_of_day,
)
from cohortlens.operators.keys import first_per_key
from cohortlens.sources.tables import STUDENT

REPRIMAND_PREFIX = "REPRIMAND"
SUSPENSION_PREFIX = "SUSPENSION"


def latest_exit(exits: DataFrame, school_year: str) -> DataFrame:
    """Effective exit per student for one school year (aligned exits).

    An undated exit record outranks every dated one: last_sa_day is null if
    any record is undated, else the latest date. Order and repeats of the
    records do not matter.
    """
    yearly = exits.filter(F.col("school_year") == school_year)
    return latest_exit_by(yearly, [STUDENT])


def latest_exit_by(exits: DataFrame, keys: list[str]) -> DataFrame:
    """``latest_exit`` over any grouping of aligned exit records."""
    agg = exits.groupBy(*keys).agg(
        F.max(F.col("last_sa_day").isNull()).alias("_undated"),
        F.max("last_sa_day").alias("_latest"),
    )
    return agg.select(*keys, F.when(F.col("_undated"), F.lit(None)).otherwise(F.col("_latest")).cast("date").alias("last_sa_day"))


def enrollment_order():
    """Newest record first (a null date counts as the newest), then status in
    code-point order with nulls last."""
    d = F.col("date_key")
    return [d.isNotNull(), -day_number(d), *nulls_last("new_v_returning")]


def latest_enrollment(enrollments: DataFrame, school_year: str) -> DataFrame:
    """Most recent new-or-returning status per student for one school year,
    kept exactly as stored. Records dated after any as-of date still count."""
    yearly = enrollments.filter(F.col("school_yr") == school_year)
    return first_per_key(yearly, [STUDENT], enrollment_order(), ["new_v_returning", "date_key"])


def first_address(contacts: DataFrame) -> DataFrame:
    """Smallest non-null address per student in code-point order, exactly as
    stored; null when all of the student's addresses are null."""
    return contacts.groupBy(STUDENT).agg(F.min("address").alias("address"))


def commute_records(commutes: DataFrame) -> DataFrame:
    """Each commute record with its seconds, code and display label."""
    secs = commute_seconds("transit_time", "walking_time")
    return commutes.select(STUDENT, secs.alias("commute_time")).select(
        STUDENT,
        "commute_time",
        commute_bucket("commute_time").alias("commute"),
        commute_label(commute_bucket("commute_time")).alias("commute_label"),
    )


def student_commutes(commutes: DataFrame) -> DataFrame:
    """Per student: number of commute records and the smallest commute code,
    which is the code the feature build keeps."""
    return commute_records(commutes).groupBy(STUDENT).agg(
        F.count(F.lit(1)).alias("commute_rows"),
        F.min("commute").alias("commute"),
    )


def student_genders(profiles: DataFrame) -> DataFrame:
    """Per student: number of profile rows and the smallest gender flag (false
    before true), which is the flag the feature build keeps."""
    return profiles.groupBy(STUDENT).agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.min(gender_flag("gender")).alias("gender_female"),
    )


def incident_counts(
    incidents: DataFrame,
    as_of: dt.date,
    reprimand_start: dt.date,
    suspension_start: dt.date,
) -> DataFrame:
    """Reprimands and suspensions per student from their start dates through
    the whole of the as-of day, in one pass over the incidents.

    Only the calendar date of incident_dt counts. Type names match by
    case-sensitive prefix without trimming. Students with no counted
    incident get no row.
    """
    day = F.to_date("incident_dt")
    name = F.col("incidenttype_nm")
    lo = min(reprimand_start, suspension_start)
    is_rep = name.startswith(REPRIMAND_PREFIX) & (day >= F.lit(reprimand_start))
    is_sus = name.startswith(SUSPENSION_PREFIX) & (day >= F.lit(suspension_start))
    scoped = incidents.filter(
        (F.col("incident_dt") >= start_of_day(lo))
        & (F.col("incident_dt") < start_of_day(as_of + dt.timedelta(days=1)))
        & (name.startswith(REPRIMAND_PREFIX) | name.startswith(SUSPENSION_PREFIX))
    )
    counts = scoped.groupBy(STUDENT).agg(
        count_where(is_rep).alias("total_rep"),
        count_where(is_sus).alias("total_sus"),
    )
    return counts.filter((F.col("total_rep") > 0) | (F.col("total_sus") > 0))


def fill_missing_commute(df: DataFrame) -> DataFrame:
    return df.withColumn("commute", F.coalesce(F.col("commute"), F.lit(COMMUTE_OTHER)).cast("int"))
