"""Jobs over the stream of daily status rows that remember what was loaded before.

Rows arrive in the order of their load times. Every micro-batch is compared with
the rows stored for its keys and written as the batch's own part of a changelog
table (see ``jobs``), so a batch that is repeated after a failure replaces its
own rows. Within a batch, windows over the load times work out what held at each
of them: the results do not depend on how the stream is cut into batches, and a
long backlog needs no loop over its nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where, covering_years
from cohortlens.operators.cohort import ABSENT, EXCUSED_NO
from cohortlens.operators.keys import join_checked
from cohortlens.plans.audit_jobs import STATUS_KEY, version_order
from cohortlens.session import materialize, scratch_dir
from cohortlens.sources.tables import SCHEMAS, STUDENT, read_table_stream, school_years
from cohortlens.streaming.jobs import BATCH, StreamPaths, changelog_writer, current_table, process_available, rows_before

STATUS_COLUMNS = SCHEMAS["daily_status"].fieldNames()
# What a row says about its student-day. The load time alone is no change.
CONTENT = [c for c in STATUS_COLUMNS if c not in (*STATUS_KEY, "loaded_at")]


def nightly_versions(incoming: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per key and night of loading, what the clean table holds after the night and held before it.

    ``stored`` has the clean table's rows with ``before``, their content before
    the night that loaded them. A night that began in an earlier batch is thus
    compared with the same rows as if it had come whole; ``old`` tells what was
    known of it. The rows are dealt out and ordered by key once, for the nights
    as well as for what came before each.
    """
    content = F.struct(*CONTENT)
    unknown = F.when(F.lit(False), F.struct(content.alias("before"), content.alias("after")))
    rows = incoming.select(*STATUS_COLUMNS, unknown.alias("old"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*STATUS_COLUMNS, F.struct("before", content.alias("after")).alias("old")))
    order = [o.alias(f"_o{i}") for i, o in enumerate(version_order())]
    nights = rows.repartition(*STATUS_KEY).groupBy(*STATUS_KEY, F.to_date("loaded_at").alias("load_date")).agg(
        F.min(F.struct(*order, "loaded_at", *CONTENT)).alias("newest"),
        F.max("old").alias("old"),
        count_where(F.col("old").isNull()).alias("row_count"),
    )
    nights = nights.withColumn("after", F.struct(*[F.col(f"newest.{c}").alias(c) for c in CONTENT]))
    in_order = Window.partitionBy(*STATUS_KEY).orderBy("load_date")
    before = F.when(F.col("old").isNotNull(), F.col("old.before")).otherwise(F.lag("after").over(in_order))
    is_last = F.lead(F.lit(True)).over(in_order).isNull()
    return nights.select(*STATUS_KEY, "load_date", "newest.loaded_at", "row_count", "old", "after", before.alias("before"), is_last.alias("is_last"))


def night_log(nights: DataFrame) -> DataFrame:
    """Per night, the rows loaded and what they add to the counts of new and changed keys."""

    def changed(before, after):
        return (before.isNotNull() & ~before.eqNullSafe(after)).cast("long")

    known = F.col("old").isNotNull()
    counted = F.when(known, changed(F.col("old.before"), F.col("old.after"))).otherwise(0)
    return nights.groupBy("load_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.when(F.col("date_key") < F.col("load_date"), F.col("row_count")).otherwise(0)).alias("late_rows"),
        count_where(~known & F.col("before").isNull()).alias("new_keys"),
        F.sum(changed(F.col("before"), F.col("after")) - counted).alias("changed_keys"),
    )


def load_nights(spark: SparkSession, data_dir: str, base: str, max_files_per_trigger: int | None = None) -> None:
    """Merge the status rows that arrived since the last call into the clean table under ``base``, and log their nights."""
    table, log = StreamPaths(base), f"{base}/nights"
    store = changelog_writer(table, STATUS_KEY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = rows_before(batch.sparkSession, table, STATUS_KEY, batch_id)
        if stored is not None:
            # At most one row for each calendar day.
            days = batch.select(F.col("date_key").alias("day")).distinct()
            stored = stored.join(F.broadcast(days), F.col("date_key").eqNullSafe(F.col("day")), "left_semi")
        nights = materialize(nightly_versions(batch, stored))
        night_log(nights).coalesce(1).write.mode("overwrite").parquet(f"{log}/{BATCH}={batch_id}")
        store(nights.where(F.col("is_last") & (F.col("row_count") > 0)).select(*STATUS_KEY, "loaded_at", "after.*", "before"), batch_id)

    process_available(read_table_stream(spark, data_dir, "daily_status", max_files_per_trigger), table, merge)


def clean_status_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean table under ``base``: the newest loaded row of every student, day, grade and school."""
    return current_table(spark, StreamPaths(base), STATUS_KEY, STATUS_COLUMNS)


def nightly_status_load(spark: SparkSession, data_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per night of loading, how many status rows came, how many were late, how
    many student-days were new or changed, and the size of the clean table after it."""
    base = base or scratch_dir(spark, "stream-nights")
    load_nights(spark, data_dir, base, max_files_per_trigger)
    counts = ["row_count", "late_rows", "new_keys", "changed_keys"]
    nights = spark.read.parquet(f"{base}/nights").groupBy("load_date").agg(*[F.sum(c).alias(c) for c in counts]).where("row_count > 0")
    # One row per night, so a single task can add them up.
    return nights.select("load_date", *counts, F.sum("new_keys").over(Window.orderBy("load_date")).alias("table_rows"))


ALERT_DAYS = 10
STUDENT_YEAR = [STUDENT, "school_year"]
ABSENCE_KEY = [*STUDENT_YEAR, "date_key"]


def absence_versions(status: DataFrame, years: list[tuple]) -> DataFrame:
    """Every loaded version of a student's day within a school year: whether it says absent without excuse."""
    absent = (F.col("attendance_status") == ABSENT) & (F.col("excused") == EXCUSED_NO)
    year = F.explode(covering_years("date_key", years)).alias("school_year")
    return status.select(STUDENT, year, "date_key", "loaded_at", F.coalesce(absent, F.lit(False)).alias("absent"))


def by_load_time(versions: DataFrame) -> DataFrame:
    """One version per day and load time; rows loaded together say absent if one of them does."""
    return versions.groupBy(*ABSENCE_KEY, "loaded_at").agg(F.max("absent").alias("absent"))


def first_alerts(versions: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """Per student and school year, the first load time at which ``days`` days
    or more stood as absent, and the latest of them."""
    of_day = Window.partitionBy(*ABSENCE_KEY).orderBy("loaded_at")
    absent = F.col("absent").cast("int")
    steps = versions.select(
        "*", (absent - F.coalesce(F.lag(absent).over(of_day), F.lit(0))).alias("step"), F.lead("loaded_at").over(of_day).alias("replaced_at")
    )
    # The running total takes all rows of one load time together.
    total = F.sum("step").over(Window.partitionBy(*STUDENT_YEAR).orderBy("loaded_at"))
    reached = F.min(F.when(F.col("total") >= days, F.col("loaded_at"))).over(Window.partitionBy(*STUDENT_YEAR))
    alerted = steps.withColumn("total", total).withColumn("alerted_at", reached)
    standing = F.col("absent") & (F.col("loaded_at") <= F.col("alerted_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("alerted_at")))
    return alerted.where(standing).groupBy(*STUDENT_YEAR, "alerted_at").agg(F.max("date_key").alias("latest_absence"))


def streaming_absence_alerts(spark: SparkSession, data_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per student and school year, raised as soon as the loaded rows
    show ten days of unexcused absence. Corrections can take absences back
    before the alert, but not the alert."""
    base = base or scratch_dir(spark, "stream-alerts")
    days, alerts = StreamPaths(base), StreamPaths(f"{base}/alerts")
    store_days, store_alerts = changelog_writer(days, ABSENCE_KEY), changelog_writer(alerts, STUDENT_YEAR)
    years = school_years(spark, data_dir)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        versions = materialize(by_load_time(absence_versions(batch, years)))
        stored, raised = rows_before(session, days, ABSENCE_KEY, batch_id), rows_before(session, alerts, STUDENT_YEAR, batch_id)
        known = versions
        if stored is not None:
            students = materialize(versions.select(*STUDENT_YEAR).distinct())
            known = by_load_time(versions.unionByName(join_checked(stored, students, STUDENT_YEAR, "left_semi").select(*versions.columns)))
        found = first_alerts(known)
        store_alerts(found if raised is None else found.join(raised, STUDENT_YEAR, "left_anti"), batch_id)
        newest = versions.groupBy(*ABSENCE_KEY).agg(F.max(F.struct("loaded_at", "absent")).alias("newest"))
        store_days(newest.select(*ABSENCE_KEY, "newest.*"), batch_id)

    process_available(read_table_stream(spark, data_dir, "daily_status", max_files_per_trigger), days, raise_alerts)
    return current_table(spark, alerts, STUDENT_YEAR, [*STUDENT_YEAR, "alerted_at", "latest_absence"])
