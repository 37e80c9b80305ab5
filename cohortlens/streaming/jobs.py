"""Streaming versions of the running counts and the effective-exit table.

Each job reads a source table as a stream of arriving files, keeps its
aggregates in Structured Streaming state (checkpointed with the offsets, so a
restart neither loses nor double-counts rows) and emits, per micro-batch, the
updated rows of the keys that changed. A ``foreachBatch`` writer stores those
updates as the batch's own partition of a changelog table; rewriting the same
batch after a failure replaces that partition, so the sink is exactly-once.
The current table is, per key, the row of the latest batch. Every
SNAPSHOT_EVERY batches it is stored as a snapshot, so that reading it takes one
snapshot and the few batches since, however long the job has been running.

There is no watermark: late rows must still update their day or student, so
state is kept for every key, and it is bounded by the number of keys
(students, student-years, school-days), not by the number of rows. For very
large state, run with the RocksDB state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where
from cohortlens.operators.cohort import ABSENT, EXCUSED_NO, EXCUSED_YES, PRESENT, TARDY
from cohortlens.operators.keys import first_per_key
from cohortlens.operators.sides import REPRIMAND_PREFIX, SUSPENSION_PREFIX
from cohortlens.plans.summary_jobs import attendance_code_counts
from cohortlens.session import scratch_dir
from cohortlens.sources.sinks import partition_path, path_exists
from cohortlens.sources.tables import STUDENT, read_table_stream

BATCH = "batch_id"
# Batches after which the current table is stored whole; readers never read more batches than this.
SNAPSHOT_EVERY = 20


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its changelog table and its checkpoint.
    Reusing the same folder resumes the job from its last committed batch."""

    base: str

    @property
    def table(self) -> str:
        return f"{self.base.rstrip('/')}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.base.rstrip('/')}/checkpoint"

    def batch(self, batch_id: int) -> str:
        return partition_path(self.table, BATCH, batch_id)

    def snapshot(self, batch_id: int) -> str:
        """The current table as of the end of a batch."""
        return partition_path(f"{self.base.rstrip('/')}/snapshots", BATCH, batch_id)


def latest_log(spark: SparkSession, paths: StreamPaths, last_batch: int) -> DataFrame:
    """The newest snapshot before ``last_batch`` and the batches since, up to that one, with BATCH."""
    start = last_batch // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    # A table begun without snapshots gets its first one at the next turn; until then all its batches count.
    while start > 0 and not path_exists(spark, paths.snapshot(start - 1)):
        start -= SNAPSHOT_EVERY
    log = spark.read.option("basePath", paths.table).parquet(*[paths.batch(i) for i in range(start, last_batch + 1)])
    if start > 0:
        stored = spark.read.parquet(paths.snapshot(start - 1)).withColumn(BATCH, F.lit(start - 1))
        log = log.unionByName(stored)
    return log


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    return first_per_key(log, keys, [-F.col(BATCH)], [c for c in log.columns if c not in (*keys, BATCH)])


def rows_before(spark: SparkSession, paths: StreamPaths, keys: list[str], batch_id: int) -> DataFrame | None:
    """The current table as it was before a batch; None before the first one."""
    return latest_rows(latest_log(spark, paths, batch_id - 1), keys) if batch_id > 0 else None


def changelog_writer(paths: StreamPaths, keys: list[str]):
    """Writer of a batch's rows; a batch written again replaces its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.batch(batch_id))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            log = latest_log(batch.sparkSession, paths, batch_id)
            latest_rows(log, keys).write.mode("overwrite").parquet(paths.snapshot(batch_id))

    return write


def process_available(stream: DataFrame, paths: StreamPaths, write, max_wait_s: float | None = None) -> None:
    """Hand every file available now to ``write(batch, batch_id)``, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(max_wait_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_update_stream(updates: DataFrame, paths: StreamPaths, keys: list[str], max_wait_s: float | None = None) -> None:
    """Store the updates from every file available now.

    ``keys`` tell the rows of the current table apart."""
    process_available(updates, paths, changelog_writer(paths, keys), max_wait_s)


def last_batch(spark: SparkSession, paths: StreamPaths) -> int:
    """The number of the last batch written. Batches follow one another without gaps, so a few probes find it."""
    step = 1
    while path_exists(spark, paths.batch(step)):
        step *= 2
    low, high = step // 2, step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if path_exists(spark, paths.batch(middle)) else (low, middle)
    return low


def current_table(spark: SparkSession, paths: StreamPaths, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    return latest_rows(latest_log(spark, paths, last_batch(spark, paths)), keys).select(*columns)


def attendance_count_updates(status: DataFrame) -> DataFrame:
    """Running attendance code counts per (student, school year)."""
    s, e = F.col("attendance_status"), F.col("excused")
    agg = status.groupBy(STUDENT, "school_yr").agg(
        count_where(s == PRESENT).alias("present_days"),
        count_where(s == TARDY).alias("tardy_days"),
        count_where((s == ABSENT) & (e == EXCUSED_NO)).alias("absent_days"),
        count_where((s == ABSENT) & (e == EXCUSED_YES)).alias("excused_absent_days"),
    )
    total = F.col("present_days") + F.col("tardy_days") + F.col("absent_days") + F.col("excused_absent_days")
    return agg.withColumn("total_days", total.cast("long"))


ATTENDANCE_COLUMNS = [STUDENT, "school_yr", "present_days", "tardy_days", "absent_days", "excused_absent_days", "total_days"]


def streaming_attendance_counts(spark: SparkSession, data_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per student and school year, attendance code counts kept current as
    status rows arrive, late rows and corrections included."""
    paths = StreamPaths(base or scratch_dir(spark, "stream-attendance"))
    status = read_table_stream(spark, data_dir, "daily_status", max_files_per_trigger)
    run_update_stream(attendance_count_updates(status), paths, [STUDENT, "school_yr"])
    return current_table(spark, paths, [STUDENT, "school_yr"], ATTENDANCE_COLUMNS)


def incident_count_updates(incidents: DataFrame) -> DataFrame:
    """Running reprimand and suspension counts per student; an incident id
    seen before for the same student and kind, however long ago, is not counted
    again, and rows without an id are not counted."""
    name = F.col("incidenttype_nm")
    counted = incidents.filter(name.startswith(REPRIMAND_PREFIX) | name.startswith(SUSPENSION_PREFIX))
    kinds = counted.select("incident_id", F.col("idnumber").alias(STUDENT), name.startswith(REPRIMAND_PREFIX).alias("is_reprimand"))
    unique = kinds.dropDuplicates()
    known = F.col("incident_id").isNotNull()
    return unique.groupBy(STUDENT).agg(
        count_where(known & F.col("is_reprimand")).alias("reprimands"),
        count_where(known & ~F.col("is_reprimand")).alias("suspensions"),
    )


def streaming_incident_counts(spark: SparkSession, data_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reprimands and suspensions per student over all time, each incident
    counted once, kept current as incidents arrive."""
    paths = StreamPaths(base or scratch_dir(spark, "stream-incidents"))
    incidents = read_table_stream(spark, data_dir, "incidents", max_files_per_trigger)
    run_update_stream(incident_count_updates(incidents), paths, [STUDENT])
    return current_table(spark, paths, [STUDENT], [STUDENT, "reprimands", "suspensions"])


def exit_updates(exits: DataFrame) -> DataFrame:
    """Effective exit per (student, school year): null when any record is
    undated, else the latest date, whatever the arrival order."""
    agg = exits.filter(F.col("school_year").isNotNull()).groupBy(F.col("ioa_student_id").alias(STUDENT), "school_year").agg(
        F.max(F.col("last_day_at_school").isNull()).alias("undated"), F.max("last_day_at_school").alias("latest")
    )
    return agg.select(
        STUDENT, "school_year", F.when(F.col("undated"), F.lit(None)).otherwise(F.col("latest")).cast("date").alias("last_sa_day")
    )


def streaming_latest_exit(spark: SparkSession, data_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Effective-exit table kept current as departure records arrive."""
    paths = StreamPaths(base or scratch_dir(spark, "stream-exits"))
    exits = read_table_stream(spark, data_dir, "exits", max_files_per_trigger)
    run_update_stream(exit_updates(exits), paths, [STUDENT, "school_year"])
    return current_table(spark, paths, [STUDENT, "school_year"], [STUDENT, "school_year", "last_sa_day"])


SCHOOL_DAY_COLUMNS = ["date_key", "school_cd", "row_count", "present", "tardy", "absent", "not_applicable", "other"]


def streaming_school_daily_attendance(spark: SparkSession, data_dir: str, base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per school and day attendance code counts maintained from the status
    stream; a row loaded weeks late still updates its day."""
    paths = StreamPaths(base or scratch_dir(spark, "stream-school-days"))
    status = read_table_stream(spark, data_dir, "daily_status", max_files_per_trigger)
    run_update_stream(attendance_code_counts(status, ["date_key", "school_cd"]), paths, ["date_key", "school_cd"])
    return current_table(spark, paths, ["date_key", "school_cd"], SCHOOL_DAY_COLUMNS)
