"""Runs of consecutive unexcused absences per student.

A student's counted days are the distinct dates among their countable window
rows (any cohort grade). When a day has several rows (repeats, corrections,
a second grade or school), the row loaded last decides the day; a row without
a load time is older than any row with one, and among rows loaded at the same
latest time an unexcused absence wins, so an ambiguous day is flagged rather
than hidden. A run is a maximal sequence of the student's counted days, in
date order, that are all unexcused absences; days without a countable row
(weekends, holidays, missing rows) neither extend nor break a run.

Plan: the rows are first collapsed to one row per (student, day) with an
aggregate that combines partially on the map side, so a student with many
repeated rows sends at most one row per day and map task through the shuffle.
After that a student holds at most one row per calendar day, which bounds the
per-student window below. Run ids come from one running sum per student
(the number of non-absence days so far), and the run aggregates group by the
student key the window already partitioned on, so they add no shuffle; the
day totals take one more small shuffle of per-task partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where, local_micros
from cohortlens.operators.cohort import ABSENT, EXCUSED_NO
from cohortlens.sources.tables import STUDENT

# Stands for a missing load time: below the microseconds of year 1.
UNKNOWN_LOAD = -(2**61)

STREAK_COLUMNS = (
    "sa_scholar_id",
    "counted_days",
    "unexcused_days",
    "last_counted_day",
    "longest_streak",
    "longest_streak_start",
    "longest_streak_end",
    "current_streak",
)


def day_states(window_rows: DataFrame) -> DataFrame:
    """One row per (student, day): ``unexcused`` is whether the deciding row
    of the day is an unexcused absence. ``window_rows`` needs ``loaded_at``."""
    unexcused = F.coalesce((F.col("attendance_status") == ABSENT) & (F.col("excused") == EXCUSED_NO), F.lit(False))
    # The version key packs (load time, unexcused) into one bigint, twice the
    # load time in microseconds plus the flag, so the collapse is a hash
    # aggregate. Every valid timestamp fits; a missing load time sorts below
    # all of them.
    micros = F.coalesce(local_micros("loaded_at"), F.lit(UNKNOWN_LOAD))
    version = micros * 2 + unexcused.cast("long")
    days = window_rows.groupBy(STUDENT, "date_key").agg(F.max(version).alias("v"))
    return days.select(STUDENT, "date_key", (F.pmod(F.col("v"), F.lit(2)) == 1).alias("unexcused"))


def absence_streaks(window_rows: DataFrame) -> DataFrame:
    """Per student with a counted day: counted days, unexcused-absence days,
    the last counted day, the longest run (its length, first and last day;
    the most recent of equally long runs; 0 and nulls without one) and the
    current run, the one that ends on the last counted day (0 if that day is
    not an unexcused absence)."""
    days = day_states(window_rows)
    so_far = Window.partitionBy(STUDENT).orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = days.withColumn("run_id", F.sum(F.when(F.col("unexcused"), F.lit(0)).otherwise(F.lit(1))).over(so_far))
    runs = (
        marked.filter(F.col("unexcused"))
        .groupBy(STUDENT, "run_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    )
    per_student_runs = runs.groupBy(STUDENT).agg(
        F.max(F.struct(F.col("n"), F.col("last"), F.col("first"))).alias("longest"),
        F.max(F.struct(F.col("last"), F.col("n"))).alias("latest"),
    )
    per_student_days = marked.groupBy(STUDENT).agg(
        F.count(F.lit(1)).alias("counted_days"),
        count_where(F.col("unexcused")).alias("unexcused_days"),
        F.max("date_key").alias("last_counted_day"),
    )
    joined = per_student_days.join(per_student_runs, STUDENT, "left")
    current = F.when(F.col("latest.last") == F.col("last_counted_day"), F.col("latest.n")).otherwise(F.lit(0))
    return joined.select(
        STUDENT,
        F.col("counted_days").cast("long").alias("counted_days"),
        F.col("unexcused_days").cast("long").alias("unexcused_days"),
        "last_counted_day",
        F.coalesce(F.col("longest.n"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("longest.first").alias("longest_streak_start"),
        F.col("longest.last").alias("longest_streak_end"),
        F.coalesce(current, F.lit(0)).cast("long").alias("current_streak"),
    )
