"""Data-quality jobs over the raw sources, each ``(spark, data_dir, ...)``.

They profile keys and duplicates, quarantine status rows the attendance jobs
cannot interpret, and keep a clean status table with the newest version of
each student-day. Exact-duplicate checks compare whole rows; to keep that
affordable on the largest table, whole-row distinct counts run only on the
keys already known to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where, day_number, local_micros, normalize_grade, nulls_last
from cohortlens.operators.cohort import ABSENT, EXCUSED_NO, EXCUSED_YES, NOT_APPLICABLE, PRESENT, TARDY
from cohortlens.operators.keys import first_per_key, join_checked
from cohortlens.session import materialize, scratch_dir
from cohortlens.sources.sinks import merge_partitions, open_partitions, table_exists
from cohortlens.sources.tables import KEY_COLUMN, SCHEMAS, SOURCE_TABLES, STUDENT, read_table

# Grades the attendance jobs understand, as stored.
KNOWN_GRADES = ("K",) + tuple(str(g) for g in range(1, 13))
KNOWN_STATUSES = (PRESENT, TARDY, ABSENT, NOT_APPLICABLE)
ACCEPTED = "accepted"
REASONS = ("null_id", "null_date", "unknown_grade", "bad_status", "bad_excused", ACCEPTED)


def _distinct_count(*cols: str) -> F.Column:
    """Number of distinct values, a null counting as a value of its own."""
    return F.countDistinct(F.struct(*[F.col(c) for c in cols]))


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: row count, null keys, distinct keys, repeated keys and
    repeated rows of one table.

    Whole rows are not shuffled to find repeats. Rows are grouped by (key,
    two independent 64-bit row hashes): equal rows always share a group, and
    a hot key is spread over many groups. Groups of one row are distinct rows
    for certain; only the rows of groups with several rows (the repeats, plus
    any hash collision) are compared in full, so the count stays exact while
    the shuffle carries 24 bytes per row.
    """
    cols = [F.col(c) for c in df.columns]
    hashed = df.select(F.col(key).alias("_key"), F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    groups = hashed.groupBy("_key", "_h1", "_h2").agg(F.count(F.lit(1)).alias("n"))
    per_key = groups.groupBy("_key").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") == 1, F.lit(1)).otherwise(F.lit(0))).alias("single_groups")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count("_key").cast("long").alias("distinct_ids"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("n") > 1), F.lit(1))).cast("long").alias("repeated_ids"),
        F.coalesce(F.sum("single_groups"), F.lit(0)).cast("long").alias("single_rows"),
    )
    candidates = materialize(groups.filter(F.col("n") > 1).select("_key", "_h1", "_h2"))
    tagged = df.select("*", F.col(key).alias("_key"), F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    candidates = candidates.select(*[F.col(c).alias(f"{c}_of") for c in ("_key", "_h1", "_h2")])
    same = F.col("_key").eqNullSafe(F.col("_key_of")) & (F.col("_h1") == F.col("_h1_of")) & (F.col("_h2") == F.col("_h2_of"))
    repeated = join_checked(tagged, candidates, same, "left_semi").drop("_key", "_h1", "_h2")
    distinct_repeated = repeated.distinct().agg(F.count(F.lit(1)).cast("long").alias("distinct_repeated"))
    both = totals.unionByName(distinct_repeated, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("row_count", "null_ids", "distinct_ids", "repeated_ids", "single_rows", "distinct_repeated")]
    )
    return both.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("null_ids", F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
        (
            F.coalesce("row_count", F.lit(0)) - F.coalesce("single_rows", F.lit(0)) - F.coalesce("distinct_repeated", F.lit(0))
        ).cast("long").alias("repeated_rows"),
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: rows, and nulls, distinct values and repeats of its
    student key, plus exactly repeated rows."""
    out = None
    for name in SOURCE_TABLES:
        part = key_profile(read_table(spark, data_dir, name), name, KEY_COLUMN[name])
        out = part if out is None else out.unionByName(part)
    return out


def status_rejection_reason() -> F.Column:
    """First reason a status row cannot be used, or 'accepted'. Nothing is
    trimmed or case-folded."""
    s, e = F.col("attendance_status"), F.col("excused")
    return (
        F.when(F.col(STUDENT).isNull(), F.lit("null_id"))
        .when(F.col("date_key").isNull(), F.lit("null_date"))
        .when(F.col("scholar_grade").isNull() | ~F.col("scholar_grade").isin(*KNOWN_GRADES), F.lit("unknown_grade"))
        .when(s.isNull() | ~s.isin(*KNOWN_STATUSES), F.lit("bad_status"))
        .when((s == ABSENT) & (e.isNull() | ~e.isin(EXCUSED_YES, EXCUSED_NO)), F.lit("bad_excused"))
        .otherwise(F.lit(ACCEPTED))
    )


def validate_status(daily_status: DataFrame, out_path: str) -> DataFrame:
    """Classify every status row and write it, in one pass, to a table
    partitioned by ``reason``: ``reason=accepted`` is the clean status table
    and every other partition is the quarantine with its reason. Returns the
    written table."""
    checked = daily_status.withColumn("reason", status_rejection_reason())
    with open_partitions(daily_status.sparkSession, len(REASONS)):
        checked.write.mode("overwrite").partitionBy("reason").parquet(out_path)
    return daily_status.sparkSession.read.parquet(out_path)


def clean_status(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason") == ACCEPTED).drop("reason")


def quarantined_status(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason") != ACCEPTED)


def status_row_rejections(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows per rejection reason (or 'accepted') after writing the clean and
    quarantine tables."""
    path = out_path or scratch_dir(spark, "status-validated")
    validated = validate_status(read_table(spark, data_dir, "daily_status"), path)
    return validated.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


def status_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-days with several status rows, and how the copies differ. Rows without a student or date form groups too."""
    st = read_table(spark, data_dir, "daily_status")
    keys = [STUDENT, "date_key"]
    repeated = materialize(st.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(*keys))
    same_day = F.col(STUDENT).eqNullSafe(F.col("student")) & F.col("date_key").eqNullSafe(F.col("day"))
    dup_rows = join_checked(st, repeated.toDF("student", "day"), same_day, "left_semi")
    agg = dup_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_count("attendance_status").alias("distinct_statuses"),
        _distinct_count("scholar_grade").alias("distinct_grades"),
        _distinct_count(*SCHEMAS["daily_status"].fieldNames()).alias("distinct_rows"),
    )
    return agg.select(
        *keys,
        "row_count",
        "distinct_statuses",
        "distinct_grades",
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys of each side table whose student never appears
    in daily status.

    The keys of all tables are stacked and counted per student in one hash
    aggregate, so nothing is joined or sorted, and a student with very many rows
    is added up before the shuffle.
    """
    sides = [name for name in SOURCE_TABLES if name != "daily_status"]
    keys = None
    for name in SOURCE_TABLES:
        part = read_table(spark, data_dir, name).select(F.lit(name).alias("table_name"), F.col(KEY_COLUMN[name]).alias(STUDENT))
        keys = part if keys is None else keys.unionByName(part)
    of = F.col("table_name")
    students = keys.filter(F.col(STUDENT).isNotNull()).groupBy(STUDENT).agg(
        F.max(of == "daily_status").alias("known"), *[count_where(of == name).alias(name) for name in sides]
    )
    orphans = students.filter(~F.col("known"))
    totals = orphans.agg(*[F.struct(F.coalesce(F.sum(n), F.lit(0)).alias("orphan_rows"), count_where(F.col(n) > 0).alias("orphan_ids")).alias(n) for n in sides])
    return totals.select(F.inline(F.array(*[F.struct(F.lit(n).alias("table_name"), f"{n}.orphan_rows", f"{n}.orphan_ids") for n in sides])))


# The date comes first: rows grouped in this order can be written by date as they are.
STATUS_KEY = ["date_key", STUDENT, "scholar_grade", "school_cd"]


def version_order() -> list[F.Column]:
    """Order of the versions of a status row, the one to keep first: the newest
    loaded; ties on loaded_at go to the smallest remaining columns, text in
    code-point order, false before true, nulls last."""
    loaded = F.col("loaded_at")
    order = [loaded.isNull(), -local_micros(loaded)]
    for c in ("attendance_status", "excused", "ell_status", "sped_status", "frpl_status", "school_yr"):
        order += nulls_last(c)
    return order


def latest_versions(daily_status: DataFrame) -> DataFrame:
    """Newest loaded version of each (student, day, grade, school), nulls equal as keys."""
    cols = SCHEMAS["daily_status"].fieldNames()
    payload = [c for c in cols if c not in STATUS_KEY]
    kept = first_per_key(daily_status, STATUS_KEY, version_order(), payload)
    return kept.select(*cols)


def latest_by_date(daily_status: DataFrame) -> DataFrame:
    """``latest_versions``, each date's rows together and in one task: what writing them by date needs, from one shuffle."""
    return latest_versions(daily_status.repartition("date_key"))


def upsert_status_versions(incoming: DataFrame, table_path: str, table_exists: bool) -> DataFrame:
    """Merge status rows into the clean status table at ``table_path``,
    partitioned by date_key: for every key the newest loaded version wins.

    Only the date partitions that ``incoming`` touches are rewritten. The
    merged rows are checkpointed before the write, so the job never reads the
    files it replaces, and rerunning the same merge yields the same table.
    """
    spark = incoming.sparkSession
    cols = SCHEMAS["daily_status"].fieldNames()
    merged = latest_by_date(incoming.select(*cols))
    if table_exists:
        # Rows without a date share a partition, which is rewritten like any other.
        days = incoming.select(F.col("date_key").alias("day")).distinct()
        stored = spark.read.schema(SCHEMAS["daily_status"]).parquet(table_path)
        current = stored.join(days, F.col("date_key").eqNullSafe(F.col("day")), "left_semi")
        merged = materialize(latest_by_date(incoming.select(*cols).unionByName(current.select(*cols))))
    merge_partitions(merged, table_path, "date_key")
    return spark.read.schema(SCHEMAS["daily_status"]).parquet(table_path).select(*cols)


def status_latest_version(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the whole daily status table into a clean status table and
    return that table: one row per key, the newest loaded version."""
    path = table_path or scratch_dir(spark, "status-clean")
    exists = table_path is not None and table_exists(spark, path)
    return upsert_status_versions(read_table(spark, data_dir, "daily_status"), path, exists)


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose profile rows disagree, with distinct values per column."""
    p = read_table(spark, data_dir, "profiles")
    agg = p.groupBy(STUDENT).agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_count("gender", "ispreregistered", "last_sa_day").alias("distinct_rows"),
        _distinct_count("gender").alias("distinct_genders"),
        _distinct_count("ispreregistered").alias("distinct_preregistered"),
        _distinct_count("last_sa_day").alias("distinct_last_days"),
    )
    return agg.filter(F.col("distinct_rows") >= 2).select(
        STUDENT, "row_count", "distinct_genders", "distinct_preregistered", "distinct_last_days"
    )


def enrollment_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day enrollment records with two or more different statuses."""
    e = read_table(spark, data_dir, "enrollments")
    agg = e.groupBy(STUDENT, "school_yr", "date_key").agg(
        F.countDistinct("new_v_returning").alias("statuses"), F.count(F.lit(1)).alias("row_count")
    )
    return agg.filter(F.col("statuses") >= 2)


def school_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students at more than one school within a school year, with their
    first and last school (ties on a day to the smallest school code). Rows
    without a date count as schools but are neither first nor last."""
    st = read_table(spark, data_dir, "daily_status")
    s = F.col("attendance_status")
    days = st.filter(s.isNotNull() & (s != NOT_APPLICABLE) & F.col("school_cd").isNotNull() & F.col("school_yr").isNotNull())
    dated = F.col("date_key").isNotNull()
    agg = days.groupBy(STUDENT, "school_yr").agg(
        F.countDistinct("school_cd").alias("schools"),
        F.min(F.when(dated, F.struct(day_number("date_key").alias("d"), F.col("school_cd").alias("s")))).alias("first"),
        F.min(F.when(dated, F.struct((-day_number("date_key")).alias("d"), F.col("school_cd").alias("s")))).alias("last"),
    )
    return agg.filter(F.col("schools") >= 2).select(
        STUDENT, "school_yr", "schools", F.col("first.s").alias("first_school"), F.col("last.s").alias("last_school")
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school year and school: countable status rows (status neither null
    nor 'N/A') and how many fall outside their grade's calendar window for
    that year, before its first day, after its last day, or in a grade or
    year without a calendar row (such as 'PK' or a null grade), with the
    first and last status day. A school whose rows sit outside the windows
    points at calendar rows that no longer match that school; the attendance
    jobs silently drop those rows.

    A grade's window runs from its earliest first day to its latest last day
    in the year. The calendar holds one row per year and grade, so it is
    broadcast; the aggregate is computed partially on the map side, so a
    school with a large share of the rows does not load one task.
    """
    s = F.col("attendance_status")
    rows = read_table(spark, data_dir, "daily_status").filter(s.isNotNull() & (s != NOT_APPLICABLE)).select(
        "school_yr", "school_cd", "date_key", normalize_grade("scholar_grade").alias("scholar_grade")
    )
    windows = (
        read_table(spark, data_dir, "school_calendar")
        .groupBy(F.col("school_year").alias("school_yr"), "scholar_grade")
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    )
    joined = rows.join(F.broadcast(windows), ["school_yr", "scholar_grade"], "left")
    d = F.col("date_key")
    agg = joined.groupBy("school_yr", "school_cd").agg(
        F.count(F.lit(1)).alias("status_rows"),
        count_where(F.col("start_date").isNull()).alias("no_calendar_rows"),
        count_where(d < F.col("start_date")).alias("before_start_rows"),
        count_where(d > F.col("end_date")).alias("after_end_rows"),
        F.min(d).alias("first_day"),
        F.max(d).alias("last_day"),
    )
    outside = F.col("no_calendar_rows") + F.col("before_start_rows") + F.col("after_end_rows")
    return agg.select(
        "school_yr",
        "school_cd",
        "status_rows",
        "no_calendar_rows",
        "before_start_rows",
        "after_end_rows",
        outside.alias("outside_rows"),
        "first_day",
        "last_day",
    )
