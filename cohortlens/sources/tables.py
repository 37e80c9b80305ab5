"""Declared schemas of the source tables and readers that align their keys.

Tables are read with their declared schema, never inferred, and only the
columns a plan uses survive Catalyst's column pruning down to the Parquet scan.
The student key has three names in the warehouse (``sa_scholar_id``,
``ioa_student_id`` in exits, ``idnumber`` in incidents); ``load_sources``
renames them all to ``sa_scholar_id`` so that every later join and aggregate
uses one key of one type.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STUDENT = "sa_scholar_id"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "daily_status": _schema(
        ("sa_scholar_id", T.LongType()),
        ("date_key", T.DateType()),
        ("scholar_grade", T.StringType()),
        ("school_cd", T.StringType()),
        ("ell_status", T.BooleanType()),
        ("sped_status", T.BooleanType()),
        ("frpl_status", T.BooleanType()),
        ("school_yr", T.StringType()),
        ("attendance_status", T.StringType()),
        ("excused", T.StringType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "profiles": _schema(
        ("sa_scholar_id", T.LongType()),
        ("gender", T.StringType()),
        ("ispreregistered", T.StringType()),
        ("last_sa_day", T.DateType()),
    ),
    "exits": _schema(
        ("ioa_student_id", T.LongType()),
        ("last_day_at_school", T.DateType()),
        ("school_year", T.StringType()),
        ("exit_reason", T.StringType()),
        ("recorded_at", T.TimestampNTZType()),
    ),
    "enrollments": _schema(
        ("sa_scholar_id", T.LongType()),
        ("school_yr", T.StringType()),
        ("new_v_returning", T.StringType()),
        ("date_key", T.DateType()),
    ),
    "contacts": _schema(
        ("sa_scholar_id", T.LongType()),
        ("address", T.StringType()),
        ("contact_type", T.StringType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "commutes": _schema(
        ("sa_scholar_id", T.LongType()),
        ("transit_time", T.StringType()),
        ("walking_time", T.StringType()),
        ("computed_at", T.TimestampNTZType()),
    ),
    "incidents": _schema(
        ("incident_id", T.LongType()),
        ("idnumber", T.LongType()),
        ("incidenttype_nm", T.StringType()),
        ("incident_dt", T.TimestampNTZType()),
    ),
    "school_calendar": _schema(
        ("school_year", T.StringType()),
        ("scholar_grade", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
}

# Where each source keeps its student key.
KEY_COLUMN: dict[str, str] = {
    "daily_status": "sa_scholar_id",
    "profiles": "sa_scholar_id",
    "exits": "ioa_student_id",
    "enrollments": "sa_scholar_id",
    "contacts": "sa_scholar_id",
    "commutes": "sa_scholar_id",
    "incidents": "idnumber",
}

SOURCE_TABLES = tuple(KEY_COLUMN)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet``, a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table as stored, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one source table as a stream of arriving files.

    A table stored as a folder is streamed file by file. A table stored as a
    single file is streamed from its parent folder restricted to that file
    name, because a file stream source watches folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


@dataclass(frozen=True)
class Sources:
    """The seven sources and the calendar, with the student key aligned.

    exits:     sa_scholar_id, last_sa_day, school_year, exit_reason, recorded_at
    incidents: incident_id, sa_scholar_id, incidenttype_nm, incident_dt
    The others keep their stored column names.
    """

    daily_status: DataFrame
    profiles: DataFrame
    exits: DataFrame
    enrollments: DataFrame
    contacts: DataFrame
    commutes: DataFrame
    incidents: DataFrame
    calendar: DataFrame

    def with_status(self, daily_status: DataFrame) -> "Sources":
        """The same sources over another daily status relation."""
        return Sources(
            daily_status,
            self.profiles,
            self.exits,
            self.enrollments,
            self.contacts,
            self.commutes,
            self.incidents,
            self.calendar,
        )


def align_exits(exits: DataFrame) -> DataFrame:
    return exits.select(
        F.col("ioa_student_id").alias(STUDENT),
        F.col("last_day_at_school").alias("last_sa_day"),
        "school_year",
        "exit_reason",
        "recorded_at",
    )


def align_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "incident_id",
        F.col("idnumber").alias(STUDENT),
        "incidenttype_nm",
        "incident_dt",
    )


def school_years(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Name, first and last day of every school year of the calendar, over all grades."""
    rows = read_table(spark, data_dir, "school_calendar").groupBy("school_year").agg(F.min("start_date"), F.max("end_date"))
    return [tuple(row) for row in rows.collect()]


def load_sources(spark: SparkSession, data_dir: str) -> Sources:
    """All sources of ``data_dir`` with declared schemas and one key name."""
    def r(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return Sources(
        daily_status=r("daily_status"),
        profiles=r("profiles"),
        exits=align_exits(r("exits")),
        enrollments=r("enrollments"),
        contacts=r("contacts"),
        commutes=r("commutes"),
        incidents=align_incidents(r("incidents")),
        calendar=r("school_calendar"),
    )


def source_version(spark: SparkSession, data_dir: str) -> str:
    """A key of the files that hold the sources: it changes when one is added, removed or written anew. No rows are read."""
    paths = [table_path(data_dir, name) for name in SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.xxhash64("path", "length", F.col("modificationTime").cast("double")).cast("decimal(38,0)")
    return "-".join(map(str, files.agg(F.count("path"), F.sum(file)).first()))
