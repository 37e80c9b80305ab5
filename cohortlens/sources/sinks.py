"""Writers: dated report partitions, CSV export, keyed history merges.

Every writer is safe to rerun: it replaces whole partitions (dynamic partition
overwrite) or a whole folder, so a run that stops part-way and is started
again leaves exactly one copy of its rows. Where a merge must read the table
it rewrites, the merged rows are checkpointed first, so the write never reads
the files it is replacing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make Spark's CSV files round-trip text with commas, quotes,
# line breaks and non-ASCII letters: quotes doubled inside quoted fields,
# UTF-8, surrounding spaces kept, and nulls as empty unquoted fields. Empty text keeps Spark's default
# of a quoted "" on write, read back as empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def partition_path(path: str, partition_col: str, value) -> str:
    return f"{path.rstrip('/')}/{partition_col}={value}"


def write_partition(df: DataFrame, path: str, partition_col: str, value) -> None:
    """Make partition ``partition_col = value`` of the table at ``path`` hold
    exactly ``df``'s rows: rows the run no longer produces disappear, other
    partitions are untouched, and an empty result leaves an empty partition.
    Rerunning the same value after a stop rewrites the same folder."""
    body = df.drop(partition_col) if partition_col in df.columns else df
    body.write.mode("overwrite").parquet(partition_path(path, partition_col, value))


def merge_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions ``df`` has rows for (dynamic overwrite).

    The rows of a partition should already be together in few tasks, because
    every task writes a file into each partition that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """While this holds, a writing task may keep the files of ``count`` partitions
    open, so it need not sort its rows, and spill them, to write one after the other."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, "0")
    spark.conf.set(name, str(count))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition column
    included), in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with CSV files of ``df``, each starting
    with a header line."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On reading, the parser hands an unquoted empty field over as the null marker
# and a quoted "" as empty text; Spark then turns values equal to nullValue
# into null. A marker no text holds keeps empty text apart from null.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` with the given schema: quoted
    fields may span lines, empty fields are null and "" is empty text."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("multiLine", "true")
        .csv(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
