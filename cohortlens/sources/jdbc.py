"""Reading feature query results from an external SQL warehouse.

For teams whose feature tables are built inside a warehouse, the training and
scoring sets can be loaded over JDBC instead of being built from Parquet.
Reads are split on a numeric column (the student id) into parallel range
queries, so no single task pulls the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Result of ``query`` as a DataFrame.

    With ``partition_column`` and bounds the query runs as ``num_partitions``
    range queries over that column; the bounds only set the split points,
    rows outside them are still read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("dbtable", f"({query}) feature_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table_or_query: str, column: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({table_or_query}) bounds"
    row = read_query(spark, url, q, properties).select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    return int(row[0] or 0), int(row[1] or 0)


def feature_extract(
    spark: SparkSession,
    url: str,
    training_query: str,
    scoring_query: str,
    properties: dict[str, str] | None = None,
    key: str = "sa_scholar_id",
    num_partitions: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Training and scoring feature rows from the warehouse, each read in
    parallel ranges of the student key."""
    out = []
    for q in (training_query, scoring_query):
        lo, hi = key_bounds(spark, url, q, key, properties)
        out.append(read_query(spark, url, q, properties, key, lo, hi + 1, num_partitions))
    return out[0], out[1]
