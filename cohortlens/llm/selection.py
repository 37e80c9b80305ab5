"""Keys for the rows of a corpus, and dropping documents by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize, scratch_dir

ROW_KEY = "corpus_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ROW_KEY, as ids may be missing or repeated.

    The rows are written with their numbers and read back, so that every later
    read finds the same ones. Rows that have numbers already keep them.
    """
    if ROW_KEY in docs.columns:
        return docs
    path = scratch_dir(docs.sparkSession, "rows")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_documents(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among the doc_id of ``dropped``. Rows without a key stay."""
    ids = materialize(dropped.select(F.col("doc_id").alias(key)).where(F.col(key).isNotNull()).distinct())
    return join_checked(docs, ids, key, "left_anti")
