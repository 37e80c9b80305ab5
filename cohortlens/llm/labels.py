"""Labelled documents, and the split that keeps some of them out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that no model may learn from. A null id does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def training_labels(labels: DataFrame, label: str, parts: int, part: int) -> DataFrame:
    """doc_id and ``label`` (0 to 1) of the labelled documents that are not held out.

    Null labels and ids are left out; an id labelled more than once has the mean.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(parts, part))
    return known.groupBy("doc_id").agg(F.avg(label).alias("label"))
