"""Partitions for fitting follow the training row count: one per configured
number of rows, at least one, at most the session's default parallelism."""

from __future__ import annotations

from cohortlens.ml.model import DEFAULT_FIT_ROWS_PER_PARTITION, fit_partitions


def test_partitions_follow_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert fit_partitions(spark, 0) == 1
    assert fit_partitions(spark, 2_576) == 1
    assert fit_partitions(spark, DEFAULT_FIT_ROWS_PER_PARTITION + 1) == min(2, cores)
    assert fit_partitions(spark, 10**12) == cores


def test_rows_per_partition_setting(spark):
    spark.conf.set("cohortlens.fitRowsPerPartition", "10")
    try:
        cores = spark.sparkContext.defaultParallelism
        assert fit_partitions(spark, 10) == 1
        assert fit_partitions(spark, 11) == min(2, cores)
        assert fit_partitions(spark, 25) == min(3, cores)
    finally:
        spark.conf.unset("cohortlens.fitRowsPerPartition")
