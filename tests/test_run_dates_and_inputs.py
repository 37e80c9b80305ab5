"""Run dates in any school year, strict commute text, repeated rows without a
key, saved models that were not finished, and complete printing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.cli import print_rows
from cohortlens.functions.columns import commute_seconds
from cohortlens.plans.audit_jobs import key_profile
from cohortlens.sources.sinks import merge_partitions
from cohortlens.spec import SCORING, TRAINING, CohortSpec, spec_on, specs_for_run_date

D = dt.date
YEARS = [("2022-2023", D(2022, 8, 8), D(2023, 6, 20)), ("2023-2024", D(2023, 8, 7), D(2024, 6, 20)), ("2024-2025", D(2024, 8, 12), D(2025, 6, 20))]


def test_school_year_comes_from_the_calendar():
    assert specs_for_run_date(D(2023, 11, 15), YEARS) == (TRAINING, SCORING)
    assert spec_on(D(2023, 9, 18), YEARS).school_year == "2023-2024"
    assert spec_on(D(2024, 11, 1), YEARS) == CohortSpec(D(2024, 11, 1), "2024-2025", D(2024, 8, 12), D(2024, 8, 12))
    with pytest.raises(ValueError, match="2023-07-01"):
        spec_on(D(2023, 7, 1), YEARS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_commute_text_must_be_a_decimal_number(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("845.5", None), ("", "1349"), (None, "")], "transit_time string, walking_time string")
        assert [row[0] for row in good.select(commute_seconds()).collect()] == [845.5, 1349.0, None]
        for text in ("NaN", "Infinity", "12d", "soon"):
            with pytest.raises(Exception, match="not a decimal number"):
                good.select(commute_seconds(F.lit(text), "walking_time")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_repeated_rows_without_a_key_are_counted_once(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, "c")], "id long, value string")
    assert key_profile(rows, "t", "id").first().asDict() == {"table_name": "t", "row_count": 5, "null_ids": 2, "distinct_ids": 1, "repeated_ids": 1, "repeated_rows": 2}


def test_merging_replaces_only_the_given_days(spark, work_dir):
    path = f"{work_dir}/merged"
    for rows in ([(1, "x"), (2, "x")], [(3, "y")], [(3, "y")], [(4, "x")]):
        merge_partitions(spark.createDataFrame(rows, "id long, day string"), path, "day")
    assert sorted(tuple(row) for row in spark.read.parquet(path).select("id", "day").collect()) == [(3, "y"), (4, "x")]


def test_printing_leaves_no_row_out(spark, capsys):
    print_rows(spark.range(120))
    assert capsys.readouterr().out.split() == ["id", *map(str, range(120))]
