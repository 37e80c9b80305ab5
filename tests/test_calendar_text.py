"""Calendar dates written as month-day-year text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from cohortlens.operators.cohort import calendar_from_text

SCHEMA = "school_year string, scholar_grade string, start_date string, end_date string"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_month_comes_first_and_wrong_text_fails(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        row = calendar_from_text(spark.createDataFrame([("2023-2024", "1", "8-7-2023", None)], SCHEMA)).first()
        assert (row.start_date, row.end_date) == (dt.date(2023, 8, 7), None)
        for wrong in ("2-30-2024", "13-1-2024", "2024-01-05", "8/7/2023", "", "8-7-23", "08-07-2023 "):
            with pytest.raises(PySparkException, match="month-day-year"):
                calendar_from_text(spark.createDataFrame([("2023-2024", "1", "8-7-2023", wrong)], SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
