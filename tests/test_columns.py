"""Column functions on small hand-made rows, including null and boundary values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import columns as C


def one_column(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_normalize_and_restore_grade(spark):
    df = one_column(spark, ["K", "0", "1", "PK", None], "string")
    got = [tuple(r) for r in df.select(C.normalize_grade("x"), C.restore_grade(C.normalize_grade("x"))).collect()]
    assert got == [("0", "K"), ("0", "K"), ("1", "1"), ("PK", "PK"), (None, None)]


def test_commute_seconds_prefers_transit(spark):
    df = spark.createDataFrame(
        [("2000", "300"), ("", "300"), ("", ""), (None, "845.5"), (None, None), ("1349", "")],
        "transit_time string, walking_time string",
    )
    got = [r[0] for r in df.select(C.commute_seconds()).collect()]
    assert got == [2000.0, 300.0, None, 845.5, None, 1349.0]


def test_commute_seconds_rejects_junk(spark):
    df = spark.createDataFrame([("abc", "1")], "transit_time string, walking_time string")
    with pytest.raises(Exception):
        df.select(C.commute_seconds()).collect()


@pytest.mark.parametrize(
    "seconds, code",
    [(-5.0, 1), (599.0, 1), (599.5, 7), (600.0, 7), (601.0, 2), (1199.0, 2), (1200.0, 7), (1800.0, 7),
     (2400.0, 7), (3000.0, 7), (3599.0, 6), (3600.0, 7), (None, 7)],
)
def test_commute_bucket_bands_and_gaps(spark, seconds, code):
    df = one_column(spark, [seconds], "double")
    assert df.select(C.commute_bucket("x")).first()[0] == code


def test_commute_labels(spark):
    df = one_column(spark, [1, 2, 3, 4, 5, 6, 7, None], "int")
    got = [r[0] for r in df.select(C.commute_label("x")).collect()]
    assert got == ["0-10 min", "10-20 min", "20-30 min", "30-40 min", "40-50 min", "50-60 min", ">60 min", ">60 min"]


def test_new_student_flag(spark):
    rows = [("Returning", "0", True), ("New", "9", True), (None, "4", True), (None, "5", False),
            ("Returning", "2", False), ("Other", "2", False), ("new", "3", False), (None, None, False)]
    df = spark.createDataFrame(rows, "s string, g string, expected boolean")
    for r in df.select(C.new_student_flag("s", "g").alias("got"), "expected").collect():
        assert r.got == r.expected


def test_attrition_label(spark):
    end_k8, end_hs = dt.date(2023, 6, 16), dt.date(2023, 6, 7)
    rows = [
        ("5", dt.date(2023, 6, 15), end_k8, True),
        ("5", dt.date(2023, 6, 16), end_k8, False),
        ("12", dt.date(2023, 6, 5), end_hs, True),
        ("12", dt.date(2023, 6, 6), end_hs, False),
        ("11", dt.date(2023, 6, 6), end_hs, True),
        ("5", None, end_k8, False),
    ]
    df = spark.createDataFrame(rows, "g string, last date, end date, expected boolean")
    for r in df.select(C.attrition_label("g", "last", "end").alias("got"), "expected").collect():
        assert r.got == r.expected


def test_gender_flag_is_exact(spark):
    df = one_column(spark, ["Female", "female", "F", " Female", None, "Male"], "string")
    assert [r[0] for r in df.select(C.gender_flag("x")).collect()] == [True, False, False, False, False, False]


@pytest.mark.parametrize(
    "n, d, expected",
    [(2, 8, 0.25), (1, 10, 0.1), (1, 3, 0.3333), (2, 3, 0.6667), (57, 800, 0.0713), (1, 8, 0.125), (0, 0, 0.0), (5, 5, 1.0)],
)
def test_rounded_rate_rounds_half_up(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(C.rounded_rate("n", "d")).first()[0] == expected


def test_rounded_rate_matches_exact_rounding_for_all_small_fractions(spark):
    df = spark.range(1, 301).select(F.col("id").alias("d")).crossJoin(spark.range(0, 301).select(F.col("id").alias("n")))
    df = df.filter(F.col("n") <= F.col("d"))
    got = {(r.n, r.d): r.r for r in df.select("n", "d", C.rounded_rate("n", "d").alias("r")).collect()}
    from fractions import Fraction

    for (n, d), r in got.items():
        exact = Fraction(n * 10000, d)
        rounded = int(exact) + (1 if exact - int(exact) >= Fraction(1, 2) else 0)
        assert r == rounded / 10000


@pytest.mark.parametrize(
    "p, band",
    [(0.0, "0-20%"), (0.2, "0-20%"), (0.2001, "20-40%"), (0.4, "20-40%"), (0.6, "40-60%"), (0.8, "60-80%"),
     (0.81, ">80%"), (1.0, ">80%"), (float("nan"), "0-20%"), (None, "0-20%")],
)
def test_risk_band(spark, p, band):
    df = one_column(spark, [p], "double")
    assert df.select(C.risk_band("x")).first()[0] == band


def test_local_micros_orders_like_timestamps(spark):
    values = [dt.datetime(2023, 3, 12, 2, 30, 0, 1), dt.datetime(2023, 3, 12, 2, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
              dt.datetime(2024, 2, 29, 12, 0, 0, 500000)]
    df = spark.createDataFrame([(v,) for v in values], "x timestamp_ntz")
    got = [r[0] for r in df.select(C.local_micros("x")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(v - epoch) // dt.timedelta(microseconds=1) for v in values]


def test_month_day_year_dates(spark):
    from cohortlens.operators.cohort import calendar_from_text

    rows = [("2022-2023", "0", "8-15-2022", "6-16-2023"), ("2022-2023", "9", "8-8-2022", "6-7-2023")]
    cal = calendar_from_text(spark.createDataFrame(rows, "school_year string, scholar_grade string, start_date string, end_date string"))
    got = [tuple(r) for r in cal.collect()]
    assert got == [("2022-2023", "0", dt.date(2022, 8, 15), dt.date(2023, 6, 16)), ("2022-2023", "9", dt.date(2022, 8, 8), dt.date(2023, 6, 7))]
    with pytest.raises(Exception):
        one_column(spark, ["2022-08-15x"], "string").select(C.month_day_year("x")).collect()
