"""Band changes across a dated report table, on hand-made report rows (made
up for the tests) against a brute-force walk through each student's runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from cohortlens.plans.report import BAND_CHANGE_COLUMNS, band_history_changes

SCHEMA = T.StructType(
    [
        T.StructField("sa_scholar_id", T.LongType()),
        T.StructField("ds", T.StringType()),
        T.StructField("attrition_risk", T.StringType()),
        T.StructField("attrition_probability", T.DoubleType()),
    ]
)
BANDS = ["0-20%", "20-40%", "40-60%", "60-80%", ">80%", None]


def brute_force(rows):
    out = set()
    by_student = {}
    for sid, ds, band, p in rows:
        by_student.setdefault(sid, []).append((ds, band, p))
    for sid, runs in by_student.items():
        runs.sort()
        for (d0, b0, p0), (d1, b1, p1) in zip(runs, runs[1:]):
            if b0 != b1:
                out.add((sid, d1, d0, b0, b1, p0, p1))
    return out


def changes(spark, rows):
    df = band_history_changes(spark.createDataFrame(rows, SCHEMA))
    assert tuple(df.columns) == BAND_CHANGE_COLUMNS
    return {tuple(r) for r in df.collect()}


def test_hand_made_history(spark):
    rows = [
        (1, "2023-09-20", "0-20%", 0.1), (1, "2023-10-17", "20-40%", 0.3), (1, "2023-11-15", "20-40%", 0.35),
        (2, "2023-09-20", "40-60%", 0.5), (2, "2023-11-15", "0-20%", 0.05),  # absent from the middle run
        (3, "2023-11-15", ">80%", 0.9),  # one run only: no change
        (4, "2023-09-20", None, None), (4, "2023-10-17", None, None), (4, "2023-11-15", "0-20%", 0.1),
    ]
    got = changes(spark, rows)
    assert got == {
        (1, "2023-10-17", "2023-09-20", "0-20%", "20-40%", 0.1, 0.3),
        (2, "2023-11-15", "2023-09-20", "40-60%", "0-20%", 0.5, 0.05),
        (4, "2023-11-15", "2023-10-17", None, "0-20%", None, 0.1),
    }
    assert got == brute_force(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_history_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    dates = [f"2023-{m:02d}-{d:02d}" for m in (9, 10, 11) for d in (1, 8, 15, 22)]
    rows = []
    for sid in range(1, 60):
        for ds in rng.sample(dates, rng.randint(0, len(dates))):
            rows.append((sid, ds, rng.choice(BANDS), round(rng.random(), 3)))
    assert changes(spark, rows) == brute_force(rows)
