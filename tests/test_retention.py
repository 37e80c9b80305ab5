"""Retention against a student-by-student count, and attendance after a recorded departure."""

from __future__ import annotations

import random

import pytest

from cohortlens.plans.retention import product_limit

SPELLS = "sa_scholar_id bigint, school_year string, scholar_grade string, entry_week int, exit_week int"


def test_curve_equals_counting_each_week(spark):
    rng = random.Random(8)
    spells = []
    for i in range(400):
        entry = max(0, rng.randint(-15, 12))
        spells.append((i, "y", str(i % 3), entry, rng.choice([None, None, rng.randint(entry, 20)])))
    weeks = spark.createDataFrame([("y", str(g), w) for g in range(4) for w in range(21)], "school_year string, scholar_grade string, week int")
    rows = product_limit(spark.createDataFrame(spells, SPELLS), weeks).collect()
    assert len(rows) == 3 * 21  # the fourth grade has no student
    for grade in "012":
        own, share = [s for s in spells if s[2] == grade], 1.0
        for r in sorted((r for r in rows if r.scholar_grade == grade), key=lambda r: r.week):
            at_risk = [s for s in own if s[3] <= r.week and (s[4] is None or s[4] >= r.week)]
            left = sum(s[4] == r.week for s in at_risk)
            share *= 1 - left / len(at_risk) if at_risk else 1
            assert (r.at_risk, r.departures) == (len(at_risk), left) and r.retention == pytest.approx(share)


def test_week_without_anyone_at_risk_changes_nothing(spark):
    spells = spark.createDataFrame([(1, "y", "1", 0, 0), (2, "y", "1", 3, None)], SPELLS)
    weeks = spark.createDataFrame([("y", "1", w) for w in range(5)], "school_year string, scholar_grade string, week int")
    rows = sorted(product_limit(spells, weeks).collect(), key=lambda r: r.week)
    assert [(r.at_risk, r.departures, r.retention) for r in rows] == [(1, 1, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0), (1, 0, 0)]
