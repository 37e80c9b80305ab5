"""Approximate jobs stay within their error bounds of the exact answers, and
report summaries obey their laws (bands add up and agree with probabilities,
top-k ranks are ordered)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import risk_band
from cohortlens.plans import summary_jobs as S
from cohortlens.plans.cohort_jobs import commute_seconds, scoring_features
from cohortlens.plans.report import risk_report
from cohortlens.sources.tables import read_table
from conftest import data_dir

FOLDER = data_dir("sf0.01")


def rank_window(values, q, slack):
    """Acceptable values for quantile q: ranks within slack of q*n."""
    values = sorted(values)
    n = len(values)
    lo, hi = max(0, math.floor(q * n - slack) - 1), min(n - 1, math.ceil(q * n + slack))
    return values[lo], values[hi]


def test_commute_quantiles_rank_error(spark):
    exact = [r.commute_time for r in commute_seconds(spark, FOLDER).collect() if r.commute_time is not None]
    got = {r.quantile: r.commute_time for r in S.approx_commute_quantiles(spark, FOLDER).collect()}
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for q, v in got.items():
        lo, hi = rank_window(exact, q, 0.01 * len(exact))
        assert lo <= v <= hi and v in exact
    ordered = [got[q] for q in sorted(got)]
    assert ordered == sorted(ordered)


def test_distinct_students_within_five_percent(spark):
    st = read_table(spark, FOLDER, "daily_status")
    exact = {(r.school_cd, r.school_yr): r.n for r in st.groupBy("school_cd", "school_yr").agg(F.countDistinct("sa_scholar_id").alias("n")).collect()}
    got = {(r.school_cd, r.school_yr): r.students for r in S.approx_distinct_students(spark, FOLDER).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_absence_percentiles_rank_error(spark):
    f = scoring_features(spark, FOLDER)
    by_school = {}
    for r in f.select("school_name", "absent_percent").collect():
        by_school.setdefault(r.school_name, []).append(r.absent_percent)
    for r in S.approx_absence_percentiles(spark, FOLDER).collect():
        vals = by_school[r.school_name]
        slack = max(1, 0.01 * len(vals))
        for q, v in ((0.5, r.absent_p50), (0.9, r.absent_p90)):
            lo, hi = rank_window(vals, q, slack)
            assert lo <= v <= hi
        assert r.absent_p50 <= r.absent_p90


@pytest.fixture(scope="module")
def report(spark):
    return risk_report(spark, FOLDER).cache()


def test_report_bands_and_order(spark, report):
    assert report.filter(F.col("attrition_risk") != risk_band("attrition_probability")).count() == 0
    ids = [r.sa_scholar_id for r in report.select("sa_scholar_id").collect()]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    drivers = report.filter((F.col("first_driver") == F.col("second_driver")) | (F.col("second_driver") == F.col("third_driver"))
                            | (F.col("first_driver") == F.col("third_driver")))
    assert drivers.count() == 0


def test_school_summaries_add_up(spark, report):
    summary = S.school_risk_summary(spark, FOLDER)
    bands = [name for name, _ in S.BANDS]
    assert summary.filter(sum(F.col(b) for b in bands) != F.col("students")).count() == 0
    assert summary.agg(F.sum("students")).first()[0] == report.count()
    drivers = S.school_driver_counts(spark, FOLDER)
    per_school = {r.school_name: r.n for r in drivers.groupBy("school_name").agg(F.sum("students").alias("n")).collect()}
    counts = {r.school_name: r["count"] for r in report.groupBy("school_name").count().collect()}
    assert per_school == counts


def test_watchlist_top_k(spark, report):
    top = S.risk_watchlist_top_k(spark, FOLDER).collect()
    rows = {}
    for r in report.select("school_name", "sa_scholar_id", "attrition_probability").collect():
        rows.setdefault(r.school_name, []).append((-r.attrition_probability, r.sa_scholar_id))
    want = {(s, i + 1): sid for s, v in rows.items() for i, (_, sid) in enumerate(sorted(v)[:10])}
    got = {(r.school_name, r.rank): r.sa_scholar_id for r in top}
    assert got == want
