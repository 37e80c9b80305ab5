"""Random small status tables (made up by hypothesis: odd codes, nulls,
repeated rows, several grades per student) checked against a plain-Python
reading of the attendance rules."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.plans.features import CohortBuild
from cohortlens.spec import TRAINING
from conftest import data_dir
from helpers import make_sources, profile_row, status_row

AS_OF = TRAINING.as_of
# Training-year calendar starts of the grades used below (last days are after the as-of date).
STARTS = {"0": dt.date(2022, 8, 15), "1": dt.date(2022, 8, 17), "3": dt.date(2022, 8, 15), "12": dt.date(2022, 8, 8)}

day_offsets = st.integers(min_value=-110, max_value=3)
rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        day_offsets,
        st.sampled_from(["K", "1", "3", "12", "PK", None]),
        st.sampled_from(["A1", "B2", None]),
        st.sampled_from(["P", "T", "A", "N/A", "X", None]),
        st.sampled_from(["True", "False", "true", None]),
        st.sampled_from([True, False, None]),
    ),
    min_size=1,
    max_size=40,
)
prereg = st.lists(st.sampled_from(["No", "Yes", None]), min_size=4, max_size=4)


def half_up(n: int, d: int) -> float:
    if d == 0:
        return 0.0
    x = Fraction(n * 10000, d)
    return (int(x) + (1 if x - int(x) >= Fraction(1, 2) else 0)) / 10000


def expected(status, pre):
    grade = {"K": "0"}
    enrolled = {p for p in range(1, 5) if pre[p - 1] == "No"}
    pairs = {(s, grade.get(g, g)) for s, d, g, *_ in status if d == AS_OF and s in enrolled}
    rates, latest = {}, {}
    for s, g in pairs:
        if g not in STARTS:
            continue
        start = STARTS[g]
        win = [r for r in status if r[0] == s and start <= r[1] <= AS_OF and r[4] is not None and r[4] != "N/A"]
        if not win:
            continue
        p = sum(r[4] == "P" for r in win)
        t = sum(r[4] == "T" for r in win)
        a = sum(r[4] == "A" and r[5] == "False" for r in win)
        e = sum(r[4] == "A" and r[5] == "True" for r in win)
        total = p + t + a + e
        rates[(s, g)] = (total, half_up(t, p + t), half_up(a, total))
        for r in win:
            key = (-r[1].toordinal(), r[3] is None, r[3] or "", r[6] is None, bool(r[6]))
            if s not in latest or key < latest[s][0]:
                latest[s] = (key, r[3], r[6])
    return rates, {s: (v[1], v[2]) for s, v in latest.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, prereg)
def test_attendance_rules_match_brute_force(spark, raw, pre):
    status = [
        status_row(s, AS_OF + dt.timedelta(days=off), grade=g, school=sc, status=code, excused=exc, ell=ell)
        for s, off, g, sc, code, exc, ell in raw
    ]
    profiles = [profile_row(i, pre=pre[i - 1]) for i in range(1, 5)]
    build = CohortBuild(make_sources(spark, data_dir("sf0.001"), status=status, profiles=profiles), TRAINING)
    want_rates, want_latest = expected([(r[0], r[1], r[2], r[3], r[8], r[9], r[4]) for r in status], pre)
    got_rates = {(r.sa_scholar_id, r.scholar_grade): (r.total_days, r.tardy_percent, r.absent_percent) for r in build.rates.collect()}
    got_latest = {r.sa_scholar_id: (r.school_cd, r.ell_status) for r in build.latest_status.collect()}
    assert got_rates == want_rates
    assert got_latest == want_latest
