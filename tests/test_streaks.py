"""Runs of unexcused absences against a brute-force reading of the rules, on
hand-made and randomly generated student days (all made up for the tests):
repeats, later corrections, ties on load time, missing load times, codes in
the wrong case, days outside the grade window and a second cohort grade."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortlens.operators import cohort as C
from cohortlens.operators.streaks import STREAK_COLUMNS, absence_streaks
from cohortlens.plans.features import CohortBuild
from cohortlens.spec import TRAINING
from conftest import data_dir
from helpers import LOADED, make_sources, profile_row, status_row

AS_OF = TRAINING.as_of
# Training-year calendar of the test tables: grade 3 starts on 2022-08-15, grade 9 on 2022-08-08.
START = {"3": dt.date(2022, 8, 15), "9": dt.date(2022, 8, 8)}


@pytest.fixture(scope="module")
def cal_dir():
    return data_dir("sf0.001")


def streaks_of(spark, cal_dir, status, students):
    src = make_sources(spark, cal_dir, status=status, profiles=[profile_row(s) for s in students])
    b = CohortBuild(src, TRAINING)
    rows = C.attendance_window_days(src.daily_status, b.pairs, src.calendar, TRAINING.school_year, AS_OF, extra=("loaded_at",))
    df = absence_streaks(rows)
    assert tuple(df.columns) == STREAK_COLUMNS
    return {r.sa_scholar_id: tuple(r) for r in df.collect()}


def brute_force(status):
    """Straight from the rules: the cohort grades of each student are those on
    the as-of day; a day counts if some row of it is countable inside one of
    those grade windows; the row loaded last decides it (unknown load time
    oldest, an unexcused absence wins a tie)."""
    grades = {}
    for r in status:
        if r[1] == AS_OF:
            grades.setdefault(r[0], set()).add(r[2])
    by_day = {}
    for sid, day, grade, _school, _e, _s, _f, _y, code, excused, loaded in status:
        starts = [START[g] for g in grades.get(sid, ()) if g in START]
        if code is None or code == "N/A" or not starts or day > AS_OF or day < min(starts):
            continue
        key = (loaded is not None, loaded or dt.datetime.min, code == "A" and excused == "False")
        by_day.setdefault(sid, {}).setdefault(day, []).append(key)
    out = {}
    for sid, days in by_day.items():
        ordered = sorted(days)
        flags = [max(days[d])[2] for d in ordered]
        runs, run_start = [], None
        for i, f in enumerate(flags):
            if f and run_start is None:
                run_start = i
            if run_start is not None and (not f or i == len(flags) - 1):
                end = i if f else i - 1
                runs.append((end - run_start + 1, ordered[end], ordered[run_start]))
                run_start = None
        longest = max(runs) if runs else (0, None, None)
        current = runs[-1][0] if runs and runs[-1][1] == ordered[-1] else 0
        out[sid] = (sid, len(ordered), sum(flags), ordered[-1], longest[0], longest[2], longest[1], current)
    return out


def absent(sid, day, excused="False", loaded=LOADED, **kw):
    return status_row(sid, day, status="A", excused=excused, loaded=loaded, **kw)


def d(month, day):
    return dt.date(2022, month, day)


def test_hand_made_cases(spark, cal_dir):
    status = [
        # 1: runs of 2 and 4 split by a present day (a weekend does not break one); the longer is current.
        absent(1, d(11, 7)), absent(1, d(11, 8)), status_row(1, d(11, 9)),
        absent(1, d(11, 10)), absent(1, d(11, 11)), absent(1, d(11, 14)), absent(1, AS_OF),
        # 2: a later correction turns an absence into presence; an exact repeat counts once.
        absent(2, d(11, 10)), absent(2, d(11, 10)), absent(2, d(11, 11)),
        status_row(2, d(11, 11), loaded=LOADED + dt.timedelta(days=1)), absent(2, AS_OF),
        # 3: excused, lower-case and null excused absences break runs; other codes count as days.
        absent(3, d(11, 10), excused="True"), absent(3, d(11, 11), excused="false"), absent(3, d(11, 14), excused=None),
        status_row(3, AS_OF, status="X"),
        # 4: a tie on load time goes to the absence; a missing load time loses to any known one.
        absent(4, d(11, 10)), status_row(4, d(11, 10)),
        absent(4, d(11, 11), loaded=None), status_row(4, d(11, 11)),
        absent(4, d(11, 14)), status_row(4, AS_OF, status="N/A"), status_row(4, AS_OF, status=None),
        # 5: absences before the grade's first day do not count.
        absent(5, d(8, 10)), absent(5, d(8, 12)), absent(5, d(8, 15)), status_row(5, AS_OF),
        # 6: two cohort grades; grade 9 starts a week earlier, so its days count once.
        absent(6, d(8, 8), grade="9"), absent(6, d(8, 9), grade="9"), absent(6, d(8, 15)),
        status_row(6, AS_OF), status_row(6, AS_OF, grade="9"),
    ]
    got = streaks_of(spark, cal_dir, status, range(1, 7))
    assert got == brute_force(status)
    assert got[1][4:] == (4, d(11, 10), AS_OF, 4)
    assert got[2][4] == 1 and got[2][2] == 2
    assert got[3][2] == 0 and got[3][4] == 0 and got[3][5] is None
    assert got[4][2:] == (2, d(11, 14), 1, d(11, 14), d(11, 14), 1)
    assert got[5][1] == 2
    assert got[6][4] == 3 and got[6][5] == d(8, 8)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_days_match_brute_force(spark, cal_dir, seed):
    rng = random.Random(seed)
    status = []
    students = range(1, 26)
    days = [AS_OF - dt.timedelta(days=i) for i in range(0, 110)]
    for sid in students:
        grade = rng.choice(["3", "9"])
        status.append(status_row(sid, AS_OF, grade=grade, status=rng.choice(["P", "A"])))
        for day in rng.sample(days, rng.randint(0, 60)):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                loaded = rng.choice([LOADED, LOADED, LOADED + dt.timedelta(hours=rng.randint(1, 3)), None])
                code = rng.choice(["A", "A", "A", "P", "T", "N/A", "X", None])
                excused = rng.choice(["False", "False", "True", "false", None])
                status.append(status_row(sid, day, grade=rng.choice([grade, grade, "3"]), status=code, excused=excused, loaded=loaded))
    assert streaks_of(spark, cal_dir, status, students) == brute_force(status)
