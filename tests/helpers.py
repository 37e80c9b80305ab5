"""Builders of small source tables for tests. All student rows built here are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from cohortlens.sources.tables import SCHEMAS, Sources, align_exits, align_incidents, read_table

D = dt.date
LOADED = dt.datetime(2024, 7, 1, 8, 0)


def status_row(sid, day, grade="3", school="S1", status="P", excused="False", ell=False, sped=False, frpl=True,
               year="2022-2023", loaded=LOADED):
    return (sid, day, grade, school, ell, sped, frpl, year, status, excused, loaded)


def profile_row(sid, gender="Female", pre="No", last=None):
    return (sid, gender, pre, last)


def make_sources(spark, calendar_dir, status=(), profiles=(), exits=(), enrollments=(), contacts=(), commutes=(), incidents=()):
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Sources(
        daily_status=df("daily_status", status),
        profiles=df("profiles", profiles),
        exits=align_exits(df("exits", [(r[0], r[1], r[2], None, LOADED) for r in exits])),
        enrollments=df("enrollments", enrollments),
        contacts=df("contacts", [(r[0], r[1], "Home", LOADED) for r in contacts]),
        commutes=df("commutes", [(r[0], r[1], r[2], LOADED) for r in commutes]),
        incidents=align_incidents(df("incidents", incidents)),
        calendar=read_table(spark, calendar_dir, "school_calendar"),
    )
