"""Saved models are reused for equal tables in any order and refitted after a correction."""

from __future__ import annotations

import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortlens.ml.model import BoostingParams, EmptyTrainingSet
from cohortlens.plans import saved_models as M
from cohortlens.sources.tables import load_sources
from cohortlens.spec import SCORING
from conftest import data_dir

PARAMS = BoostingParams(max_iter=2)


def test_content_key_sees_rows_not_their_order(spark):
    rows = [(1, None, "a"), (2, "a", None), (2, "a", None)]
    make = lambda r: spark.createDataFrame(r, "i int, x string, y string")
    assert M.content_key(make(rows)) == M.content_key(make(rows[::-1]))
    others = [rows[:2], [(1, "a", None), *rows[1:]], [rows[0], rows[0], rows[1]]]
    assert len({M.content_key(make(r)) for r in [rows, *others]}) == 4


def test_runs_fit_only_after_a_correction(spark, work_dir, monkeypatch):
    sources = load_sources(spark, data_dir("sf0.001"))
    folder, day = f"{work_dir}/registry", SCORING.as_of
    corrected = replace(sources, exits=sources.exits.where("last_sa_day is not null and sa_scholar_id % 2 = 0"))
    reordered = replace(sources, exits=sources.exits.orderBy(F.desc("recorded_at")))
    runs = M.score_runs(spark, [(day, sources), (day, corrected), (day, reordered)], folder, params=PARAMS).collect()
    assert [(r.fitted, r.model_version) for r in runs] == [(True, 1), (True, 2), (False, 1)]
    assert runs[0].mean_probability == runs[2].mean_probability and runs[0].scored_rows > 0

    built = []
    build = M.build_features
    monkeypatch.setattr(M, "build_features", lambda src, spec: built.append(spec.school_year) or build(src, spec))
    later = M.score_runs(spark, [(day, corrected)], folder, params=PARAMS).first()
    assert (later.fitted, later.model_version, built) == (False, 2, [SCORING.school_year])


def test_runs_are_scored_at_the_same_time(spark, work_dir, monkeypatch):
    sources, both, score = load_sources(spark, data_dir("sf0.001")), threading.Barrier(2, timeout=60), M.score
    monkeypatch.setattr(M, "score", lambda *args: both.wait() >= 0 and score(*args))
    runs = M.score_runs(spark, [(SCORING.as_of, sources)] * 2, f"{work_dir}/registry-both", params=PARAMS).collect()
    assert [(r.run, r.fitted, r.model_version) for r in runs] == [(1, True, 1), (2, False, 1)]
    assert runs[0].mean_probability == runs[1].mean_probability


def test_nothing_to_learn_from_is_an_error(spark, work_dir):
    sources = load_sources(spark, data_dir("sf0.001"))
    with pytest.raises(EmptyTrainingSet):
        M.score_runs(spark, [(SCORING.as_of, replace(sources, profiles=sources.profiles.limit(0)))], f"{work_dir}/registry-empty", params=PARAMS)
