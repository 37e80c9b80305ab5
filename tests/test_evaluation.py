"""Ranking quality against all pairs, even folds, and evaluations that this year's outcomes cannot influence."""

from __future__ import annotations

import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlens.ml.model import BoostingParams
from cohortlens.plans import evaluation
from cohortlens.plans.features import build_features
from cohortlens.sources.tables import SCHEMAS, load_sources, read_table
from cohortlens.spec import SCORING, TRAINING
from conftest import data_dir


def all_pairs(rows):
    yes, no = [s for s, y in rows if y], [s for s, y in rows if not y]
    won = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    return won / (len(yes) * len(no)) if yes and no else None


def test_auc_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([0.0, 0.25, 0.2501, 0.9, 1.0, rng.random()]), rng.random() < 0.3) for _ in range(300)]
    rows += [("one kind", 0.5, False), ("one kind", 0.6, False)]
    found = evaluation.pair_auc(spark.createDataFrame(rows, "g string, s double, y boolean"), ["g"], "s", F.col("y")).collect()
    assert {r.g: r.auc for r in found} == pytest.approx({g: all_pairs([(s, y) for k, s, y in rows if k == g]) for g in ("a", "b", None, "one kind")})


def test_folds_are_even_and_do_not_depend_on_the_order(spark):
    features = build_features(load_sources(spark, data_dir("sf0.01")), TRAINING)
    folds = evaluation.with_folds(features)
    sizes = {(r.attrited, r.fold): r["count"] for r in folds.groupBy("attrited", "fold").count().collect()}
    for label in (True, False):
        counts = [sizes.get((label, fold), 0) for fold in range(3)]
        assert sum(counts) > 0 and max(counts) - min(counts) <= 1
    again = evaluation.with_folds(features.repartition(5)).select("sa_scholar_id", "fold")
    assert again.exceptAll(folds.select("sa_scholar_id", "fold")).isEmpty() and folds.count() == features.count()


@pytest.fixture
def small_models(monkeypatch):
    monkeypatch.setattr(evaluation, "DEFAULT_PARAMS", BoostingParams(max_iter=10, max_depth=3))


def test_next_year_cannot_influence_the_backtest(spark, tmp_path, small_models, monkeypatch):
    fitted = []
    monkeypatch.setattr(evaluation, "fit", lambda rows, params, real=evaluation.fit: fitted.append(real(rows, params)) or fitted[-1])
    path = data_dir("sf0.001")
    rows = evaluation.early_warning_backtest(spark, path).collect()
    assert len(rows) >= 10 and all(r.run_date.year >= 2023 and r.scored_rows >= r.leavers for r in rows)
    for name in SCHEMAS:
        shutil.copy(os.path.join(path, f"{name}.parquet"), tmp_path)
    os.remove(tmp_path / "exits.parquet")
    read_table(spark, path, "exits").where("school_year = '2022-2023'").write.parquet(str(tmp_path / "exits.parquet"))
    changed = evaluation.early_warning_backtest(spark, str(tmp_path)).collect()
    assert fitted[0].trees == fitted[1].trees
    assert sum(r.leavers for r in changed) == 0 and all(r.model_auc is None for r in changed)


def test_settings_search_chooses_the_best_candidate(spark):
    rows = evaluation.model_settings_search(spark, data_dir("sf0.001")).collect()
    assert {(r.trees, r.depth) for r in rows} == {(20, 2), (20, 5), (100, 2), (100, 5)}
    best = min(rows, key=lambda r: (-1 if r.auc is None else -r.auc, r.trees, r.depth))
    assert [r.chosen for r in rows].count(True) == 1 and best.chosen


def test_groups_and_bands_add_up(spark):
    path = data_dir("sf0.01")
    features = build_features(load_sources(spark, path), SCORING)
    students, leavers = features.count(), features.where("attrited").count()
    groups = evaluation.model_group_audit(spark, path)
    totals = groups.groupBy("feature").agg(*[F.sum(c) for c in ("students", "leavers", "missed_leavers", "false_alarms")]).collect()
    assert {tuple(r)[1:3] for r in totals} == {(students, leavers)} and len({tuple(r)[1:] for r in totals}) == 1
    bands = evaluation.risk_band_calibration(spark, path).collect()
    assert [sum(r[c] for r in bands) for c in ("students", "leavers")] == [students, leavers]
    assert sorted(r.attrition_risk for r in bands) == sorted(["0-20%", "20-40%", "40-60%", "60-80%", ">80%"])
    assert all((r.mean_probability is None) == (r.students == 0) for r in bands)


def pooled(rows):
    """Blocks of adjacent scores, merged while a later one has no larger share of leavers."""
    blocks = []
    for value in sorted({s for s, _ in rows}):
        same = [y for s, y in rows if s == value]
        blocks.append((value, value, len(same), sum(same)))
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append((a[0], b[1], a[2] + b[2], a[3] + b[3]))
    return blocks


@pytest.mark.parametrize("seed", range(3))
def test_calibration_equals_pooling_neighbours_by_hand(spark, seed):
    rng = random.Random(seed)
    scores = [rng.choice([0.1, 0.5, rng.random()]) for _ in range(200)]
    rows = [(s, rng.random() < s) for s in scores]
    df = spark.createDataFrame(rows, "s double, y boolean").repartition(5)
    assert evaluation.calibration_levels(df, "s", "y") == pooled(rows)


def test_calibration_of_one_kind_of_outcome_has_one_level(spark):
    df = spark.createDataFrame([(0.2, False), (0.4, False)], "s double, y boolean")
    assert evaluation.calibration_levels(df, "s", "y") == [(0.2, 0.4, 2, 0)]
    assert [r.level for r in evaluation.with_level(df, [0.3, 0.4], "s").orderBy("s").collect()] == [1, 2]


def test_calibrated_levels_add_up_to_both_cohorts(spark, work_dir):
    folder, path = data_dir("sf0.01"), f"{work_dir}/calibrated"
    levels = sorted(evaluation.probability_calibration(spark, folder, path).collect())
    shares = [r.calibrated_probability for r in levels]
    assert shares == sorted(set(shares)) and all(a.score_to < b.score_from for a, b in zip(levels, levels[1:]))
    for spec, rows, left in ((TRAINING, "train_rows", "train_leavers"), (SCORING, "students", "leavers")):
        features = build_features(load_sources(spark, folder), spec)
        assert (sum(r[rows] for r in levels), sum(r[left] for r in levels)) == (features.count(), features.where("attrited").count())
    assert spark.read.parquet(path).count() == sum(r.students for r in levels)
