"""Boosted trees: the same from one partition as from several, equal to growing
one leaf at a time, and able to learn from numbers and categories."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from cohortlens.ml import boosting
from cohortlens.ml.boosting import BoostingParams, Coding, OwnRows, SpreadRows, best_split, fit_trees, grow_tree, log_odds, sums
from cohortlens.session import materialize


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=1500), rng.integers(0, 6, 1500), rng.integers(0, 2, 1500)]).astype(float)
    y = (x[:, 0] + 2 * np.isin(x[:, 1], [1, 4]) + rng.normal(size=1500) * 0.5 > 1.5).astype(float)
    return x, y


def frame(spark, x, y, parts):
    rows = [(row.tolist(), float(label)) for row, label in zip(x, y, strict=True)]
    return materialize(spark.createDataFrame(rows, "features array<double>, label double").repartition(parts))


def test_partitions_do_not_change_the_trees(spark, made_up):
    x, y = made_up
    params = BoostingParams(max_iter=12, max_depth=3)
    one, many = (log_odds(fit_trees(frame(spark, x, y, parts), {1: 7}, params, y.mean()), x) for parts in (1, 3))
    assert one == pytest.approx(many, abs=1e-9)
    assert ((one > 0) == y).mean() > 0.85


def test_every_tree_is_scaled_by_the_learning_rate(spark, made_up):
    x, y = made_up
    rows, start = frame(spark, x, y, 1), np.log(y.mean() / (1 - y.mean()))
    slow, fast = (log_odds(fit_trees(rows, {1: 7}, BoostingParams(max_iter=1, step_size=s), y.mean()), x) - start for s in (0.1, 1.0))
    assert slow == pytest.approx(0.1 * fast)


def blocks_of(x, y):
    edges = np.unique(np.quantile(x[:, 0], np.arange(1, 20) / 20))
    coding = Coding([edges, None, np.array([0.0])], [len(edges) + 1, 7, 2])
    codes = np.array([np.searchsorted(edges, x[:, 0]), x[:, 1], x[:, 2]]).astype(np.uint8)
    return coding, [(codes, y.astype(np.uint8), np.zeros(len(y)))]


def test_leaves_are_split_by_greatest_gain(made_up):
    coding, blocks = blocks_of(*made_up)
    params = BoostingParams(max_leaves=6, max_depth=4)
    chosen, _ = grow_tree(OwnRows(blocks), coding, params)
    grown = {}
    while len(grown) + 1 < params.max_leaves:
        leaves = [n for n in range(1, 16) if n not in grown and (n == 1 or n // 2 in grown)]
        found = {n: best_split(sums(blocks, grown, [n], coding.starts)[:, 0], coding, params) for n in leaves}
        node = max((n for n in leaves if found[n]), key=lambda n: found[n].gain)
        grown[node] = found[node]
    assert {n: s.gain for n, s in chosen.items()} == pytest.approx({n: s.gain for n, s in grown.items()})


def test_rows_move_one_level_at_a_time(made_up, monkeypatch):
    coding, blocks = blocks_of(*made_up)
    levels, moved = [], boosting.moved
    monkeypatch.setattr(boosting, "moved", lambda codes, at, steps: levels.append(len(steps)) or moved(codes, at, steps))
    grow_tree(OwnRows(blocks), coding, BoostingParams(max_depth=4))
    assert levels == [0, 1, 1, 1]


def test_leaves_keep_enough_rows_and_constant_labels_need_no_split(spark, made_up):
    x, y = made_up
    trees = fit_trees(frame(spark, x, y, 1), {1: 7}, BoostingParams(max_iter=5, min_instances_per_node=100), y.mean())
    assert all(n["rawCount"] >= 100 for nodes in trees for n in nodes)
    same = fit_trees(frame(spark, x, np.ones(len(y)), 1), {1: 7}, BoostingParams(max_iter=2), 1.0)
    assert [len(nodes) for nodes in same] == [1, 1] and (log_odds(same, x) > 5).all()


def test_spread_rows_send_splits_instead_of_sums(spark, made_up):
    x, y = made_up
    edges = np.arange(-3, 3, 0.01)
    coding, params = Coding([edges, None, np.array([0.0])], [len(edges) + 1, 7, 2]), BoostingParams()
    codes = np.array([np.searchsorted(edges, x[:, 0]), x[:, 1], x[:, 2]]).astype(np.uint16)
    blocks = [(codes[:, i::3], y[i::3].astype(np.uint8), np.zeros(len(y[i::3]))) for i in range(3)]
    found = SpreadRows(spark.sparkContext.parallelize(blocks, 3)).best_splits({}, [1], coding, params)
    total, split = OwnRows(blocks).best_splits({}, [1], coding, params)[1]
    assert found[1][0] == pytest.approx(total) and found[1][1].gain == pytest.approx(split.gain) and found[1][1].feature == split.feature
    assert len(pickle.dumps(found)) < sums(blocks, {}, [1], coding.starts).nbytes / 5
