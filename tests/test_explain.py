"""Tree attributions: a hand-worked one-tree example, and exact agreement with
brute-force Shapley values of the path-dependent value function on a fitted
ensemble."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.ml import explain as X
from cohortlens.ml.model import FEATURES, BoostingParams, fit, load, score
from cohortlens.plans.features import build_features
from cohortlens.sources.tables import load_sources
from cohortlens.spec import SCORING, TRAINING
from conftest import data_dir


def leaf(node_id, value, count):
    return {"id": node_id, "prediction": value, "rawCount": count, "leftChild": -1, "rightChild": -1,
            "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}


def split(node_id, feature, threshold, count, left, right):
    return {"id": node_id, "prediction": 0.0, "rawCount": count, "leftChild": left, "rightChild": right,
            "split": {"featureIndex": feature, "leftCategoriesOrThreshold": [threshold], "numCategories": -1}}


def test_one_tree_example():
    # gives 1 when f0 and f1 are both 1; splits on f0, then f1; 100 -> 50/50 -> 25/25
    nodes = {0: split(0, 0, 0.5, 100, 1, 2), 1: leaf(1, 0.0, 50), 2: split(2, 1, 0.5, 50, 3, 4), 3: leaf(3, 0.0, 25), 4: leaf(4, 1.0, 25)}
    tree, expected = X.build_tree(nodes, 1.0)
    ex = X.Explainer([tree], expected, 2)
    assert expected == pytest.approx(0.25)
    phi, out = X.attributions(ex, np.array([[1.0, 1.0], [0.0, 1.0]]))
    assert phi[0] == pytest.approx([0.375, 0.375])
    assert phi[1] == pytest.approx([-0.375, 0.125])
    assert out == pytest.approx([1.0, 0.0])


def conditional(nodes, node_id, x, subset):
    """Path-dependent expectation of one tree given the features in subset."""
    n = nodes[node_id]
    if n["leftChild"] < 0:
        return n["prediction"]
    s = n["split"]
    f = s["featureIndex"]
    if f in subset:
        goes_left = x[f] in s["leftCategoriesOrThreshold"] if s["numCategories"] >= 0 else x[f] <= s["leftCategoriesOrThreshold"][0]
        return conditional(nodes, n["leftChild"] if goes_left else n["rightChild"], x, subset)
    l, r = nodes[n["leftChild"]], nodes[n["rightChild"]]
    return (l["rawCount"] * conditional(nodes, l["id"], x, subset) + r["rawCount"] * conditional(nodes, r["id"], x, subset)) / n["rawCount"]


def brute_force(trees, x, n_features):
    value = {}
    for k in range(n_features + 1):
        for subset in itertools.combinations(range(n_features), k):
            s = frozenset(subset)
            value[s] = sum(conditional(nodes, min(nodes), x, s) for nodes in trees)
    phi = np.zeros(n_features)
    for i in range(n_features):
        for s, v in value.items():
            if i in s:
                continue
            weight = math.factorial(len(s)) * math.factorial(n_features - len(s) - 1) / math.factorial(n_features)
            phi[i] += weight * (value[s | {i}] - v)
    return phi, value[frozenset()], value[frozenset(range(n_features))]


@pytest.fixture(scope="module")
def small_model(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    params = BoostingParams(max_iter=6, max_depth=4, min_instances_per_node=5)
    return src, fit(build_features(src, TRAINING), params)


def test_saved_model_is_read_back_whole(spark, small_model):
    _, model = small_model
    again = load(spark, model.path)
    assert [sorted(t, key=lambda n: n["id"]) for t in again.trees] == [sorted(t, key=lambda n: n["id"]) for t in model.trees]
    assert (again.train_rows, again.positive_rows, again.indexer.labelsArray) == (model.train_rows, model.positive_rows, model.indexer.labelsArray)
    assert load(spark, f"{model.path}/none") is None


def test_attributions_equal_brute_force_shapley(spark, small_model):
    src, model = small_model
    ex = X.make_explainer(model.trees, len(FEATURES))
    rows = score(model, build_features(src, SCORING)).orderBy("sa_scholar_id").limit(8).collect()
    x = np.array([r.model_input for r in rows])
    phi, log_odds = X.attributions(ex, x)
    trees = [{n["id"]: n for n in nodes} for nodes in model.trees]
    for k, r in enumerate(rows):
        want, base, full = brute_force(trees, x[k], len(FEATURES))
        assert phi[k] == pytest.approx(want, abs=1e-9)
        assert base == pytest.approx(ex.expected_value, abs=1e-9)
        assert full == pytest.approx(log_odds[k], abs=1e-9)
        assert log_odds[k] == pytest.approx(r.model_log_odds, abs=1e-9)


def test_distributed_attributions_add_up(spark, small_model):
    src, model = small_model
    ex = X.make_explainer(model.trees, len(FEATURES))
    out = X.explain(score(model, build_features(src, SCORING)), ex)
    total = F.aggregate("attributions", F.lit(0.0), lambda a, b: a + b)
    worst = out.select(
        F.max(F.abs(total + F.lit(ex.expected_value) - F.col("log_odds"))).alias("add"),
        F.max(F.abs(F.col("log_odds") - F.col("model_log_odds"))).alias("model"),
        F.min(F.size("attributions")).alias("width"),
    ).first()
    assert worst["add"] < 1e-6 and worst["model"] < 1e-6 and worst["width"] == len(FEATURES)


def test_unused_feature_gets_zero():
    nodes = {0: split(0, 1, 0.5, 10, 1, 2), 1: leaf(1, -1.0, 4), 2: leaf(2, 2.0, 6)}
    tree, expected = X.build_tree(nodes, 1.0)
    phi, _ = X.attributions(X.Explainer([tree], expected, 3), np.array([[5.0, 1.0, -3.0]]))
    assert phi[0, 0] == 0.0 and phi[0, 2] == 0.0 and phi[0, 1] == pytest.approx(2.0 - 0.8)


def test_top_features_rank_by_absolute_value_ties_to_earlier(spark):
    df = spark.createDataFrame([([0.5, 0.0, -0.9, -0.5],), ([0.1, -0.1, 0.1, 0.0],)], "a array<double>")
    names = ("a", "b", "c", "d")
    got = [tuple(r) for r in df.select(*X.top_features("a", names, 3)).collect()]
    assert got == [("c", "a", "d"), ("a", "b", "c")]
