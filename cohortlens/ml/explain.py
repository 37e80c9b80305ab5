"""Per-row feature attributions of a fitted tree ensemble (path-dependent TreeSHAP).

This module computes exact Shapley values of the model's positive-class log-odds, where the value of a feature subset is
each tree's expected output when the features outside the subset follow the
training-row shares recorded at the splits (Lundberg, Erion and Lee, 2018,
"Consistent individualized feature attribution for tree ensembles").

For one leaf with value v whose path splits on the distinct features D
(d = |D|), let z_j be the product of child/parent training counts at the
splits on feature j, and o_j be 1 when the row follows every split on j. The
leaf adds to feature i in D

    v * (o_i - z_i) * sum over S in D\\{i} of |S|!(d-|S|-1)!/d!
                      * prod_{j in S} o_j * prod_{j in D\\S\\{i}} z_j

The sum depends on the row only through the bit pattern o, and d is at most
the tree depth, so each leaf's contributions for all 2^d patterns are
tabulated once on the driver from the trees (their size is bounded by
the tree count and depth, not by the data). The tables are broadcast, and
each Arrow batch of scored rows looks its patterns up with NumPy: no shuffle,
and no student row leaves its task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INPUT = "model_input"


# Trees travel to the executors as plain tuples and NumPy arrays, so that the
# tasks need nothing from this package to unpickle them:
#   tree  = (splits, leaves, constant)
#   split = (node id, feature, left categories or None, threshold)
#   leaf  = (path features (d,), per-feature [(node id, went left)],
#            contribution table (2**d, d), scaled leaf value)


@dataclass
class Explainer:
    trees: list[tuple]
    expected_value: float  # the model's expected log-odds
    n_features: int


def _subset_weights(d: int) -> np.ndarray:
    """w[s] = s!(d-s-1)!/d! for s in 0..d-1."""
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def leaf_table(z: np.ndarray, value: float) -> np.ndarray:
    """Contribution of one leaf to each of its d path features, for every
    pattern of o (bit k of the pattern is o of feature k)."""
    d = len(z)
    w = _subset_weights(d)
    table = np.zeros((2**d, d))
    for pattern in range(2**d):
        o = np.array([(pattern >> k) & 1 for k in range(d)], dtype=float)
        for i in range(d):
            poly = np.array([1.0])
            for j in range(d):
                if j != i:
                    # factor (z_j + o_j * t): t marks membership of j in S
                    poly = np.convolve(poly, np.array([z[j], o[j]]))
            table[pattern, i] = value * (o[i] - z[i]) * float(np.dot(w[: len(poly)], poly))
    return table


def build_tree(nodes: dict[int, dict], weight: float) -> tuple[tuple, float]:
    """Tables of one tree, whose leaves count ``weight`` times, and its contribution to the expected log-odds."""
    children = {n["leftChild"] for n in nodes.values()} | {n["rightChild"] for n in nodes.values()}
    root = next(i for i in nodes if i not in children)
    root_count = float(nodes[root]["rawCount"])
    splits: list[tuple] = []
    leaves: list[tuple] = []
    expected = 0.0
    if nodes[root]["leftChild"] < 0:
        v = weight * nodes[root]["prediction"]
        return ([], [], v), v

    def walk(node_id: int, path: list[tuple[int, int, bool, float]]):
        nonlocal expected
        node = nodes[node_id]
        if node["leftChild"] < 0:
            v = weight * node["prediction"]
            expected += v * float(node["rawCount"]) / root_count
            feats: list[int] = []
            for _, f, _, _ in path:
                if f not in feats:
                    feats.append(f)
            z = np.ones(len(feats))
            conds: list[list[tuple[int, bool]]] = [[] for _ in feats]
            for nid, f, left, ratio in path:
                k = feats.index(f)
                z[k] *= ratio
                conds[k].append((nid, left))
            leaves.append((np.array(feats, dtype=int), conds, leaf_table(z, v), v))
            return
        split = node["split"]
        f = int(split["featureIndex"])
        cats = split["leftCategoriesOrThreshold"]
        if split["numCategories"] >= 0:
            splits.append((node_id, f, np.array(cats, dtype=float), 0.0))
        else:
            splits.append((node_id, f, None, float(cats[0])))
        count = float(node["rawCount"])
        for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
            ratio = float(nodes[child]["rawCount"]) / count if count > 0 else 0.0
            walk(child, path + [(node_id, f, left, ratio)])

    walk(root, [])
    return (splits, leaves, 0.0), expected


def make_explainer(model_trees: list[list[dict]], n_features: int) -> Explainer:
    """Tabulate the trees of a fitted model."""
    trees: list[tuple] = []
    expected = 0.0
    for nodes in model_trees:
        tree, e = build_tree({node["id"]: node for node in nodes}, 1.0)
        trees.append(tree)
        expected += e
    return Explainer(trees, expected, n_features)


def _kernel_factory():
    """The per-batch computation, defined in a closure so that it is shipped
    to the tasks by value together with the tables."""

    def kernel(trees, n_features, x):
        import numpy as np

        n = x.shape[0]
        phi = np.zeros((n, n_features))
        log_odds = np.zeros(n)
        for splits, leaves, constant in trees:
            if not leaves:
                log_odds += constant
                continue
            left = {}
            for node, feature, categories, threshold in splits:
                col = x[:, feature]
                left[node] = np.isin(col, categories) if categories is not None else col <= threshold
            for features, conditions, table, value in leaves:
                pattern = np.zeros(n, dtype=np.int64)
                for k, conds in enumerate(conditions):
                    o = np.ones(n, dtype=bool)
                    for node, went_left in conds:
                        o &= left[node] if went_left else ~left[node]
                    pattern |= o.astype(np.int64) << k
                phi[:, features] += table[pattern]
                full = (1 << len(features)) - 1
                log_odds += np.where(pattern == full, value, 0.0)
        return phi, log_odds

    return kernel


_kernel = _kernel_factory()


def attributions(explainer: Explainer, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attributions (n x features) and log-odds (n) of a batch of inputs."""
    return _kernel(explainer.trees, explainer.n_features, x)


def explain(scored: DataFrame, explainer: Explainer, input_col: str = INPUT) -> DataFrame:
    """Add ``attributions`` (array of one value per feature, in input order)
    and ``log_odds`` to scored rows, dropping the input vector column.

    Runs as ``mapInArrow``: other columns pass through as Arrow data without
    conversion, and the tables reach each executor once as a broadcast.
    """
    spark = scored.sparkSession
    tables = spark.sparkContext.broadcast((explainer.trees, explainer.n_features))
    kernel = _kernel
    keep = [f for f in scored.schema.fields if f.name != input_col]
    out_schema = T.StructType(
        keep
        + [
            T.StructField("attributions", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("log_odds", T.DoubleType(), False),
        ]
    )
    keep_names = [f.name for f in keep]
    width = explainer.n_features

    def run(batches):
        import numpy as np
        import pyarrow as pa

        trees, n_features = tables.value
        for batch in batches:
            n = batch.num_rows
            values = batch.column(input_col).flatten().to_numpy(zero_copy_only=False)
            x = values.astype(np.float64).reshape(n, width)
            phi, lo = kernel(trees, n_features, x)
            offsets = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
            attr = pa.ListArray.from_arrays(offsets, pa.array(phi.reshape(-1)))
            arrays = [batch.column(name) for name in keep_names] + [attr, pa.array(lo)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep_names + ["attributions", "log_odds"])

    return scored.mapInArrow(run, out_schema)


def top_features(attr_col: str, names: tuple[str, ...], k: int = 3) -> list[F.Column]:
    """Names of the k features with the largest absolute attribution, ties to
    the earlier feature; the sign is ignored. JVM-side array sort."""
    a = F.col(attr_col)
    items = F.array(
        *[
            F.struct((-F.abs(a[i])).alias("rank_key"), F.lit(i).alias("position"), F.lit(name).alias("name"))
            for i, name in enumerate(names)
        ]
    )
    ranked = F.sort_array(items)
    return [ranked[i]["name"] for i in range(k)]
