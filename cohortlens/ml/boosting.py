"""Gradient-boosted trees with logistic loss, grown from sums per partition.

Training rows are kept as blocks of small integer codes, one per feature, with
their label and current log-odds. For each level of a tree, every partition sums
first and second derivatives of the loss per open node, feature and code. The
sums of a node meet in one task, which chooses its split; only the splits reach
the driver, however many partitions, codes and rows there are. Rows that fill one partition only need no such exchange: their
task goes on from its own sums, with the same result. Unlike MLlib's boosting, every tree including the first is
scaled by the learning rate, leaf values are Newton steps, and trees grow
leaf-wise: the split with the greatest gain comes first until ``max_leaves``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks get the functions below by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES, LABEL = "features", "label"
# Trees after which the log-odds of the rows are written to the checkpoint folder.
CHECKPOINT_TREES = 10


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the gradient-boosted trees.

    ``max_iter`` trees, each scaled by ``step_size``, with at most
    ``max_leaves`` leaves, ``max_depth`` splits from the root and
    ``min_instances_per_node`` rows per leaf. Numbers are cut at up to
    ``max_bins`` quantiles. ``category_smoothing`` holds back splits by
    categories with few rows. Every tree sees every feature and row.
    """

    max_iter: int = 100
    step_size: float = 0.1
    max_depth: int = 5
    max_leaves: int = 31
    min_instances_per_node: int = 20
    min_leaf_weight: float = 1e-3
    max_bins: int = 255
    category_smoothing: float = 10.0


@dataclass(frozen=True)
class Coding:
    """How features become codes: upper edges of a number's bins, or the number of codes of a category."""

    edges: list[np.ndarray | None]
    sizes: list[int]

    @property
    def starts(self) -> np.ndarray:
        """Where each feature's codes start among those of all features; one entry more at the end."""
        return np.concatenate([[0], np.cumsum(self.sizes)])


@dataclass
class Split:
    gain: float
    feature: int
    left_codes: np.ndarray  # for every code of the feature, whether it goes left
    left: np.ndarray  # sums of the rows that go left: gradients, second derivatives, rows
    right: np.ndarray


def learn_coding(rows: DataFrame, categories: dict[int, int], width: int, max_bins: int) -> Coding:
    """Codes of ``width`` features; ``categories`` has the number of codes of each unordered one."""
    ordered = [i for i in range(width) if i not in categories]
    cuts = F.lit((np.arange(1, max_bins) / max_bins).tolist())
    found = rows.agg(*[F.percentile_approx(F.col(FEATURES)[i], cuts, 100_000).alias(f"q{i}") for i in ordered]).first()
    edges = [None if i in categories else np.unique(np.array(found[f"q{i}"] or [0.0])) for i in range(width)]
    return Coding(edges, [categories[i] if e is None else len(e) + 1 for i, e in enumerate(edges)])


def as_blocks(rows: DataFrame, coding: Coding, start: float) -> RDD:
    """The rows as (codes, label, log-odds) arrays, one block per Arrow batch."""
    width, kind = len(coding.sizes), np.min_scalar_type(max(coding.sizes)).name

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(FEATURES).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            codes = [np.searchsorted(e, v) if e is not None else v for e, v in zip(coding.edges, values.T, strict=True)]
            label = batch.column(LABEL).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"codes": [np.array(codes).astype(kind).tobytes()], "label": [label.astype(np.uint8).tobytes()]})

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        label = np.frombuffer(row.label, np.uint8)
        return np.frombuffer(row.codes, kind).reshape(width, -1), label, np.full(len(label), start)

    return rows.select(FEATURES, LABEL).mapInArrow(pack, "codes binary, label binary").rdd.map(unpack)


def moves(splits: dict[int, Split]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level of a tree, the feature that each node looks at and the node that each of its codes leads to.

    Node i has the children 2i and 2i + 1, the root is 1. A node without a split leads to itself.
    """
    levels: dict[int, dict[int, Split]] = {}
    for node in sorted(splits):
        levels.setdefault(node.bit_length(), {})[node] = splits[node]
    out = []
    for bits, level in levels.items():
        feature = np.full(1 << bits, next(iter(level.values())).feature)
        to = np.repeat(np.arange(1 << bits)[:, None], max(len(split.left_codes) for split in level.values()), axis=1)
        for node, split in level.items():
            feature[node] = split.feature
            to[node, : len(split.left_codes)] = 2 * node + ~split.left_codes
        out.append((feature, to))
    return out


def moved(codes: np.ndarray, at: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The node that each row reaches from ``at`` by the given ``moves``."""
    rows = np.arange(codes.shape[1])
    for feature, to in steps:
        code = codes.reshape(-1).take((feature * len(rows)).take(at) + rows)
        at = to.reshape(-1).take(at * to.shape[1] + code)
    return at


def located(block: tuple, steps: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
    """Codes, node, gradient and second derivative of the rows of a block."""
    codes, label, log_odds = block
    p = 1 / (1 + np.exp(-log_odds))
    return codes, moved(codes, np.ones(len(label), np.int64), steps), label - p, p * (1 - p)


def sums(blocks: Iterable[tuple], splits: dict[int, Split], nodes: list[int], starts: np.ndarray) -> np.ndarray:
    """Gradients, second derivatives and rows per node of ``nodes`` and code of every feature."""
    steps = moves(splits)
    return located_sums((located(block, steps) for block in blocks), nodes, starts, max(*nodes, *(2 * node + 1 for node in splits), 1))


def located_sums(blocks: Iterable[tuple], nodes: list[int], starts: np.ndarray, last: int) -> np.ndarray:
    """``sums`` of ``located`` blocks, whose rows are in nodes up to ``last``."""
    sizes = np.diff(starts).tolist()
    out = [np.zeros((3, len(nodes) * size)) for size in sizes]
    place = np.full(last + 1, -1)
    place[nodes] = np.arange(len(nodes))
    for codes, at, gradient, second in blocks:
        spot = place.take(at)
        rows = np.flatnonzero(spot >= 0)
        if len(rows) < len(spot):
            codes, spot, gradient, second = codes[:, rows], spot[rows], gradient[rows], second[rows]
        for total, size, code in zip(out, sizes, codes, strict=True):
            cell = spot * size + code
            for i, weight in enumerate((gradient, second, None)):
                total[i] += np.bincount(cell, weight, total.shape[1])
    return np.concatenate([total.reshape(3, len(nodes), -1) for total in out], axis=2)


def best_split(cells: np.ndarray, coding: Coding, params: BoostingParams) -> Split | None:
    """The split of one node with the greatest gain, from its sums per code; None if no split helps.

    Categories are ordered by their mean gradient, so that the best set of them
    is a run in that order.
    """
    best = None
    for feature, (edges, start, end) in enumerate(zip(coding.edges, coding.starts[:-1], coding.starts[1:], strict=True)):
        part = cells[:, start:end]
        total = part.sum(axis=1, keepdims=True)
        smoothing = 0.0 if edges is not None else params.category_smoothing
        order = np.arange(end - start) if edges is not None else np.argsort(part[0] / (part[1] + smoothing), kind="stable")
        left = np.cumsum(part[:, order], axis=1)[:, :-1]
        right = total - left
        large = (np.minimum(left[2], right[2]) >= params.min_instances_per_node) & (np.minimum(left[1], right[1]) >= params.min_leaf_weight)
        if not large.any():
            continue
        left, right, cuts = left[:, large], right[:, large], np.flatnonzero(large)
        gain = left[0] ** 2 / (left[1] + smoothing) + right[0] ** 2 / (right[1] + smoothing) - total[0] ** 2 / total[1]
        i = int(np.argmax(gain))
        if gain[i] > max(1e-9, best.gain if best else 0):
            goes_left = np.zeros(end - start, bool)
            goes_left[order[: cuts[i] + 1]] = True
            best = Split(float(gain[i]), feature, goes_left, left[:, i], right[:, i])
    return best


def choose(cells: np.ndarray, coding: Coding, params: BoostingParams) -> tuple[np.ndarray, Split | None]:
    """The sums of all rows of one node, and its best split."""
    return cells[:, : coding.starts[1]].sum(axis=1), best_split(cells, coding, params)


class SpreadRows:
    """Blocks of training rows in the partitions of an RDD."""

    def __init__(self, blocks: RDD):
        self.blocks, self.before, self.trees = blocks.persist(StorageLevel.MEMORY_AND_DISK), None, 0

    def best_splits(self, splits: dict[int, Split], nodes: list[int], coding: Coding, params: BoostingParams) -> dict[int, tuple]:
        """``choose`` for each of ``nodes``. Parts are added in the order of the partitions, so that runs agree."""

        def by_node(number: int, part: Iterable[tuple]) -> Iterator[tuple]:
            cells = sums(part, splits, nodes, coding.starts)
            return ((node, (number, cells[:, i])) for i, node in enumerate(nodes))

        def chosen(parts: Iterable[tuple]) -> tuple[np.ndarray, dict | None]:
            total, split = choose(sum(cells for _, cells in sorted(parts, key=itemgetter(0))), coding, params)
            return total, split and vars(split)

        tasks = min(len(nodes), self.blocks.getNumPartitions())
        found = self.blocks.mapPartitionsWithIndex(by_node).groupByKey(tasks).mapValues(chosen).collectAsMap()
        if self.before:
            self.before.unpersist()
            self.before = None
        return {node: (total, split and Split(**split)) for node, (total, split) in found.items()}

    def advance(self, splits: dict[int, Split], values: np.ndarray) -> None:
        self.before, self.trees = self.blocks, self.trees + 1
        steps = moves(splits)
        self.blocks = self.blocks.map(lambda block: advanced(block, steps, values)).persist(StorageLevel.MEMORY_AND_DISK)
        if self.trees % CHECKPOINT_TREES == 0:
            self.blocks.checkpoint()


class OwnRows:
    """Blocks of training rows that one task holds. While a tree grows, each row's node is kept from level to level."""

    def __init__(self, blocks: Iterable[tuple]):
        self.blocks, self.located = list(blocks), []

    def best_splits(self, splits: dict[int, Split], nodes: list[int], coding: Coding, params: BoostingParams) -> dict[int, tuple]:
        """``choose`` for each of ``nodes``: the root, then the children of all nodes that the last call split."""
        if splits:
            steps = moves({node // 2: splits[node // 2] for node in nodes})
            self.located = [(codes, moved(codes, at, steps), *rest) for codes, at, *rest in self.located]
        else:
            self.located = [located(block, []) for block in self.blocks]
        cells = located_sums(self.located, nodes, coding.starts, max(nodes))
        return {node: choose(cells[:, i], coding, params) for i, node in enumerate(nodes)}

    def advance(self, splits: dict[int, Split], values: np.ndarray) -> None:
        steps = moves(splits)
        self.blocks = [advanced(block, steps, values) for block in self.blocks]


def advanced(block: tuple, steps: list[tuple[np.ndarray, np.ndarray]], values: np.ndarray) -> tuple:
    """A block after one more tree, given by its ``moves`` and the ``values`` of its leaves by node."""
    codes, label, log_odds = block
    return codes, label, log_odds + values.take(moved(codes, np.ones(len(label), np.int64), steps))


def grow_tree(rows: SpreadRows | OwnRows, coding: Coding, params: BoostingParams) -> tuple[dict[int, Split], np.ndarray]:
    """The splits of one tree by node, and the sums of its root.

    The nodes of a level are summed together. A node's best split does not
    depend on the others, so choosing leaves afterwards, by greatest gain, gives
    the tree that splits one leaf at a time.
    """
    possible: dict[int, Split] = {}
    nodes, root = [1], None
    for _ in range(params.max_depth):
        best = rows.best_splits(possible, nodes, coding, params)
        root = best[1][0] if root is None else root
        found = {node: best[node][1] for node in nodes if best[node][1]}
        possible |= found
        nodes = [child for node in found for child in (2 * node, 2 * node + 1)]
        if not nodes:
            break
    chosen: dict[int, Split] = {}
    leaves = {1} & possible.keys()
    while leaves and len(chosen) + 1 < params.max_leaves:
        node = max(leaves, key=lambda n: (possible[n].gain, -n))
        chosen[node] = possible[node]
        leaves = (leaves - {node}) | ({2 * node, 2 * node + 1} & possible.keys())
    return chosen, root


def tree_nodes(splits: dict[int, Split], root: np.ndarray, coding: Coding, step: float, offset: float) -> list[dict]:
    """The nodes of a finished tree as rows. Leaves hold their Newton step times ``step``, plus ``offset``."""
    totals = {1: root}
    for node in sorted(splits):
        totals[2 * node], totals[2 * node + 1] = splits[node].left, splits[node].right
    rows = []
    for node, (gradient, weight, count) in totals.items():
        row = {"id": node, "prediction": 0.0, "rawCount": int(count), "leftChild": -1, "rightChild": -1}
        split = splits.get(node)
        if split:
            edges, codes = coding.edges[split.feature], np.flatnonzero(split.left_codes)
            cut = codes.astype(float).tolist() if edges is None else [float(edges[codes[-1]])]
            row |= {"leftChild": 2 * node, "rightChild": 2 * node + 1}
            row["split"] = {"featureIndex": split.feature, "leftCategoriesOrThreshold": cut, "numCategories": -1 if edges is not None else len(split.left_codes)}
        else:
            row["prediction"] = offset + step * float(gradient / weight)
            row["split"] = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
        rows.append(row)
    return rows


def boost(rows: SpreadRows | OwnRows, coding: Coding, params: BoostingParams, start: float) -> list[list[dict]]:
    """All trees, one after the other. The leaves of the first include ``start``, the log-odds that all rows begin with."""
    trees = []
    for i in range(params.max_iter):
        splits, root = grow_tree(rows, coding, params)
        nodes = tree_nodes(splits, root, coding, params.step_size, 0.0)
        trees.append(nodes if i else tree_nodes(splits, root, coding, params.step_size, start))
        values = np.zeros(2 << params.max_depth)
        for node in nodes:
            values[node["id"]] = node["prediction"]
        rows.advance(splits, values)
    return trees


def fit_trees(rows: DataFrame, categories: dict[int, int], params: BoostingParams, positive_share: float) -> list[list[dict]]:
    """The trees of a model that gives the log-odds of ``label`` being 1.

    ``rows`` has ``features``, an array of numbers without nulls, and ``label``,
    and must not be empty; it is read repeatedly, so it should be materialized.
    ``categories`` gives the number of codes of each unordered feature, by
    position. Boosting starts from the log-odds of ``positive_share``.
    """
    width = len(rows.select(FEATURES).first()[0])
    share = min(max(positive_share, 1e-6), 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    coding = learn_coding(rows, categories, width, params.max_bins)
    blocks = as_blocks(rows, coding, start)
    if blocks.getNumPartitions() == 1:
        return blocks.mapPartitions(lambda part: boost(OwnRows(part), coding, params, start)).collect()
    return boost(SpreadRows(blocks), coding, params, start)


def log_odds(trees: list[list[dict]], x: np.ndarray) -> np.ndarray:
    """Log-odds of every row of ``x``. Numbers up to the threshold and listed categories go left."""
    out = np.zeros(len(x))
    for nodes in trees:
        at = np.ones(len(x), np.int64)
        for node in sorted(nodes, key=lambda n: n["id"]):
            rows, split = np.flatnonzero(at == node["id"]), node["split"]
            if node["leftChild"] < 0:
                out[rows] += node["prediction"]
                continue
            values, cut = x[rows, split["featureIndex"]], split["leftCategoriesOrThreshold"]
            left = np.isin(values, cut) if split["numCategories"] >= 0 else values <= cut[0]
            at[rows] = np.where(left, node["leftChild"], node["rightChild"])
    return out


def with_log_odds(rows: DataFrame, trees: list[list[dict]], input_column: str, output_column: str) -> DataFrame:
    """``rows`` with the log-odds that ``trees`` give for ``input_column``, an array of features."""
    sent = rows.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(input_column).flatten().to_numpy(zero_copy_only=False)
            found = log_odds(sent.value, values.reshape(batch.num_rows, -1)) if batch.num_rows else np.zeros(0)
            yield batch.append_column(output_column, pa.array(found))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(output_column, T.DoubleType())]))
