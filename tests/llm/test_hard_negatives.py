"""Hard negatives against a comparison of all pairs, and the parts that choose blocks."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives
from cohortlens.llm.hard_negatives import best, hilbert_index, mine, score_bounds

SCHEMA = "id bigint, label int, vector array<double>, score double, block string"


def all_pairs(rows, positives, negatives, least, most):
    """The expected rows, from (id, label, vector) of every row that takes part. Anchors have even ids."""
    longest = max(len(v) for _, _, v in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    values = np.floor(256 * np.array([[*v, *[0] * (longest - len(v))] for _, _, v in rows])).astype(np.int64)
    out = []
    for i in np.flatnonzero(ids % 2 == 0):
        scores = values @ values[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            window = [j for j in order if labels[j] != labels[i] and least * scores[p] <= 100 * scores[j] <= most * scores[p]]
            out += [(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(window[:negatives])]
    return sorted(tuple(map(int, row)) for row in out)


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 3)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 5))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=5) * 0.4).tolist()) for i in range(120)]
    rows += [(200 + i, i % 2, rows[0][2]) for i in range(20)]  # ties
    rows += [(301, 1, [0.5, 0.5])]  # a shorter vector
    left_out = [(401, None, [1.0] * 5), (402, 1, None), (404, 1, [1.0, None, 0.0, 0.0, 0.0]), (406, 1, [float("nan")] * 5), (408, 0, [float("inf")] * 5)]
    df = spark.createDataFrame([(*r, 1.0, "x") for r in rows + left_out], SCHEMA)
    found = mine(df, F.col("id") % 2 == 0, positives=3, negatives=4, least=30, most=90)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, 3, 4, 30, 90)


def test_empty_table_and_table_without_anchors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mine(df, F.col("id") % 2 == 0).count() == 0
    df = spark.createDataFrame([(1, 0, [1.0, 2.0], 0.0, ""), (3, 1, [1.0, 1.0], 0.0, "")], SCHEMA)
    assert mine(df, F.col("id") % 2 == 0).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 1)])
def test_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    position = hilbert_index(cells, bits)
    assert sorted(position) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score_of_a_zone():
    rng = np.random.default_rng(1)
    inside, queries = rng.normal(size=(50, 4)), rng.normal(size=(20, 4))
    least, most = score_bounds(queries, inside.min(axis=0, keepdims=True), inside.max(axis=0, keepdims=True))
    scores = queries @ inside.T
    assert (least <= scores + 1e-9).all() and (scores <= most + 1e-9).all()


def test_best_takes_the_first_columns_of_equal_scores():
    scores = np.array([[5, 7, 7, 7, 1], [1, 1, 1, 1, 1]])
    row, column = best(scores, np.array([[True, True, False, True, True], [False] * 5]), 2)
    assert (row.tolist(), column.tolist()) == ([0, 0], [1, 3])
