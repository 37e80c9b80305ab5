"""A quality score learned from labelled documents.

Random Fourier features of a text's statistics approximate a Gaussian kernel,
so a linear ridge regression on them is a kernel regression. Its normal
equations are sums over rows: every task sums its own, and what reaches the
driver is one matrix of fixed size. Isotonic regression turns the ridge values
into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.statistics import NAMES, text_statistics
from cohortlens.session import materialize

FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_STEPS = 500


@dataclass
class FourierRidge:
    """Standardisation, random features, and ridge weights (None before the fit)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """A constant and FEATURES cosines for each row of ``stats``."""
        random = np.random.Generator(np.random.PCG64(7))
        directions = random.normal(0, 1 / KERNEL_WIDTH, (len(NAMES), FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.hstack([np.ones((len(stats), 1)), np.sqrt(2 / FEATURES) * np.cos(standard @ directions + phases)])

    def values(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(NAMES))


def fit_ridge(rows: DataFrame) -> FourierRidge:
    """Fit on rows of stats and label; there must be at least one."""
    columns = [F.col("stats")[i] for i in range(len(NAMES))]
    first = rows.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    mean, spread = np.array(first[: len(NAMES)]), np.array(first[len(NAMES) :])
    model = FourierRidge(mean, np.where(spread > 1e-9, spread, 1.0))

    def sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column("stats")))
            total += x.T @ np.hstack([x, batch.column("label").to_numpy()[:, None]])
        yield pa.RecordBatch.from_pydict({"row": list(range(FEATURES + 1)), "sums": [row.tobytes() for row in total]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row) for row in table.column("sums").to_pylist())
        return pa.table({"row": table.column("row")[:1], "sums": [total.tobytes()]})

    partial = rows.select("stats", "label").mapInArrow(sums, "row bigint, sums binary")
    total = partial.groupBy("row").applyInArrow(add, "row bigint, sums binary").orderBy("row").collect()
    equations = np.array([np.frombuffer(row["sums"]) for row in total])
    n = equations[0, 0]
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), equations[:, -1])
    return model


def _score(rows: DataFrame, model: FourierRidge, points: np.ndarray, levels: np.ndarray, more: str = "") -> DataFrame:
    def run(batches):
        for batch in batches:
            score = np.interp(model.values(_matrix(batch.column("stats"))), points, levels)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | ({"label": batch.column("label")} if more else {}) | {"score": score})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}{more}, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher for texts like those labelled 1) of every document.

    ``labels`` has doc_id and label, the rows to learn from. Only the text
    counts: null and empty texts score as texts of no words. Without any
    labelled document every score is 0.5.
    """
    stats = materialize(text_statistics(docs))
    known = materialize(stats.join(labels, "doc_id").select("doc_id", "stats", "label"))
    if known.isEmpty():
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    model = fit_ridge(known)
    line = np.array([-1.0, 2.0])
    value = F.round(F.col("score") * CALIBRATION_STEPS) / CALIBRATION_STEPS
    steps = _score(known, model, line, line, ", label double").groupBy(value.alias("value")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    isotonic = IsotonicRegression(featuresCol="value", labelCol="label", weightCol="weight").fit(steps)
    return _score(stats, model, isotonic.boundaries.toArray(), np.clip(isotonic.predictions.toArray(), 0, 1))
