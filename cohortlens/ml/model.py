"""Model inputs, the gradient-boosted classifier, and scoring.

A ``StringIndexer`` learns the grade and school category indexes from the
training rows, and ``cohortlens.ml.boosting`` grows the trees from the eleven
inputs. Both are saved together; only the trees, whose size is bounded by their
number and leaves, reach the driver.

Encoded inputs live in ``in_<feature>`` columns so that the feature rows pass
through scoring unchanged.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.ml import boosting
from cohortlens.ml.boosting import BoostingParams
from cohortlens.session import materialize, scratch_dir
from cohortlens.sources.sinks import path_exists

# The eleven model inputs, in vector order.
FEATURES = (
    "new_scholar",
    "scholar_grade",
    "gender_female",
    "ell_status",
    "sped_status",
    "tardy_percent",
    "absent_percent",
    "total_rep",
    "total_sus",
    "commute",
    "school_name",
)
CATEGORICAL = ("scholar_grade", "school_name")
# Booleans that may be unknown; an unknown value gets a code of its own.
NULLABLE_FLAGS = ("ell_status", "sped_status")
UNKNOWN_FLAG = -1.0
LABEL = "label"
PREFIX = "in_"


def input_col(feature: str) -> str:
    """Column holding the encoded value of ``feature``."""
    return f"{PREFIX}{feature}"


def _raw_col(feature: str) -> str:
    return f"{PREFIX}{feature}_text"


DEFAULT_PARAMS = BoostingParams()

# Training rows per partition while fitting, each of which takes about 20 bytes.
# Boosting over several partitions runs a small job per tree level; up to about
# this many rows, that takes longer than one task that adds up all of them. Override with the session setting cohortlens.fitRowsPerPartition.
DEFAULT_FIT_ROWS_PER_PARTITION = 500_000


def fit_partitions(spark, rows: int) -> int:
    """Partitions for fitting ``rows`` training rows: one per
    ``cohortlens.fitRowsPerPartition`` rows, at least one, at most the
    session's default parallelism."""
    value = spark.conf.get("cohortlens.fitRowsPerPartition", None)
    per_partition = int(value) if value else DEFAULT_FIT_ROWS_PER_PARTITION
    wanted = -(-rows // per_partition)
    return max(1, min(wanted, spark.sparkContext.defaultParallelism))


def with_inputs(features: DataFrame, with_label: bool = False) -> DataFrame:
    """Feature rows plus their unindexed model inputs.

    Booleans become 1.0 or 0.0 and an unknown support status gets its own
    code; counts, rates and the commute code keep their value; grade and
    school stay text for the category indexer. ``label`` is ``attrited`` as
    1.0 or 0.0.
    """
    cols = [F.col(c) for c in features.columns]
    for c in FEATURES:
        if c in CATEGORICAL:
            cols.append(F.col(c).alias(_raw_col(c)))
        elif c in NULLABLE_FLAGS:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN_FLAG)).alias(input_col(c)))
        else:
            cols.append(F.col(c).cast("double").alias(input_col(c)))
    if with_label:
        cols.append(F.col("attrited").cast("double").alias(LABEL))
    return features.select(*cols)


def indexer() -> StringIndexer:
    """Category indexes in code-point order of the training values; a null or
    unseen value gets the index one past the last training value."""
    return StringIndexer(
        inputCols=[_raw_col(c) for c in CATEGORICAL],
        outputCols=[input_col(c) for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )


def encoded_matrix(training_features: DataFrame, scoring_features: DataFrame) -> DataFrame:
    """The eleven encoded inputs of both sets, indexes learned from training.

    Columns: row_set ('train' or 'score'), sa_scholar_id, the eleven
    features as doubles under their own names, label (null for 'score').
    """
    train = with_inputs(training_features, with_label=True)
    score = with_inputs(scoring_features).withColumn(LABEL, F.lit(None).cast("double"))
    fitted = indexer().fit(train)

    def out(df: DataFrame, row_set: str) -> DataFrame:
        return fitted.transform(df).select(
            F.lit(row_set).alias("row_set"),
            "sa_scholar_id",
            *[F.col(input_col(c)).cast("double").alias(c) for c in FEATURES],
            LABEL,
        )

    return out(train, "train").unionByName(out(score, "score"))


@dataclass
class FittedModel:
    """A fitted model, where it is saved, and the size of its training set."""

    indexer: StringIndexerModel
    trees: list[list[dict]]
    path: str
    train_rows: int
    positive_rows: int

    @property
    def tree_count(self) -> int:
        return len(self.trees)


TREES = (
    "tree int, node struct<id: int, prediction: double, rawCount: bigint, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
# Table inside a saved model that says that every part of it was written.
COMPLETE = "complete"


def save(spark: SparkSession, model: FittedModel) -> None:
    """Write ``model`` to its path."""
    model.indexer.write().overwrite().save(f"{model.path}/indexer")
    rows = [(i, node) for i, nodes in enumerate(model.trees) for node in nodes]
    spark.createDataFrame(rows, TREES).coalesce(1).write.mode("overwrite").parquet(f"{model.path}/trees")
    # Written last: a save that was interrupted has no such table and is replaced by the next fit.
    counts = spark.createDataFrame([(model.train_rows, model.positive_rows)], "train_rows bigint, positive_rows bigint")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{model.path}/{COMPLETE}")


def load(spark: SparkSession, path: str) -> FittedModel | None:
    """The model saved at ``path``, or None if there is no complete one."""
    if not path_exists(spark, f"{path}/{COMPLETE}/_SUCCESS"):
        return None
    trees: dict[int, list[dict]] = {}
    for row in spark.read.parquet(f"{path}/trees").collect():
        trees.setdefault(row.tree, []).append(row.node.asDict(recursive=True))
    counts = spark.read.parquet(f"{path}/{COMPLETE}").first()
    indexer = StringIndexerModel.load(f"{path}/indexer")
    return FittedModel(indexer, [trees[i] for i in sorted(trees)], path, counts.train_rows, counts.positive_rows)


class EmptyTrainingSet(ValueError):
    """The training cohort has no rows, so there is nothing to learn from."""


def _fingerprint(stats, params: BoostingParams, spark_version: str) -> str:
    """Key of a fitted model: the training inputs' row count, label count and
    order-independent content hash, the settings and the Spark version."""
    text = repr((int(stats["n"]), int(stats["pos"] or 0), str(stats["content"]), params, FEATURES, spark_version))
    return hashlib.sha256(text.encode()).hexdigest()[:24]


# By the folder of a model, who may write to it: runs at the same time may have the same training inputs.
_WRITERS: dict[str, threading.Lock] = {}


def fit(
    training_features: DataFrame,
    params: BoostingParams = DEFAULT_PARAMS,
    save_to: str | None = None,
    store: str | None = None,
) -> FittedModel:
    """Fit the classifier on every training row and save it with its indexes.

    The training inputs are checkpointed first: boosting reads them several
    times, and a lost executor then re-reads the checkpoint instead of
    rebuilding the features from the sources. Their partitions are then
    merged, without a shuffle, to the number ``fit_partitions`` gives for the
    row count. With a ``store`` folder, a
    model already saved there for the same inputs and settings is loaded
    instead of being fitted again.
    """
    spark = training_features.sparkSession
    cols = [_raw_col(c) if c in CATEGORICAL else input_col(c) for c in FEATURES]
    inputs = materialize(with_inputs(training_features, with_label=True).select(*cols, LABEL))
    row_hash = F.xxhash64(*[F.col(c) for c in cols], F.col(LABEL)).cast("decimal(38,0)")
    stats = inputs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(LABEL).alias("pos"),
        F.sum(row_hash).alias("content"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise EmptyTrainingSet("the training cohort is empty: no student was enrolled on the training as-of date")
    if store and not save_to:
        save_to = f"{store.rstrip('/')}/{_fingerprint(stats, params, spark.version)}"
        with _WRITERS.setdefault(save_to, threading.Lock()):
            return load(spark, save_to) or _fit_inputs(inputs, params, save_to, n, int(stats["pos"] or 0))
    return _fit_inputs(inputs, params, save_to or scratch_dir(spark, "model"), n, int(stats["pos"] or 0))


def _fit_inputs(inputs: DataFrame, params: BoostingParams, path: str, n: int, positive: int) -> FittedModel:
    """Fit and save a model of ``n`` materialized training inputs, ``positive`` of which have the label."""
    spark = inputs.sparkSession
    parts = fit_partitions(spark, n)
    if parts < inputs.rdd.getNumPartitions():
        inputs = inputs.coalesce(parts)
    index = indexer().fit(inputs)
    # One code more than the training values, for null and unseen ones.
    codes = {FEATURES.index(c): len(labels) + 1 for c, labels in zip(CATEGORICAL, index.labelsArray, strict=True)}
    rows = index.transform(inputs).select(_model_input().alias(boosting.FEATURES), F.col(LABEL).alias(boosting.LABEL))
    trees = boosting.fit_trees(rows, codes, params, positive / n)
    model = FittedModel(index, trees, path, n, positive)
    save(spark, model)
    return model


def _model_input():
    return F.array(*[F.col(input_col(c)).cast("double") for c in FEATURES])


def score(model: FittedModel, features: DataFrame) -> DataFrame:
    """Feature rows with ``attrition_probability`` (that attrited is true),
    ``predicted_attrition`` (probability above 0.5), ``model_log_odds`` and
    ``model_input``, the eleven encoded values the trees saw."""
    encoded = model.indexer.transform(with_inputs(features)).select(*features.columns, _model_input().alias("model_input"))
    scored = boosting.with_log_odds(encoded, model.trees, "model_input", "model_log_odds")
    prob = 1 / (1 + F.exp(-F.col("model_log_odds")))
    return scored.select(
        *features.columns,
        prob.alias("attrition_probability"),
        (prob > 0.5).alias("predicted_attrition"),
        "model_log_odds",
        "model_input",
    )
