"""Scoring runs that share saved models, told apart by what the source tables hold.

``report.fitted_model`` finds a model by the files of one data folder. Here the
content counts: a model serves every run whose tables have the same rows in any
order, wherever they are stored, and a correction to any table asks for a new one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.ml.model import DEFAULT_PARAMS, FEATURES, BoostingParams, FittedModel, fit, load, score
from cohortlens.plans.features import build_features
from cohortlens.session import scratch_dir, side_by_side
from cohortlens.sources.sinks import partition_path, path_exists
from cohortlens.sources.tables import Sources
from cohortlens.spec import SCORING, TRAINING, CohortSpec

VERSION = "version"


def content_key(table: DataFrame) -> str:
    """Row count and two sums of row hashes: equal for equal rows in any order. One pass, nothing is shuffled but the sums."""
    # A hash skips nulls, so where they stand is hashed too.
    values = [F.col(c) for c in table.columns] + [F.col(c).isNull() for c in table.columns]
    sums = [F.sum(h(*values).cast("decimal(38,0)")) for h in (F.xxhash64, F.hash)]
    return "-".join(map(str, table.agg(F.count(F.lit(1)), *sums).first()))


@dataclass
class ModelRegistry:
    """Numbered models in a folder on shared storage. One run at a time may add to it."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self.content_key = cache(content_key)

    def versions(self) -> dict[str, int]:
        """Number of each saved model by its key."""
        if not path_exists(self.spark, f"{self.folder}/versions"):
            return {}
        return {row.key: row[VERSION] for row in self.spark.read.parquet(f"{self.folder}/versions").collect()}

    def model(self, sources: Sources, training: CohortSpec, params: BoostingParams) -> tuple[FittedModel, int, bool]:
        """The model of these tables and settings, its number, and whether it had to be fitted."""
        tables = [self.content_key(getattr(sources, f.name)) for f in fields(sources)]
        key = hashlib.sha256(repr((tables, training, params, FEATURES, self.spark.version)).encode()).hexdigest()[:24]
        versions = self.versions()
        saved = load(self.spark, f"{self.folder}/{key}") if key in versions else None
        if saved:
            return saved, versions[key], False
        model = fit(build_features(sources, training), params, save_to=f"{self.folder}/{key}")
        number = versions.get(key, max(versions.values(), default=0) + 1)
        # Named only once the model is whole; a fit that was interrupted is done again.
        entry = self.spark.createDataFrame([(key,)], "key string").coalesce(1)
        entry.write.mode("overwrite").parquet(partition_path(f"{self.folder}/versions", VERSION, number))
        return model, number, True


RUNS = (
    "run int, run_date date, fitted boolean, model_version int, train_rows bigint, leavers bigint, scored_rows bigint, mean_probability double"
)


def score_runs(
    spark: SparkSession,
    runs: Iterable[tuple[dt.date, Sources]],
    folder: str | None = None,
    training: CohortSpec = TRAINING,
    scoring: CohortSpec = SCORING,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Score the cohort of each run, given as date and tables, and report the
    model it used. A model is fitted only where none in ``folder`` (by default a
    new one) has the same tables and settings; otherwise no training row is built."""
    registry = ModelRegistry(spark, folder or scratch_dir(spark, "model-registry"))

    def scored(run: tuple) -> tuple:
        number, day, sources, (model, version, fitted) = run
        # Added up as decimals, so that the mean does not depend on the order of the rows.
        total = F.sum(F.col("attrition_probability").cast("decimal(28,18)")).cast("double")
        n, mean = score(model, build_features(sources, scoring.at(day))).agg(F.count(F.lit(1)), total / F.count(F.lit(1))).first()
        return number, day, fitted, version, model.train_rows, model.positive_rows, n, mean

    # Models are looked up and fitted in the order of the runs, while the runs before are still scored.
    ready = ((number, day, sources, registry.model(sources, training, params)) for number, (day, sources) in enumerate(runs, 1))
    return spark.createDataFrame(side_by_side(spark, scored, ready), RUNS)
