"""How good the attrition model is: over the school year, per group of students, and by its settings."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where, risk_band
from cohortlens.ml.model import DEFAULT_PARAMS, BoostingParams, EmptyTrainingSet, fit, score
from cohortlens.plans.features import build_features
from cohortlens.plans.panel import feature_panel, month_end_specs
from cohortlens.plans.report import fitted_model
from cohortlens.session import materialize, scratch_dir
from cohortlens.sources.tables import STUDENT, load_sources, school_years
from cohortlens.spec import SCORING, TRAINING

# Steps between 0 and 1 into which scores are grouped before they are ordered.
SCORE_STEPS = 1000
FOLDS = 3
FOLD_BUCKETS = 1024


def pair_auc(rows: DataFrame, keys: list[str], score_column: str, positive: Column) -> DataFrame:
    """``keys`` and ``auc``: per group, the share of (positive, other) pairs in which the positive row scores higher.

    Ties count one half; auc is null when a group lacks either kind. Scores lie
    between 0 and 1. No rows are paired: equal scores are counted together, the
    others below each are running totals, first within a thousandth and then
    over the thousandths, so no task has to order a whole group. Null keys are
    groups of their own.
    """
    step = F.floor(F.col(score_column) * SCORE_STEPS).alias("_step")
    cells = rows.groupBy(*keys, step, F.col(score_column).alias("_score")).agg(count_where(positive).alias("_yes"), count_where(~positive).alias("_no"))
    within = Window.partitionBy(*keys, "_step").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_no").over(within), F.lit(0))
    cells = cells.withColumn("_won", F.col("_yes") * (below + F.col("_no") / 2))
    steps = cells.groupBy(*keys, "_step").agg(*[F.sum(c).alias(c) for c in ("_won", "_yes", "_no")])
    over_steps = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_won", F.col("_won") + F.col("_yes") * F.coalesce(F.sum("_no").over(over_steps), F.lit(0)))
    pairs = F.sum("_yes").cast("double") * F.sum("_no")
    return steps.groupBy(*keys).agg(F.when(pairs > 0, F.sum("_won") / pairs).alias("auc"))


def early_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end of this school year, how well a model trained on last year's
    month ends ranks the students who will leave, beside the absence rate alone.

    Both years' feature rows are built separately, so nothing of this year can
    reach the model.
    """
    sources = load_sources(spark, data_dir)
    specs = month_end_specs(sources.daily_status, school_years(spark, data_dir))
    training, scoring = ([s for s in specs if s.school_year == year.school_year] for year in (TRAINING, SCORING))
    if not training:
        raise EmptyTrainingSet(f"daily status has no day in school year {TRAINING.school_year}")
    model = fit(feature_panel(sources, training), DEFAULT_PARAMS)
    if not scoring:
        return spark.createDataFrame([], "run_date date, scored_rows bigint, leavers bigint, model_auc double, absence_auc double")
    scored = score(model, feature_panel(sources, scoring)).select("run_date", "attrited", "attrition_probability", "absent_percent")
    scored = materialize(scored)
    left = F.col("attrited")
    counts = scored.groupBy("run_date").agg(F.count("*").alias("scored_rows"), count_where(left).alias("leavers"))
    by_model = pair_auc(scored, ["run_date"], "attrition_probability", left).withColumnRenamed("auc", "model_auc")
    by_absence = pair_auc(scored, ["run_date"], "absent_percent", left).withColumnRenamed("auc", "absence_auc")
    return counts.join(by_model, "run_date").join(by_absence, "run_date")


def with_folds(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``features`` with ``fold``, from 0: leavers and stayers are each dealt out evenly, in an order that only depends on the student.

    Students are numbered within buckets of a hash, and buckets follow one
    another, so no task numbers all students.
    """
    place = F.xxhash64(STUDENT)
    group = features.withColumn("bucket", F.pmod(place, F.lit(FOLD_BUCKETS)))
    sizes = group.groupBy("attrited", "bucket").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("attrited").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("attrited", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("attrited", "bucket").orderBy(place, STUDENT))
    numbered = group.withColumn("own", own).join(F.broadcast(starts), ["attrited", "bucket"])
    return numbered.withColumn("fold", F.pmod(F.col("start") + F.col("own"), F.lit(folds)).cast("int")).select(*features.columns, "fold")


def scores_by_other_folds(features: DataFrame, params: BoostingParams) -> DataFrame:
    """Every row of ``features`` (with ``fold``) scored by a model fitted on the other folds, category indexes included."""
    scored = None
    for fold in range(FOLDS):
        others, own = features.where(F.col("fold") != fold).drop("fold"), features.where(F.col("fold") == fold)
        if own.isEmpty():
            continue
        part = score(fit(others, params), own)
        scored = part if scored is None else scored.unionByName(part)
    return scored


def model_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated quality of small and large models on last year's students, and which one to choose.

    Every student is scored by a model that was fitted, category indexes
    included, without their fold.
    """
    features = materialize(with_folds(build_features(load_sources(spark, data_dir), TRAINING)))
    if features.isEmpty():
        raise EmptyTrainingSet("the training cohort is empty: no student was enrolled on the training as-of date")
    scored = None
    for trees in (20, 100):
        for depth in (2, 5):
            own = scores_by_other_folds(features, replace(DEFAULT_PARAMS, max_iter=trees, max_depth=depth))
            part = own.select(F.lit(trees).alias("trees"), F.lit(depth).alias("depth"), "fold", "attrited", "attrition_probability", "predicted_attrition")
            scored = part if scored is None else scored.unionByName(part)
    scored = materialize(scored)
    auc = pair_auc(scored, ["trees", "depth", "fold"], "attrition_probability", F.col("attrited")).groupBy("trees", "depth").agg(F.avg("auc").alias("auc"))
    errors = count_where(F.col("predicted_attrition") != F.col("attrited"))
    rows = scored.groupBy("trees", "depth").agg(F.count("*").alias("row_count"), (errors / F.count("*")).alias("binary_error"))
    first = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "trees", "depth")) == 1
    return rows.join(auc, ["trees", "depth"]).select("trees", "depth", "row_count", "auc", "binary_error", first.alias("chosen"))


def _scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's students with their features, score and recorded outcome."""
    return score(fitted_model(spark, data_dir, TRAINING), build_features(load_sources(spark, data_dir), SCORING))


GROUP_FEATURES = ("new_scholar", "gender_female", "ell_status", "sped_status", "frpl_status", "scholar_grade", "school_name")


def model_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group of students, predicted and actual leaving, missed leavers, false alarms and how well the model ranks within the group."""
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in GROUP_FEATURES]))
    scored = _scored_cohort(spark, data_dir).select(values.alias("g"), "attrited", "attrition_probability", "predicted_attrition")
    scored = materialize(scored.select("g.*", "attrited", "attrition_probability", "predicted_attrition"))
    left, predicted = F.col("attrited"), F.col("predicted_attrition")
    groups = scored.groupBy("feature", "value").agg(
        F.count("*").alias("students"),
        count_where(left).alias("leavers"),
        F.avg(left.cast("int")).alias("leaver_rate"),
        F.avg("attrition_probability").alias("mean_probability"),
        count_where(left & ~predicted).alias("missed_leavers"),
        count_where(~left & predicted).alias("false_alarms"),
    )
    auc = pair_auc(scored, ["feature", "value"], "attrition_probability", left).toDF("of", "is", "auc")
    return groups.join(auc, (F.col("feature") == F.col("of")) & F.col("value").eqNullSafe(F.col("is"))).drop("of", "is")


def risk_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk band of the report, how many students it holds, their mean probability, and the share who really left."""
    scored = _scored_cohort(spark, data_dir).select(risk_band("attrition_probability").alias("attrition_risk"), "attrited", "attrition_probability")
    found = scored.groupBy("attrition_risk").agg(
        F.count("*").alias("students"),
        count_where(F.col("attrited")).alias("leavers"),
        F.avg("attrition_probability").alias("mean_probability"),
        F.avg(F.col("attrited").cast("int")).alias("leaver_rate"),
    )
    # One made-up probability inside each band names all five, also those without students.
    bands = spark.range(5).select(risk_band(F.col("id") / 5 + 0.1).alias("attrition_risk"))
    return bands.join(found, "attrition_risk", "left").fillna(0, ["students", "leavers"])


def with_level(rows: DataFrame, starts: list[float], score_column: str) -> DataFrame:
    """``rows`` with ``level``, from 1: the last of the ascending ``starts`` that is not above the score, else the first."""
    found = Bucketizer(splits=[-math.inf, *starts, math.inf], inputCol=score_column, outputCol="level").transform(rows)
    return found.withColumn("level", F.greatest(F.col("level").cast("int"), F.lit(1)))


def calibration_levels(scored: DataFrame, score_column: str, label: str) -> list[tuple]:
    """The non-decreasing function of a score that is nearest to a boolean ``label`` by squared error.

    One tuple per distinct value, ascending: lowest score, highest score, rows
    and rows with the label; the value is their share. Spark pools neighbours
    in its tasks, and only the steps of the function come to the driver.
    """
    fitted = IsotonicRegression(featuresCol=score_column, labelCol="_y").fit(scored.withColumn("_y", F.col(label).cast("double")))
    bounds, values = fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()
    starts = [b for i, b in enumerate(bounds) if i == 0 or values[i] != values[i - 1]]
    counted = with_level(scored, starts, score_column).groupBy("level").agg(F.min(score_column), F.max(score_column), F.count("*"), count_where(F.col(label)))
    levels: list[tuple] = []
    for _, low, high, rows, yes in sorted(counted.collect()):
        # Neighbours of equal share are one value, which rounding may have kept apart.
        if levels and levels[-1][3] * rows == yes * levels[-1][2]:
            last = levels.pop()
            low, rows, yes = last[0], rows + last[2], yes + last[3]
        levels.append((low, high, rows, yes))
    return levels


def probability_calibration(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Turn scores into probabilities that match how often such students left, and check them on this year's students.

    Last year's students are scored by models that never saw them, and the
    calibration is learned from those scores. The calibrated probability of each
    of this year's students is written as a table. The result has one row per
    step of the calibration; only its ``leavers`` depend on this year's outcomes.
    """
    features = materialize(with_folds(build_features(load_sources(spark, data_dir), TRAINING)))
    if features.isEmpty():
        raise EmptyTrainingSet("the training cohort is empty: no student was enrolled on the training as-of date")
    scored = materialize(scores_by_other_folds(features, DEFAULT_PARAMS).select("attrition_probability", "attrited"))
    levels = calibration_levels(scored, "attrition_probability", "attrited")
    rows = [(i, *level, level[3] / level[2]) for i, level in enumerate(levels, 1)]
    steps = spark.createDataFrame(rows, "level int, score_from double, score_to double, train_rows bigint, train_leavers bigint, calibrated_probability double")
    students = with_level(_scored_cohort(spark, data_dir), [level[0] for level in levels], "attrition_probability")
    path = table_path or scratch_dir(spark, "calibrated")
    students = students.join(F.broadcast(steps), "level").select(STUDENT, "attrition_probability", "calibrated_probability", "level", "attrited")
    students.write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path).groupBy("level").agg(F.count("*").alias("students"), count_where(F.col("attrited")).alias("leavers"))
    return steps.join(counts, "level", "left").fillna(0, ["students", "leavers"])
