"""Model jobs, each ``(spark, data_dir, ...)``: encoding, fitting, scores,
attributions, drivers, errors and checks of how well the model ranked."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import risk_band
from cohortlens.ml.model import FEATURES, encoded_matrix, score
from cohortlens.plans.features import build_features
from cohortlens.plans.report import explainer_for, fitted_model, risk_report, scored_and_explained
from cohortlens.sources.tables import STUDENT, load_sources
from cohortlens.spec import SCORING, TRAINING, as_date


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven encoded inputs of every training and scoring row."""
    src = load_sources(spark, data_dir)
    return encoded_matrix(build_features(src, TRAINING), build_features(src, SCORING))


def fit_attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on last year's cohort; one row describing the fit."""
    model = fitted_model(spark, data_dir, TRAINING)
    schema = "train_rows bigint, positive_rows bigint, feature_count int, tree_count int"
    return spark.createDataFrame([(model.train_rows, model.positive_rows, len(FEATURES), model.tree_count)], schema)


def _scored(spark: SparkSession, data_dir: str, scoring=SCORING) -> DataFrame:
    src = load_sources(spark, data_dir)
    model = fitted_model(spark, data_dir, TRAINING)
    return score(model, build_features(src, scoring))


def attrition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of leaving and predicted class per scoring student."""
    return _scored(spark, data_dir).select(STUDENT, "attrition_probability", "predicted_attrition")


def _explained(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sources(spark, data_dir)
    model = fitted_model(spark, data_dir, TRAINING)
    return scored_and_explained(spark, model, build_features(src, SCORING))


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring student's contribution of every feature to the log-odds."""
    names = F.array(*[F.lit(n) for n in FEATURES])
    exploded = _explained(spark, data_dir).select(STUDENT, F.posexplode("attributions").alias("pos", "attribution"))
    return exploded.select(STUDENT, names[F.col("pos")].alias("feature"), "attribution")


def explanation_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the attributions behind the report, per scoring student: the
    model's own log-odds, the log-odds rebuilt from the trees, the model's
    expected log-odds and the sum of the eleven attributions. Expected
    log-odds plus the sum must equal the log-odds; a gap flags a model whose
    saved trees and scores disagree."""
    model = fitted_model(spark, data_dir, TRAINING)
    expected = explainer_for(model).expected_value
    total = F.aggregate("attributions", F.lit(0.0), lambda acc, x: acc + x)
    return _explained(spark, data_dir).select(
        STUDENT,
        "log_odds",
        F.lit(expected).alias("expected_log_odds"),
        total.alias("attribution_sum"),
        "model_log_odds",
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features moving each scoring student's risk the most."""
    return _explained(spark, data_dir).select(STUDENT, "first_driver", "second_driver", "third_driver")


def training_binary_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training rows misclassified at the 0.5 cut."""
    scored = _scored(spark, data_dir, TRAINING)
    wrong = (F.col("predicted_attrition") != F.col("attrited")).cast("long")
    agg = scored.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(wrong), F.lit(0)).cast("long").alias("errors"))
    return agg.select(
        "row_count", "errors", F.when(F.col("row_count") > 0, F.col("errors") / F.col("row_count")).alias("binary_error")
    )


def attrition_risk_report(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Each scoring student's probability of leaving, risk band and three
    strongest drivers, ordered by student."""
    return risk_report(spark, data_dir, run_date)


def prediction_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model ranked this year's students against the exits now
    recorded: rows, leavers, AUC (ties count one half) and binary error.

    The AUC is MLlib's distributed area under the ROC curve with no binning,
    which equals the share of correctly ordered (leaver, stayer) pairs.
    """
    scored = _scored(spark, data_dir).select(
        F.col("attrition_probability").alias("p"),
        F.col("attrited").cast("double").alias("y"),
        "predicted_attrition",
        "attrited",
    ).cache()
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("pos"),
        F.coalesce(F.sum((F.col("predicted_attrition") != F.col("attrited")).cast("long")), F.lit(0)).alias("err"),
    ).first()
    n, pos = int(stats["n"]), int(stats["pos"])
    auc = None
    if 0 < pos < n:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored))
    scored.unpersist()
    schema = T.StructType(
        [
            T.StructField("scored_rows", T.LongType()),
            T.StructField("leavers", T.LongType()),
            T.StructField("auc", T.DoubleType()),
            T.StructField("binary_error", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(n, pos, auc, (int(stats["err"]) / n) if n else None)], schema)


def risk_band_changes(spark: SparkSession, data_dir: str, before=None, after=None) -> DataFrame:
    """Students whose risk band moved between two scoring dates under one model."""
    d0, d1 = as_date(before, SCORING.as_of.replace(month=10, day=17)), as_date(after, SCORING.as_of)
    b = _scored(spark, data_dir, SCORING.at(d0)).select(STUDENT, F.col("attrition_probability").alias("probability_before"))
    a = _scored(spark, data_dir, SCORING.at(d1)).select(STUDENT, F.col("attrition_probability").alias("probability_after"))
    both = b.join(a, STUDENT, "inner").select(
        STUDENT,
        "probability_before",
        "probability_after",
        risk_band("probability_before").alias("band_before"),
        risk_band("probability_after").alias("band_after"),
    )
    return both.filter(F.col("band_before") != F.col("band_after"))
