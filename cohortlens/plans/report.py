"""The attrition risk report: fit on last year's cohort, score this year's.

A model is fitted once for the same training inputs, so scores, attributions and every report built on them share it.
It is saved under the shared work folder together with its category indexes,
and the attributions are computed from its trees.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import commute_label, restore_grade, risk_band
from cohortlens.ml import explain as X
from cohortlens.ml.model import DEFAULT_PARAMS, FEATURES, BoostingParams, FittedModel, fit, load, score
from cohortlens.plans.features import build_features
from cohortlens.session import work_root
from cohortlens.sources.sinks import path_exists
from cohortlens.sources.tables import STUDENT, load_sources, school_years, source_version
from cohortlens.spec import SCORING, TRAINING, CohortSpec, as_date, specs_for_run_date

REPORT_COLUMNS = (
    "sa_scholar_id",
    "scholar_grade",
    "school_name",
    "address",
    "commute",
    "new_scholar",
    "gender_female",
    "ell_status",
    "sped_status",
    "frpl_status",
    "tardy_percent",
    "absent_percent",
    "total_sus",
    "total_rep",
    "attrition_probability",
    "attrition_risk",
    "first_driver",
    "second_driver",
    "third_driver",
    "ds",
)

_EXPLAINERS: dict[str, X.Explainer] = {}


def fitted_model(
    spark: SparkSession,
    data_dir: str,
    training: CohortSpec = TRAINING,
    params: BoostingParams = DEFAULT_PARAMS,
) -> FittedModel:
    """The model of the training cohort of ``data_dir``, from the model store in
    the shared work folder if it is there.

    While the source files are the same, the model is found by them and no
    training row is read. Otherwise the training features are built, and a new
    model is fitted only if they changed.
    """
    store = model_store(spark)
    settings = repr((source_version(spark, data_dir), training, params, FEATURES, spark.version))
    by_source = f"{store}/by-source/{hashlib.sha256(settings.encode()).hexdigest()[:24]}"
    if path_exists(spark, f"{by_source}/_SUCCESS"):
        model = load(spark, spark.read.parquet(by_source).first().path)
        if model:
            return model
    model = fit(build_features(load_sources(spark, data_dir), training), params, store=store)
    spark.createDataFrame([(model.path,)], "path string").coalesce(1).write.mode("overwrite").parquet(by_source)
    return model


def model_store(spark: SparkSession) -> str:
    """Folder of saved models, keyed by training inputs and settings."""
    return f"{work_root(spark)}/cohortlens/models"


def explainer_for(model: FittedModel) -> X.Explainer:
    """Attribution tables of a saved model, built once per model."""
    if model.path not in _EXPLAINERS:
        _EXPLAINERS[model.path] = X.make_explainer(model.trees, len(FEATURES))
    return _EXPLAINERS[model.path]


def scored_and_explained(spark: SparkSession, model: FittedModel, features: DataFrame) -> DataFrame:
    """Scoring rows with probability, predicted class, per-feature
    attributions, log-odds and the three strongest drivers."""
    explained = X.explain(score(model, features), explainer_for(model))
    first, second, third = X.top_features("attributions", FEATURES, 3)
    return explained.select("*", first.alias("first_driver"), second.alias("second_driver"), third.alias("third_driver"))


def format_report(explained: DataFrame, run_date: dt.date) -> DataFrame:
    """Report rows: display grade and commute, risk band, drivers, run date."""
    return explained.select(
        STUDENT,
        restore_grade("scholar_grade").alias("scholar_grade"),
        "school_name",
        "address",
        commute_label("commute").alias("commute"),
        "new_scholar",
        "gender_female",
        "ell_status",
        "sped_status",
        "frpl_status",
        "tardy_percent",
        "absent_percent",
        "total_sus",
        "total_rep",
        "attrition_probability",
        risk_band("attrition_probability").alias("attrition_risk"),
        "first_driver",
        "second_driver",
        "third_driver",
        F.lit(run_date.isoformat()).alias("ds"),
    )


def risk_report_for(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date,
    training: CohortSpec,
    scoring: CohortSpec,
    params: BoostingParams = DEFAULT_PARAMS,
    ordered: bool = False,
) -> DataFrame:
    """Report of the scoring cohort with a model fitted on the training cohort.

    ``ordered`` sorts by student before scoring: sorting the scored rows would
    compute them twice, once to find the ranges."""
    src = load_sources(spark, data_dir)
    model = fitted_model(spark, data_dir, training, params)
    features = build_features(src, scoring)
    explained = scored_and_explained(spark, model, features.orderBy(STUDENT) if ordered else features)
    return format_report(explained, run_date)


def risk_report(spark: SparkSession, data_dir: str, run_date=None, params: BoostingParams = DEFAULT_PARAMS, ordered: bool = True) -> DataFrame:
    """Report for a run date: scoring as of the run date, training as of 365
    days earlier, rows ordered by student unless ``ordered`` is false."""
    day = as_date(run_date, SCORING.as_of)
    training, scoring = specs_for_run_date(day, school_years(spark, data_dir))
    return risk_report_for(spark, data_dir, day, training, scoring, params, ordered)


BAND_CHANGE_COLUMNS = (
    "sa_scholar_id",
    "ds",
    "previous_ds",
    "previous_risk",
    "attrition_risk",
    "previous_probability",
    "attrition_probability",
)


def band_history_changes(history: DataFrame) -> DataFrame:
    """Per student, each run date (``ds``) of a dated report table whose risk
    band differs from the student's previous stored run, with that run's date,
    band and probability. A student absent from a run is compared with their
    latest earlier run; a student's first run is not a change.

    The window holds one student's runs, one row per stored run date, so its
    size is bounded by the number of dates whatever the data size.
    """
    runs = Window.partitionBy(STUDENT).orderBy("ds")
    with_previous = history.select(
        STUDENT,
        "ds",
        "attrition_risk",
        "attrition_probability",
        F.lag("ds").over(runs).alias("previous_ds"),
        F.lag("attrition_risk").over(runs).alias("previous_risk"),
        F.lag("attrition_probability").over(runs).alias("previous_probability"),
    )
    changed = F.col("previous_ds").isNotNull() & ~F.col("previous_risk").eqNullSafe(F.col("attrition_risk"))
    return with_previous.filter(changed).select(*BAND_CHANGE_COLUMNS)
