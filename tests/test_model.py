"""The classifier, scoring and the report on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import risk_band
from cohortlens.ml import explain as X
from cohortlens.ml.model import FEATURES, BoostingParams, EmptyTrainingSet, encoded_matrix, fit, score
from cohortlens.plans.features import build_features
from cohortlens.plans.report import REPORT_COLUMNS, format_report, scored_and_explained
from cohortlens.sources.tables import load_sources
from cohortlens.spec import SCORING, TRAINING
from conftest import data_dir

PARAMS = BoostingParams(max_iter=8, max_depth=4, min_instances_per_node=10)


@pytest.fixture(scope="module")
def setup(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    train = build_features(src, TRAINING)
    model = fit(train, PARAMS)
    return src, train, model


def test_fit_counts_rows(setup):
    _, train, model = setup
    assert model.train_rows == train.count() > 0
    assert model.positive_rows == train.filter("attrited").count()
    assert model.tree_count == PARAMS.max_iter


def test_scores_are_probabilities_and_classes_agree(setup):
    src, _, model = setup
    s = score(model, build_features(src, SCORING))
    bad = s.filter(
        (F.col("attrition_probability") < 0) | (F.col("attrition_probability") > 1)
        | (F.col("predicted_attrition") != (F.col("attrition_probability") > 0.5))
    )
    assert s.count() > 0 and bad.count() == 0


def test_null_and_unseen_categories_still_score(setup):
    src, _, model = setup
    f = build_features(src, SCORING).limit(3)
    odd = f.withColumn("school_name", F.lit("ZZ-NEW")).withColumn("scholar_grade", F.lit(None).cast("string")).withColumn(
        "ell_status", F.lit(None).cast("boolean"))
    rows = score(model, odd).collect()
    assert len(rows) == 3 and all(0 <= r.attrition_probability <= 1 for r in rows)


def test_encoded_matrix_indexes_from_training(spark, setup):
    src, train, _ = setup
    m = encoded_matrix(train, build_features(src, SCORING))
    schools = sorted({r.school_name for r in train.select("school_name").distinct().collect() if r.school_name is not None})
    enc = {r.school_text: r.idx for r in m.filter("row_set = 'train'").join(
        train.select("sa_scholar_id", F.col("school_name").alias("school_text")), "sa_scholar_id").select(
        "school_text", F.col("school_name").alias("idx")).distinct().collect()}
    for i, s in enumerate(schools):
        assert enc[s] == float(i)
    assert m.filter("row_set = 'score'").filter(F.col("label").isNotNull()).count() == 0
    assert m.columns == ["row_set", "sa_scholar_id", *FEATURES, "label"]


def test_empty_training_set_is_an_error(spark, setup):
    _, train, _ = setup
    with pytest.raises(EmptyTrainingSet):
        fit(train.limit(0), PARAMS)


def test_report_rows_agree_with_their_own_scores(spark, setup):
    src, _, model = setup
    explained = scored_and_explained(spark, model, build_features(src, SCORING))
    report = format_report(explained, dt.date(2023, 11, 15))
    assert tuple(report.columns) == REPORT_COLUMNS
    rows = explained.select("attributions", "first_driver", "second_driver", "third_driver", "attrition_probability",
                            risk_band("attrition_probability").alias("band")).collect()
    for r in rows:
        ranked = sorted(range(len(FEATURES)), key=lambda i: (-abs(r.attributions[i]), i))
        assert (r.first_driver, r.second_driver, r.third_driver) == tuple(FEATURES[i] for i in ranked[:3])
    grades = {r.scholar_grade for r in report.select("scholar_grade").distinct().collect()}
    assert "0" not in grades
    assert report.filter(F.col("ds") != "2023-11-15").count() == 0


def test_report_holds_only_scoring_students(spark, setup):
    src, train, model = setup
    scoring = build_features(src, SCORING)
    report = format_report(scored_and_explained(spark, model, scoring), dt.date(2023, 11, 15))
    assert report.join(scoring, "sa_scholar_id", "left_anti").count() == 0
    assert report.count() == scoring.count() == report.select("sa_scholar_id").distinct().count()


def test_explainer_tables_are_bounded_by_the_model(spark, setup):
    _, _, model = setup
    ex = X.make_explainer(model.trees, len(FEATURES))
    leaves = sum(len(t[1]) for t in ex.trees)
    assert leaves <= PARAMS.max_iter * 2 ** PARAMS.max_depth
