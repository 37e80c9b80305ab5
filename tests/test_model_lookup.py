"""A saved model is found by the files of its source tables, without building training features."""

from __future__ import annotations

import os
import shutil

import pytest

from cohortlens.ml.model import BoostingParams
from cohortlens.plans import report
from cohortlens.sources.tables import SCHEMAS, read_table
from conftest import data_dir

PARAMS = BoostingParams(max_iter=2)


def test_unchanged_files_need_no_training_rows(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for name in SCHEMAS:
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), f"{folder}/{name}.parquet")
    first = report.fitted_model(spark, folder, params=PARAMS)

    def unexpected(*_):
        raise AssertionError("training features were built")

    with monkeypatch.context() as patched:
        patched.setattr(report, "build_features", unexpected)
        assert report.fitted_model(spark, folder, params=PARAMS).path == first.path
        with pytest.raises(AssertionError):
            report.fitted_model(spark, folder, params=BoostingParams(max_iter=3))

    corrected = read_table(spark, folder, "exits").where("last_day_at_school is not null").toPandas()
    spark.createDataFrame(corrected.iloc[: len(corrected) // 2], SCHEMAS["exits"]).write.parquet(f"{folder}/new")
    part = next(f for f in os.listdir(f"{folder}/new") if f.endswith(".parquet"))
    shutil.copy(f"{folder}/new/{part}", f"{folder}/exits.parquet")
    assert report.fitted_model(spark, folder, params=PARAMS).path != first.path
