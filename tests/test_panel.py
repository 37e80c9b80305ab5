"""The panel of many as-of dates equals one build per date."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.plans.features import FEATURE_COLUMNS, build_features
from cohortlens.plans.panel import feature_panel, month_end_feature_panel, month_end_specs
from cohortlens.sources.tables import load_sources, school_years
from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_date_equals_its_own_build(spark, folder):
    path = data_dir(folder)
    src = load_sources(spark, path)
    specs = month_end_specs(src.daily_status, school_years(spark, path))
    assert len(specs) >= 20 and len({s.school_year for s in specs}) == 2
    panel = month_end_feature_panel(spark, path)
    assert tuple(panel.columns) == FEATURE_COLUMNS
    rows = panel.collect()
    assert len({(r.sa_scholar_id, r.run_date) for r in rows}) == len(rows)
    for spec in specs[::4]:
        single = build_features(src, spec).collect()
        assert sorted(map(repr, single)) == sorted(repr(r) for r in rows if r.run_date == spec.as_of)


def test_leaving_out_a_date_changes_no_other(spark):
    path = data_dir("sf0.001")
    src = load_sources(spark, path)
    specs = month_end_specs(src.daily_status, school_years(spark, path))[:4]
    both, fewer = (feature_panel(src, s).collect() for s in (specs, [specs[0], specs[3]]))
    kept = {specs[0].as_of, specs[3].as_of}
    assert sorted(map(repr, fewer)) == sorted(repr(r) for r in both if r.run_date in kept)


def test_date_outside_every_school_year_is_an_error(spark):
    with pytest.raises(ValueError, match="no school year"):
        month_end_feature_panel(spark, data_dir("sf0.001"), [dt.date(2022, 11, 15), dt.date(2021, 1, 4)])
