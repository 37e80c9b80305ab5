"""Catalog of the library's jobs by name, for the command line and tests.

Every job is a function of (spark, data_dir) that reads the source tables
under data_dir and returns a DataFrame.
"""

from __future__ import annotations

import inspect

from cohortlens.plans import audit_jobs, cohort_jobs, evaluation, model_jobs, output_jobs, panel, retention, students, summary_jobs
from cohortlens.streaming import jobs as streaming_jobs
from cohortlens.streaming import status_jobs

_MODULES = (cohort_jobs, panel, model_jobs, evaluation, output_jobs, summary_jobs, retention, students, audit_jobs, streaming_jobs, status_jobs)

# Functions of (spark, data_dir) that other jobs are made of.
_PARTS = {"cohort_build", "merge_feature_history", "run_report", "scoring_features_for"}


def catalog() -> dict:
    """Job name -> function of (spark, data_dir)."""
    jobs = {}
    for module in _MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes = list(inspect.signature(function).parameters)[:2]
            if function.__module__ == module.__name__ and not name.startswith("_") and name not in _PARTS and takes == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs
