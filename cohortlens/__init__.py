"""cohortlens: cohort retention risk on Spark.

From daily attendance, enrollment, exit, contact, commute and incident tables the
library builds one feature row per student as of a chosen date, trains a
gradient-boosted classifier on last year's cohort, scores this year's cohort and
reports each student's probability of leaving, risk band and strongest drivers.

Every step is a DataFrame plan: filters and column selection reach the Parquet
scan and facts are reduced to one row per student before they meet. Python runs
inside tasks only to fit and apply the model and to explain its scores.
"""

from cohortlens.spec import SCORING, TRAINING, CohortSpec, specs_for_run_date

__all__ = ["CohortSpec", "TRAINING", "SCORING", "specs_for_run_date"]
