"""Parameters of one cohort build.

A training build and a scoring build run the same plan; only these values
differ. The school calendar itself is data (the ``school_calendar`` table), so a
spec names the school year whose calendar rows apply.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CohortSpec:
    """Which students, which dates and which counting windows a build uses.

    as_of            the day the cohort must be enrolled on; nothing after it
                     counts for attendance or incidents
    school_year      school year of the calendar, exits and enrollments
    reprimand_start  first day on which reprimands are counted
    suspension_start first day on which suspensions are counted
    grace_days       a student whose exit falls less than this many days after
                     their grade's first day is left out of the build
    """

    as_of: dt.date
    school_year: str
    reprimand_start: dt.date
    suspension_start: dt.date
    grace_days: int = 7

    def at(self, as_of: dt.date) -> "CohortSpec":
        """The same build on another as-of date."""
        return replace(self, as_of=as_of)


# Last year's cohort, labelled by whether its students left before year end.
TRAINING = CohortSpec(
    as_of=dt.date(2022, 11, 15),
    school_year="2022-2023",
    reprimand_start=dt.date(2022, 8, 8),
    suspension_start=dt.date(2022, 8, 8),
)

# This year's cohort, to be scored. Suspensions start one day after reprimands.
SCORING = CohortSpec(
    as_of=dt.date(2023, 11, 15),
    school_year="2023-2024",
    reprimand_start=dt.date(2023, 8, 7),
    suspension_start=dt.date(2023, 8, 8),
)

# The training cohort is taken this many days before the run date.
TRAINING_LAG_DAYS = 365


def spec_of_year(day: dt.date, name: str, first_day: dt.date) -> CohortSpec:
    """The build as of ``day`` in the school year ``name``. The incident counts
    of a year without values of its own start on its first day."""
    known = {spec.school_year: spec for spec in (TRAINING, SCORING)}
    return known[name].at(day) if name in known else CohortSpec(day, name, first_day, first_day)


def spec_on(day: dt.date, years: Iterable[tuple[str, dt.date, dt.date]]) -> CohortSpec:
    """The build as of ``day``, in the school year that covers it.

    ``years`` holds each school year's name, first and last calendar day.
    """
    covering = [(start, name) for name, start, end in years if start <= day <= end]
    if not covering:
        raise ValueError(f"no school year in the school calendar covers {day}")
    start, name = max(covering)
    return spec_of_year(day, name, start)


def specs_for_run_date(run_date: dt.date, years: Iterable[tuple[str, dt.date, dt.date]]) -> tuple[CohortSpec, CohortSpec]:
    """Training and scoring specs for one run: scoring as of the run date,
    training as of the same day 365 days earlier (not one calendar year
    across a leap day), each in the school year of its day."""
    years = list(years)
    return spec_on(run_date - dt.timedelta(days=TRAINING_LAG_DAYS), years), spec_on(run_date, years)


def as_date(value: dt.date | str | None, default: dt.date | None = None) -> dt.date:
    """Accept a date or an ISO 'YYYY-MM-DD' string; None means the default,
    and without a default, today."""
    if value is None:
        return default if default is not None else dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
