"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade codes: kindergarten is stored as 'K' and computed as '0'.
KINDERGARTEN_STORED = "K"
KINDERGARTEN_CODE = "0"

# Commute bands in seconds, as (exclusive lower bound or None, inclusive upper
# bound, code). Values between bands, above the last band or null get
# COMMUTE_OTHER; the gaps (599, 600], (1199, 1200] and so on are deliberate.
COMMUTE_BANDS: tuple[tuple[float | None, float, int], ...] = (
    (None, 599, 1),
    (600, 1199, 2),
    (1200, 1799, 3),
    (1800, 2399, 4),
    (2400, 2999, 5),
    (3000, 3599, 6),
)
COMMUTE_OTHER = 7

# Display labels of the commute codes; any other code shows the last label.
COMMUTE_LABELS: tuple[tuple[int, str], ...] = (
    (1, "0-10 min"),
    (2, "10-20 min"),
    (3, "20-30 min"),
    (4, "30-40 min"),
    (5, "40-50 min"),
    (6, "50-60 min"),
)
COMMUTE_OTHER_LABEL = ">60 min"

# Risk bands: a probability above a cut falls in the band of that cut.
RISK_BANDS: tuple[tuple[float, str], ...] = (
    (0.8, ">80%"),
    (0.6, "60-80%"),
    (0.4, "40-60%"),
    (0.2, "20-40%"),
)
RISK_LOWEST = "0-20%"

# Grades whose students count as new when their enrollment status is unknown.
NEW_WHEN_UNKNOWN_GRADES = ("1", "2", "3", "4")
NEW_STATUS = "New"
SENIOR_GRADE = "12"
FEMALE = "Female"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_grade(grade: str | Column) -> Column:
    """'K' becomes '0'; every other value, null included, is unchanged."""
    g = col_(grade)
    return F.when(g == KINDERGARTEN_STORED, F.lit(KINDERGARTEN_CODE)).otherwise(g)


def restore_grade(grade: str | Column) -> Column:
    """'0' is shown as 'K' again."""
    g = col_(grade)
    return F.when(g == KINDERGARTEN_CODE, F.lit(KINDERGARTEN_STORED)).otherwise(g)


def commute_seconds(transit: str | Column = "transit_time", walking: str | Column = "walking_time") -> Column:
    """Transit time when present, walking time otherwise, as a double.

    The empty string counts as missing. Text that is not a decimal number fails
    the job instead of being skipped silently, whatever the ANSI setting.
    """
    t = F.nullif(col_(transit), F.lit(""))
    w = F.nullif(col_(walking), F.lit(""))
    text = F.coalesce(t, w)
    is_decimal = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(text.isNull() | is_decimal, text.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("commute time is not a decimal number: "), text)).cast("double")
    )


def range_code(value: str | Column, bands: Sequence[tuple[float | None, float, int]], otherwise: int) -> Column:
    """Code of the first band (lo, hi] holding value; ``otherwise`` for the rest.

    Unlike ``Bucketizer`` the bands may leave gaps, and a null value gets
    ``otherwise``.
    """
    v = col_(value)
    expr = None
    for lo, hi, code in bands:
        cond = v <= F.lit(hi) if lo is None else (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(otherwise)).cast("int")


def commute_bucket(seconds: str | Column, bands=COMMUTE_BANDS, otherwise: int = COMMUTE_OTHER) -> Column:
    """Commute code 1 to 6 by ten-minute band, 7 for anything else."""
    return range_code(seconds, bands, otherwise)


def commute_label(code: str | Column) -> Column:
    """Display label of a commute code."""
    c = col_(code)
    expr = None
    for k, label in COMMUTE_LABELS:
        expr = F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label))
    return expr.otherwise(F.lit(COMMUTE_OTHER_LABEL))


def new_student_flag(status: str | Column, grade: str | Column) -> Column:
    """True for status exactly 'New', for kindergarten, or for an unknown
    status in grades 1 to 4; false otherwise, never null."""
    s, g = col_(status), col_(grade)
    cond = (s == NEW_STATUS) | (g == KINDERGARTEN_CODE) | (s.isNull() & g.isin(*NEW_WHEN_UNKNOWN_GRADES))
    return F.coalesce(cond, F.lit(False))


def attrition_label(grade: str | Column, last_day: str | Column, end_date: str | Column) -> Column:
    """True when the student's exit falls before their grade's last day.

    Seniors' exits are moved one day later first, since they are usually
    dated the day before their last calendar day. No exit means false.
    """
    g, last, end = col_(grade), col_(last_day), col_(end_date)
    shift = F.when(g.eqNullSafe(SENIOR_GRADE), F.lit(1)).otherwise(F.lit(0))
    return F.coalesce(F.date_add(last, shift) < end, F.lit(False))


def gender_flag(gender: str | Column) -> Column:
    """True only for gender exactly 'Female'; null and any spelling is false."""
    return col_(gender).eqNullSafe(FEMALE)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 for none)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def rounded_rate(numerator: str | Column, denominator: str | Column, places: int = 4) -> Column:
    """numerator / denominator rounded half up to ``places`` decimals; 0 when
    the denominator is 0.

    Computed in integer arithmetic, floor((2 * 10^p * n + d) / (2 * d)) / 10^p,
    so exact halves round up regardless of binary floating point.
    """
    n, d = col_(numerator).cast("long"), col_(denominator).cast("long")
    scale = 10**places
    scaled = F.floor((n * (2 * scale) + d) / (d * 2))
    return F.when(d > 0, scaled.cast("double") / F.lit(float(scale))).otherwise(F.lit(0.0))


def risk_band(probability: str | Column) -> Column:
    """'0-20%' up to 0.2 (and for NaN or null), then '20-40%' ... '>80%'.

    Cuts are strict: exactly 0.2 is '0-20%'.
    """
    p = col_(probability)
    expr = F.when(p.isNull() | F.isnan(p), F.lit(RISK_LOWEST))
    for cut, label in RISK_BANDS:
        expr = expr.when(p > F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(RISK_LOWEST))


def nulls_last(c: str | Column) -> list[Column]:
    """Sort-key fields that order ``c`` ascending with nulls last."""
    x = col_(c)
    return [x.isNull(), x]


def start_of_day(day) -> Column:
    """Literal timestamp without time zone at midnight starting ``day``, for
    comparing with the warehouse's local timestamps without any time-zone
    conversion. A folded literal, so the comparison reaches the scan."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01, for ordering dates inside struct keys."""
    return F.unix_date(col_(c))


def local_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone,
    computed from its calendar fields so that no session time zone (and no
    daylight-saving fold) can reorder two values."""
    t = col_(ts)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    fraction = F.date_format(t, "SSSSSS").cast("long")
    return F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000 + seconds.cast("long") * 1_000_000 + fraction


# Text dates in calendars are written month-day-year without padding, e.g. 8-15-2022.
MONTH_DAY_YEAR = "M-d-yyyy"


def month_day_year(text: str | Column) -> Column:
    """Date from month-day-year text such as '8-15-2022'. Text in another form,
    or naming a day that does not exist, fails the job whatever the ANSI
    setting; null stays null."""
    t = col_(text)
    found = F.when(t.rlike(r"^[1-9][0-9]?-[1-9][0-9]?-[0-9]{4}$"), F.try_to_timestamp(t, F.lit(MONTH_DAY_YEAR)).cast("date"))
    wrong = F.raise_error(F.concat(F.lit("not a month-day-year date: "), t)).cast("date")
    return F.when(t.isNotNull(), F.coalesce(found, wrong))


def covering_years(day: str, years: Iterable[tuple]) -> Column:
    """Names of the school years, each given with its first and last day, that ``day`` falls in."""
    names = [F.when(F.col(day).between(F.lit(first), F.lit(last)), F.lit(name)) for name, first, last in years]
    return F.array_compact(F.array(*names)).cast("array<string>")
