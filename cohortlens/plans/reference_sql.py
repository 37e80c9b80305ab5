"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` computes what the job of that name returns, written
independently of the DataFrame plan (row_number windows and the full join of
candidate rows, the way a warehouse query would put it). It is run by DuckDB
over the same tables, registered as views under their table names, to test the
Spark jobs. The first line names the parameter set; ``{cohort}`` stands for
the shared cohort steps in ``sql/_cohort.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Default parameters of the two cohort builds, as SQL literals.
PARAMETERS = {
    "scoring": {"as_of": "2023-11-15", "year": "2023-2024", "rep_start": "2023-08-07", "sus_start": "2023-08-08"},
    "training": {"as_of": "2022-11-15", "year": "2022-2023", "rep_start": "2022-08-08", "sus_start": "2022-08-08"},
}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The rendered reference SQL of job ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    params = dict(PARAMETERS["scoring"])
    status = "daily_status"
    for line in text.splitlines():
        if line.startswith("-- params:"):
            params = dict(PARAMETERS[line.split(":", 1)[1].strip()])
        elif line.startswith("-- status:"):
            status = line.split(":", 1)[1].strip()
    cohort = (SQL_DIR / "_cohort.sql").read_text()
    cohort = "\n".join(line for line in cohort.splitlines() if not line.startswith("--"))
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.replace("{cohort}", cohort).format(status=status, **params)
