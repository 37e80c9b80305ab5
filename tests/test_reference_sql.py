"""Each job with reference SQL returns exactly what the SQL returns, run by
DuckDB over the same tables: at sf0.001 and on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import math

import duckdb
import pytest

from cohortlens.jobs import catalog
from cohortlens.plans.reference_sql import available, reference_sql
from cohortlens.sources.tables import SCHEMAS
from conftest import data_dir

JOBS = catalog()
NAMES = [n for n in available() if n in JOBS]


def normalize(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        else:
            out.append(v)
    return tuple(out)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    q = con.execute(sql)
    return [c[0] for c in q.description], q.fetchall()


def test_every_reference_sql_belongs_to_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    df = JOBS[name](spark, path)
    cols, expected = duck(path, reference_sql(name))
    assert df.columns == cols
    got = sorted((normalize(r) for r in df.collect()), key=repr)
    want = sorted((normalize(r) for r in expected), key=repr)
    assert got == want
