"""Nightly loads and absence alerts: stopped, resumed and cut at any point of the
stream, they give what one look at all rows gives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.audit_jobs import latest_versions
from cohortlens.sources.tables import SCHEMAS, read_table
from cohortlens.streaming import jobs as S
from cohortlens.streaming import status_jobs as N
from conftest import data_dir
from helpers import status_row


def rows_of(df):
    return sorted(df.collect(), key=repr)


@pytest.fixture(scope="module")
def arriving(spark, work_dir):
    """A folder of source tables and the status rows in four parts by load time, the second and third within one night."""
    status = read_table(spark, data_dir("odd"), "daily_status")
    night = status.groupBy(F.to_date("loaded_at").alias("d")).agg(F.count_distinct("loaded_at").alias("n")).orderBy(F.desc("n"), "d").first()["d"]
    times = [r[0] for r in status.where(F.to_date("loaded_at") == F.lit(night)).select("loaded_at").distinct().orderBy("loaded_at").collect()]
    assert len(times) > 2
    cuts = [times[0], times[len(times) // 2], times[-1]]
    at = F.col("loaded_at")
    return [status.where(at < cuts[0]), status.where((at >= cuts[0]) & (at < cuts[1])), status.where((at >= cuts[1]) & (at < cuts[2])), status.where(at >= cuts[2])]


@pytest.mark.parametrize("job", [N.nightly_status_load, N.streaming_absence_alerts])
def test_cuts_of_the_stream_change_nothing(spark, work_dir, arriving, job, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)
    src, base = f"{work_dir}/arriving-{job.__name__}", f"{work_dir}/{job.__name__}"
    read_table(spark, data_dir("odd"), "school_calendar").write.parquet(f"{src}/school_calendar.parquet")
    for part in arriving:
        part.coalesce(1).write.mode("append").parquet(f"{src}/daily_status.parquet")
        job(spark, src, base)
    assert rows_of(job(spark, src, base)) == rows_of(job(spark, data_dir("odd")))
    if job is N.nightly_status_load:
        assert rows_of(N.clean_status_table(spark, base)) == rows_of(latest_versions(read_table(spark, data_dir("odd"), "daily_status")))


def status_table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["daily_status"])


def at(day, hour=8):
    return dt.datetime(2022, 9, day, hour)


def test_a_night_counts_each_key_once(spark):
    day = dt.date(2022, 9, 1)
    first = status_table(spark, [status_row(1, day, loaded=at(1)), status_row(2, day, loaded=at(1)), status_row(3, None, loaded=at(1))])
    second = status_table(spark, [
        status_row(1, day, status="A", loaded=at(2, 8)),
        status_row(1, day, loaded=at(2, 9)),  # back to what it was before the night: no change
        status_row(2, day, status="A", loaded=at(2, 9)),
        status_row(3, None, loaded=at(2, 9)),  # loaded again as it was
    ])
    log = N.night_log(N.nightly_versions(first.union(second)))
    assert rows_of(log.select("row_count", "late_rows", "new_keys", "changed_keys")) == [(3, 0, 3, 0), (4, 3, 0, 1)]


def alerts(spark, rows):
    years = [("2022-2023", dt.date(2022, 8, 1), dt.date(2023, 6, 30))]
    return N.first_alerts(N.by_load_time(N.absence_versions(status_table(spark, rows), years))).collect()


def test_alert_comes_with_the_tenth_standing_absence(spark):
    absent = [status_row(1, dt.date(2022, 8, d), status="A", loaded=at(d)) for d in range(1, 11)]
    assert [(r.alerted_at, r.latest_absence) for r in alerts(spark, absent + absent)] == [(at(10), dt.date(2022, 8, 10))]
    assert alerts(spark, absent[:9] + [status_row(1, dt.date(2022, 7, 31), status="A", loaded=at(20))]) == []
    excused = status_row(1, dt.date(2022, 8, 3), status="A", excused="True", loaded=at(5))
    late = status_row(1, dt.date(2022, 8, 3), status="A", loaded=at(12))
    assert alerts(spark, absent + [excused]) == []
    assert [(r.alerted_at, r.latest_absence) for r in alerts(spark, absent + [excused, late])] == [(at(12), dt.date(2022, 8, 10))]
    after = status_row(1, dt.date(2022, 8, 3), loaded=at(11))
    assert len(alerts(spark, absent + [after])) == 1
