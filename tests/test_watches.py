"""Sensor-watch jobs: literal prefixes, the poll-grid replay, and agreement with their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.plans import watches as w
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows

STATUS_SCHEMA = "namespace string, name string, observed_at timestamp, seq bigint, state string"
WATCH_SCHEMA = (
    "watch_id bigint, dag_id string, task_id string, namespace string, match_mode string, target string, "
    "poke_interval_s int, timeout_s int, started_at timestamp"
)
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture()
def status(spark):
    return spark.createDataFrame([
        ("default", "etl-a", at(0), 1, "RUNNING"),
        ("default", "etl-a", at(50), 2, "FAILED"),
        ("default", "etl-b", at(10), 3, "RUNNING"),
        ("default", "etl-b", at(70), 4, "COMPLETED"),
        ("default", "etlxa", at(5), 5, "COMPLETED"),
        ("default", "job-e", at(0), 6, None),
        ("batch", "etl-a", at(0), 7, "COMPLETED"),
        ("default", "a%b", at(0), 8, "RUNNING"),
    ], STATUS_SCHEMA)


def test_prefixes_are_literal_and_the_first_match_decides(spark, status):
    watch = spark.createDataFrame([
        (1, "d", "t", "default", "prefix", "etl-", 30, 600, T0),
        (2, "d", "t", "default", "prefix", "etl_", 30, 600, T0),
        (3, "d", "t", "default", "prefix", "etl-b", 30, 600, T0),
        (4, "d", "t", "default", "prefix", "job-e", 30, 600, T0),
        (5, "d", "t", "default", "prefix", "", 30, 600, T0),
        (6, "d", "t", "default", "prefix", "a%", 30, 600, T0),
        (7, "d", "t", "batch", "prefix", "etl-", 30, 600, T0),
        (8, "d", "t", "default", "prefix", "etl-", 30, 600, T0),
    ], WATCH_SCHEMA)
    got = {(r.namespace, r.prefix): (r.name, r.state, r.is_complete) for r in w.match_watch_prefixes(watch, status).collect()}
    assert got == {
        ("default", "etl-"): ("etl-a", "FAILED", False),
        ("default", "etl_"): (None, None, False),
        ("default", "etl-b"): ("etl-b", "COMPLETED", True),
        ("default", "job-e"): ("job-e", None, False),
        ("default", ""): ("a%b", "RUNNING", False),
        ("default", "a%"): ("a%b", "RUNNING", False),
        ("batch", "etl-"): ("etl-a", "COMPLETED", True),
    }
    unmatched = sorted(r.watch_id for r in w.unmatched_watches(watch, status).collect())
    assert unmatched == [2]


def test_exact_watches(spark, status):
    watch = spark.createDataFrame([
        (1, "d", "t", "default", "exact", "etl-b", 30, 600, T0),
        (2, "d", "t", "default", "exact", "ETL-B", 30, 600, T0),
        (3, "d", "t", "default", "exact", "etl-a", 30, 600, T0),
        (4, "d", "t", "default", "exact", "job-e", 30, 600, T0),
    ], WATCH_SCHEMA)
    got = {r.app_name: (r.state, r.decision) for r in w.match_exact_watches(watch, status).collect()}
    assert got == {
        "etl-b": ("COMPLETED", "succeeded"),
        "ETL-B": (None, "not_found"),
        "etl-a": ("FAILED", "failed"),
        "job-e": (None, "pending"),
    }


def test_await_replays_the_poll_grid(spark, status):
    watch = spark.createDataFrame([
        # exact: FAILED seen at the poll at 60 s
        (1, "d", "t", "default", "exact", "etl-a", 30, 600, T0),
        # exact: COMPLETED at 70 s is first seen by the poll at 90 s
        (2, "d", "t", "default", "exact", "etl-b", 30, 600, T0),
        # exact: the timeout ends polling at 60 s, before completion
        (3, "d", "t", "default", "exact", "etl-b", 30, 60, T0),
        # prefix: follows etl-a (smallest visible), which fails; prefix watches only succeed
        (4, "d", "t", "default", "prefix", "etl-", 30, 600, T0),
        # prefix: at 0 s only etlxa... is not visible; at 30 s etlxa is the only 'etl' name
        (5, "d", "t", "default", "prefix", "etlx", 30, 600, at(1)),
        # no application ever
        (6, "d", "t", "default", "exact", "nothing", 30, 90, T0),
        # started after the completion: decided at its first poll
        (7, "d", "t", "batch", "exact", "etl-a", 10, 100, at(3)),
    ], WATCH_SCHEMA)
    got = {r.watch_id: (r.verdict, r.decided_at, r.app_name, r.state) for r in w.await_app_outcome(watch, status).collect()}
    assert got == {
        1: ("failed", at(60), "etl-a", "FAILED"),
        2: ("succeeded", at(90), "etl-b", "COMPLETED"),
        3: ("timed_out", None, "etl-b", "RUNNING"),
        4: ("timed_out", None, "etl-a", "FAILED"),
        5: ("succeeded", at(31), "etlxa", "COMPLETED"),
        6: ("timed_out", None, None, None),
        7: ("succeeded", at(3), "etl-a", "COMPLETED"),
    }
    summary = {(r.dag_id, r.match_mode): (r.watches, r.succeeded, r.failed, r.timed_out)
               for r in w.sensor_outcome_summary(watch, status).collect()}
    assert summary == {("d", "exact"): (5, 2, 1, 2), ("d", "prefix"): (2, 1, 0, 1)}


@pytest.mark.parametrize(
    "job, sql",
    [
        (w.match_watch_prefixes_job, w.MATCH_WATCH_PREFIXES_SQL),
        (w.match_exact_watches_job, w.MATCH_EXACT_WATCHES_SQL),
        (w.unmatched_watches_job, w.UNMATCHED_WATCHES_SQL),
        (w.await_app_outcome_job, w.AWAIT_APP_OUTCOME_SQL),
        (w.sensor_outcome_summary_job, w.SENSOR_OUTCOME_SUMMARY_SQL),
        (w.sensor_wait_summary_job, w.SENSOR_WAIT_SUMMARY_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_jobs_match_their_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sql, sf001))
