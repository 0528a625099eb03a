"""Jobs on failed runs: written-out examples, and agreement with their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.plans import triage
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows

START = dt.datetime(2024, 3, 1, 10)
POLICY = "restart_policy struct<on_failure_retry_interval:int>"


def at(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "job, sql",
    [
        (triage.explain_failed_runs_job, triage.EXPLAIN_FAILED_RUNS_SQL),
        (triage.failure_recovery_job, triage.FAILURE_RECOVERY_SQL),
        (triage.owner_run_health_job, triage.OWNER_RUN_HEALTH_SQL),
        (triage.retry_storms_job, triage.RETRY_STORMS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_jobs_match_their_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sql, sf001))


def test_retries_are_early_only_within_the_interval_after_running(spark):
    specs = spark.createDataFrame(
        [(1, "n", "a", (60,)), (2, "n", "b", (60,)), (3, "n", "c", None)], f"app_uid bigint, namespace string, name string, {POLICY}"
    )
    rows = [
        (1, 1, at(0), "RUNNING", 1), (1, 2, at(30), "FAILING", 1), (1, 3, at(50), "RUNNING", 2), (1, 3, at(50), "RUNNING", 2),
        (1, 4, at(200), "RUNNING", 3),  # 150 s after the last RUNNING: not early
        (2, 5, at(0), "SUBMITTED", 1), (2, 6, at(10), "RUNNING", 2),  # no RUNNING before
        (3, 7, at(0), "RUNNING", 1), (3, 8, at(1), "RUNNING", 2),  # no policy
    ]
    status = spark.createDataFrame(rows, "app_uid bigint, seq bigint, observed_at timestamp, state string, execution_attempts int")
    got = triage.retry_storms(specs, status).collect()
    assert [tuple(r) for r in got] == [(1, START, "n", "a", 60, 2, 1)]


def test_recovery_is_the_next_success_and_counts_failures_between(spark):
    specs = spark.createDataFrame([(i, "n", "a", at(i)) for i in range(1, 7)], "app_uid bigint, namespace string, name string, submitted_at timestamp")
    states = {1: "FAILED", 2: "FAILED", 3: "RUNNING", 4: "COMPLETED", 5: "FAILED", 6: "UNKNOWN"}
    status = spark.createDataFrame([(i, at(i), i, s) for i, s in states.items()], "app_uid bigint, observed_at timestamp, seq bigint, state string")
    got = triage.failure_recovery(specs, status).orderBy("app_uid")
    assert [(r.app_uid, r.recovered_by, r.seconds_to_recovery, r.later_failures) for r in got.collect()] == [
        (1, 4, 3.0, 1), (2, 4, 2.0, 0), (5, None, None, 1), (6, None, None, 0),
    ]


def test_key_rotation_lists_users_of_exposed_accounts_without_keys(spark):
    # Made-up accounts and key values for the test; none is a real credential.
    key = "spark.hadoop.fs.azure.account.key.{}.blob.core.windows.net".format
    conf = [[(key("store"), "fake-1")], [(key("store"), "fake-2"), (key("store"), "fake-2")], [], []]
    files = ["local:///a.py", "local:///a.py", "wasbs://data@store.blob.core.windows.net/x", "wasbs://data@other.blob.core.windows.net/x"]
    specs = spark.createDataFrame(
        [(i, "n", "a", "etl" if i < 2 else "report", at(i), f, [], c) for i, (f, c) in enumerate(zip(files, conf))],
        "app_uid bigint, namespace string, name string, dag_id string, submitted_at timestamp, main_application_file string, "
        "arguments array<string>, spark_conf array<struct<key:string,value:string>>",
    )
    got = triage.key_rotation_impact(specs).orderBy("dag_id").collect()
    assert [tuple(r) for r in got] == [("store", "etl", 2, 2, 2, at(1)), ("store", "report", 1, 0, 0, at(2))]
