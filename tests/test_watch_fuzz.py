"""Watch jobs and their SQL statements agree on random histories and watches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshift.plans import watches as w
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows

STATUS_SCHEMA = (
    "namespace string, name string, observed_at timestamp, seq bigint, state string, app_uid bigint, "
    "execution_attempts int, submission_attempts int, error_message string, received_at timestamp"
)
WATCH_SCHEMA = (
    "watch_id bigint, dag_id string, task_id string, namespace string, match_mode string, target string, "
    "poke_interval_s int, timeout_s int, started_at timestamp"
)
T0 = dt.datetime(2024, 6, 1, 8, 0, 0)
NAMES = ["etl-a", "etl-b", "etl_c", "etl%d", "job-1", "job-10", "Job-2", "x", "etl-"]


def random_tables(seed: int):
    rng = random.Random(seed)
    states = ["SUBMITTED", "RUNNING", "COMPLETED", "FAILED", "UNKNOWN", "SUBMISSION_FAILED", "completed", None, ""]
    status = []
    for seq in range(500):
        observed = T0 + dt.timedelta(seconds=10 * rng.randrange(200))
        row = (rng.choice(["default", "batch"]), rng.choice(NAMES), observed, seq, rng.choice(states), seq % 40,
               1, 1, None, observed)
        status.append(row)
        if rng.random() < 0.03:
            status.append(row)
    targets = NAMES + ["etl", "etl_", "etl%", "", "job-1", "nothing", "ETL"]
    watch_rows = []
    for watch_id in range(80):
        watch_rows.append((
            watch_id, rng.choice(["d1", "d2"]), "sensor", rng.choice(["default", "batch"]),
            rng.choice(["exact", "prefix", "prefix", "other"]), rng.choice(targets),
            rng.choice([0, 10, 30, 60]), rng.choice([-5, 0, 60, 600, 1800]),
            T0 + dt.timedelta(seconds=10 * rng.randrange(-20, 220)),
        ))
    return status, watch_rows


@pytest.mark.parametrize("seed", [5, 6])
@pytest.mark.parametrize(
    "job, sql",
    [
        (w.match_watch_prefixes, w.MATCH_WATCH_PREFIXES_SQL),
        (w.match_exact_watches, w.MATCH_EXACT_WATCHES_SQL),
        (w.unmatched_watches, w.UNMATCHED_WATCHES_SQL),
        (w.await_app_outcome, w.AWAIT_APP_OUTCOME_SQL),
        (w.sensor_wait_summary, w.SENSOR_WAIT_SUMMARY_SQL),
    ],
    ids=["prefixes", "exact", "unmatched", "await", "wait"],
)
def test_watch_jobs_agree_with_sql_on_random_tables(spark, scratch, seed, job, sql):
    status_rows, watch_rows = random_tables(seed)
    spark.createDataFrame(status_rows, STATUS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/app_status.parquet")
    spark.createDataFrame(watch_rows, WATCH_SCHEMA).coalesce(1).write.parquet(f"{scratch}/watches.parquet")
    status = spark.read.parquet(f"{scratch}/app_status.parquet")
    watch = spark.read.parquet(f"{scratch}/watches.parquet")
    expected = duckdb_rows(sql, scratch, ["app_status", "watches"])
    assert expected[1]
    assert_same_rows(spark_rows(job(watch, status)), expected)
