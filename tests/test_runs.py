"""Status-history jobs: edge cases on a small table, and agreement with their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.plans import runs
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows

STATUS_SCHEMA = (
    "namespace string, name string, observed_at timestamp, seq bigint, state string, app_uid bigint, "
    "execution_attempts int, submission_attempts int, error_message string, received_at timestamp"
)
T1 = dt.datetime(2024, 1, 1, 10, 0, 0)
T2 = dt.datetime(2024, 1, 1, 10, 0, 30)
LATER = dt.datetime(2024, 1, 3, 0, 0, 0)


def _status(spark, rows):
    full = [
        (ns, name, t, seq, state, uid, 1, 1, None, received or t)
        for ns, name, t, seq, state, uid, *rest in rows
        for received in [rest[0] if rest else None]
    ]
    return spark.createDataFrame(full, STATUS_SCHEMA)


@pytest.fixture()
def status_edge(spark):
    return _status(spark, [
        ("default", "etl-a", T1, 9, "RUNNING", 1),
        ("default", "etl-a", T2, 2, "FAILED", 1),
        ("default", "etl-b", T2, 3, "RUNNING", 2),
        ("default", "etl-b", T2, 4, "COMPLETED", 2),
        ("default", "etl-b", T2, 4, "COMPLETED", 2),
        ("default", "job-c", T1, 5, "UNKNOWN", 3),
        ("default", "job-d", T1, 6, "SUBMISSION_FAILED", 4),
        ("default", "job-e", T1, 7, None, None),
        ("default", "job-f", T1, 8, "completed", 5),
        ("Default", "job-f", T1, 10, "COMPLETED", 6),
    ])


def test_classify_app_runs_edge_cases(status_edge):
    got = {(r.namespace, r.name): (r.state, r.verdict) for r in runs.classify_app_runs(status_edge).collect()}
    assert got == {
        ("default", "etl-a"): ("FAILED", "failed"),
        ("default", "etl-b"): ("COMPLETED", "succeeded"),
        ("default", "job-c"): ("UNKNOWN", "failed"),
        ("default", "job-d"): ("SUBMISSION_FAILED", "failed"),
        ("default", "job-e"): (None, "pending"),
        ("default", "job-f"): ("completed", "pending"),
        ("Default", "job-f"): ("COMPLETED", "succeeded"),
    }


def test_classify_runs_per_instance_ignores_unknown_instances(status_edge):
    got = {r.app_uid: r.verdict for r in runs.classify_runs_per_instance(status_edge).collect()}
    assert got == {1: "failed", 2: "succeeded", 3: "failed", 4: "failed", 5: "pending", 6: "succeeded"}


def test_late_rows_and_state_intervals(spark):
    status = _status(spark, [
        ("ns", "a", T1, 1, "RUNNING", 1, T1),
        ("ns", "a", T2, 2, "RUNNING", 1, T2),
        ("ns", "a", T2 + dt.timedelta(seconds=30), 3, "FAILED", 1, LATER),
        ("ns", "a", T2 + dt.timedelta(seconds=60), 4, "FAILED", 1, T2 + dt.timedelta(seconds=60)),
        ("ns", "a", T2 + dt.timedelta(seconds=60), 4, "FAILED", 1, T2 + dt.timedelta(seconds=60)),
        ("ns", "a", T2 + dt.timedelta(seconds=90), 5, None, 1, T2 + dt.timedelta(seconds=90)),
        ("ns", "a", T2 + dt.timedelta(seconds=120), 6, None, 1, T2 + dt.timedelta(seconds=120)),
    ])
    late = runs.late_status_rows(status).collect()
    assert [(r.seq, r.lag_seconds) for r in late] == [(3, (LATER - T2).total_seconds() - 30)]
    intervals = sorted((r.first_seq, r.state, r.observations) for r in runs.state_intervals(status).collect())
    assert intervals == [(1, "RUNNING", 2), (3, "FAILED", 2), (5, None, 2)]


def test_stuck_runs_uses_newest_observation(spark):
    status = _status(spark, [
        ("ns", "old", T1, 1, "RUNNING", 1),
        ("ns", "old-done", T1, 2, "COMPLETED", 2),
        ("ns", "fresh", T1 + dt.timedelta(seconds=3000), 3, "RUNNING", 3),
        ("ns", "newest", T1 + dt.timedelta(seconds=3700), 4, "SUBMITTED", 4),
    ])
    assert [r.name for r in runs.stuck_runs(status).collect()] == ["old"]


@pytest.mark.parametrize(
    "job, sql",
    [
        (runs.count_status_rows_job, runs.COUNT_STATUS_ROWS_SQL),
        (runs.latest_app_state_job, runs.LATEST_APP_STATE_SQL),
        (runs.classify_app_runs_job, runs.CLASSIFY_APP_RUNS_SQL),
        (runs.classify_runs_per_instance_job, runs.CLASSIFY_RUNS_PER_INSTANCE_SQL),
        (runs.run_verdict_summary_job, runs.RUN_VERDICT_SUMMARY_SQL),
        (runs.stuck_runs_job, runs.STUCK_RUNS_SQL),
        (runs.time_to_completion_job, runs.TIME_TO_COMPLETION_SQL),
        (runs.failure_reasons_job, runs.FAILURE_REASONS_SQL),
        (runs.dedupe_status_rows_job, runs.DEDUPE_STATUS_ROWS_SQL),
        (runs.validate_status_rows_job, runs.VALIDATE_STATUS_ROWS_SQL),
        (runs.late_status_rows_job, runs.LATE_STATUS_ROWS_SQL),
        (runs.state_intervals_job, runs.STATE_INTERVALS_SQL),
        (runs.queue_wait_time_job, runs.QUEUE_WAIT_TIME_SQL),
        (runs.state_dwell_times_job, runs.STATE_DWELL_TIMES_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_jobs_match_their_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sql, sf001))


def test_estimates_are_within_their_error(spark, sf001):
    exact_apps = dict(duckdb_rows("SELECT namespace, count(DISTINCT name) FROM app_status GROUP BY 1", sf001)[1])
    for row in runs.approx_distinct_apps_job(spark, sf001).collect():
        assert abs(row.apps - exact_apps[row.namespace]) <= 0.05 * exact_apps[row.namespace]
    seconds = duckdb_rows(runs.TIME_TO_COMPLETION_SQL, sf001)[1]
    namespaces = dict(duckdb_rows("SELECT DISTINCT app_uid, namespace FROM app_status WHERE app_uid IS NOT NULL", sf001)[1])
    by_namespace: dict[str, list[float]] = {}
    for uid, _, completed_at, secs in seconds:
        if completed_at is not None:
            by_namespace.setdefault(namespaces[uid], []).append(secs)
    for row in runs.approx_completion_quantiles_job(spark, sf001).collect():
        values = sorted(by_namespace[row.namespace])
        assert row.completed == len(values)
        for q, estimate in ((0.5, row.p50_seconds), (0.95, row.p95_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_queue_wait_time_needs_both_states_in_order(spark):
    status = _status(spark, [
        ("ns", "a", T1, 1, "SUBMITTED", 1),
        ("ns", "a", T2, 2, "RUNNING", 1),
        ("ns", "a", LATER, 3, "SUBMITTED", 1),
        ("ns", "b", T2, 4, "RUNNING", 2),
        ("ns", "c", T2, 5, "SUBMITTED", 3),
        ("ns", "c", T1, 6, "RUNNING", 3),
        ("ns", "d", T1, 7, "submitted", 4),
        ("ns", "d", T2, 8, "RUNNING", 4),
    ])
    got = [(r.app_uid, r.wait_seconds) for r in runs.queue_wait_time(status).collect()]
    assert got == [(1, 30.0)]


def test_quarantine_is_empty_when_every_row_is_valid(spark, scratch):
    schema = "namespace string, name string, observed_at timestamp, seq bigint, state string"
    now = dt.datetime(2024, 2, 1)
    for states, quarantined in ((["RUNNING"], 0), (["bogus", None], 2), ([], 0)):
        folder = f"{scratch}/tables{len(states)}"
        spark.createDataFrame([("ns", "a", now, i, s) for i, s in enumerate(states)], schema).write.parquet(f"{folder}/app_status.parquet")
        found = runs.validate_status_rows_job(spark, folder)
        assert found.count() == quarantined and found.columns[-1] == "reason"
