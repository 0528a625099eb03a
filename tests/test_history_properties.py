"""History jobs against brute-force versions on random histories with a hot application."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshift.plans import runs

SCHEMA = (
    "namespace string, name string, observed_at timestamp, seq bigint, state string, app_uid bigint, "
    "execution_attempts int, submission_attempts int, error_message string, received_at timestamp"
)
T0 = dt.datetime(2024, 4, 1)


def random_history(seed: int, rows: int = 400):
    rng = random.Random(seed)
    states = ["RUNNING", "RUNNING", "COMPLETED", "FAILED", "running", None, ""]
    out = []
    for seq in range(rows):
        hot = rng.random() < 0.5
        name = "hot" if hot else f"app-{rng.randrange(6)}"
        uid = 1 if hot else rng.randrange(2, 9)
        observed = T0 + dt.timedelta(seconds=30 * rng.randrange(40))
        received = observed + dt.timedelta(seconds=rng.choice([0, 1, 5, 3600, 86400]))
        row = ("ns", name, observed, seq, rng.choice(states), uid, 1, 1, None, received)
        out.append(row)
        if rng.random() < 0.05:
            out.append(row)
    return out


def brute_late(rows):
    distinct = set((r[0], r[1], r[3], r[2], r[9]) for r in rows)
    late = set()
    for ns, name, seq, observed, received in distinct:
        for ns2, name2, seq2, observed2, received2 in distinct:
            if (ns2, name2) == (ns, name) and (observed2, seq2) > (observed, seq) and received2 < received:
                late.add(seq)
    return late


def brute_intervals(rows):
    by_uid = {}
    for r in set((r[5], r[3], r[2], r[4]) for r in rows):
        by_uid.setdefault(r[0], []).append(r)
    result = set()
    for uid, obs in by_uid.items():
        obs.sort(key=lambda r: (r[2], r[1]))
        start = 0
        for i in range(1, len(obs) + 1):
            if i == len(obs) or obs[i][3] != obs[start][3]:
                result.add((uid, obs[start][1], obs[start][3], obs[start][2], obs[i - 1][2], i - start))
                start = i
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_late_rows_and_intervals_match_brute_force(spark, seed):
    rows = random_history(seed)
    status = spark.createDataFrame(rows, SCHEMA)
    assert {r.seq for r in runs.late_status_rows(status).collect()} == brute_late(rows)
    got = {tuple(r) for r in runs.state_intervals(status).collect()}
    assert got == brute_intervals(rows)


def test_history_jobs_accept_empty_input(spark):
    from lakeshift.plans import watches

    status = spark.createDataFrame([], SCHEMA)
    assert runs.late_status_rows(status).count() == 0
    assert runs.state_intervals(status).count() == 0
    watch = spark.createDataFrame(
        [(1, "d", "t", "ns", "prefix", "a", 30, 60, T0)],
        "watch_id bigint, dag_id string, task_id string, namespace string, match_mode string, target string, "
        "poke_interval_s int, timeout_s int, started_at timestamp",
    )
    assert [tuple(r) for r in watches.await_app_outcome(watch, status).collect()] == [(1, "timed_out", None, None, None)]
