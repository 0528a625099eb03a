"""Watch answers kept by the stream against judging every row one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshift import streaming
from lakeshift.plans.watches import match_exact_watches, match_watch_prefixes
from lakeshift.streaming import alerts
from lakeshift.streaming.alerts import _judge
from lakeshift.streaming.tables import VersionedTables

STATUS = "namespace string, name string, observed_at timestamp, seq long, state string, received_at timestamp"
WATCHES = "watch_id long, namespace string, match_mode string, target string"
T0 = dt.datetime(2024, 3, 1)


def _history(seed: int, n: int = 150) -> list[tuple]:
    """Made-up observations in order of arrival, some late, some delivered twice."""
    rng = random.Random(seed)
    names = ["spark_pi-1", "spark_pi-2", "sparkXpi-3", "a", "é", "\U0001f600", "spark"]
    rows = []
    for seq in rng.sample(range(1000), n):
        arrival = len(rows) // 2  # neighbours share a time of arrival
        state = rng.choice(["SUBMITTED", "RUNNING", "COMPLETED", "FAILED", None, "completed"])
        rows.append((rng.choice(["x", "y"]), rng.choice(names), T0 + dt.timedelta(minutes=arrival - rng.choice([0, 0, 9, 90])),
                     seq, state, T0 + dt.timedelta(minutes=arrival)))
    return sorted(rows, key=lambda r: (r[5], r[3]))


def _watches() -> list[tuple]:
    targets = [("exact", "a"), ("exact", "A"), ("exact", "spark_pi-1"), ("prefix", ""), ("prefix", "spark_pi"), ("prefix", "%"),
               ("prefix", "spark"), ("prefix", "\U0001f600"), ("other", "a"), ("exact", "a")]
    return [(i, ns, mode, target) for ns in ("x", "y", "z") for i, (mode, target) in enumerate(targets)]


def _one_by_one(rows, watches) -> list[tuple]:
    latest, answers, alerts = {}, {}, []
    verdicts = {"COMPLETED": "succeeded", "FAILED": "failed", "UNKNOWN": "failed", "SUBMISSION_FAILED": "failed"}
    for ns, name, observed, seq, state, received in rows:
        if (ns, name) not in latest or (observed, seq) > latest[ns, name][:2]:
            latest[ns, name] = (observed, seq, state)
        for watch in {w[1:] for w in watches if w[2] in ("exact", "prefix")}:
            names = [n for s, n in latest if s == watch[0] and (n == watch[2] if watch[1] == "exact" else n.startswith(watch[2]))]
            if not names:
                continue
            first = min(names, key=lambda n: n.encode())
            state = latest[watch[0], first][2]
            answer = verdicts.get(state, "pending") if watch[1] == "exact" else "succeeded" if state == "COMPLETED" else "pending"
            if answer != answers.get(watch, "not_found"):
                alerts.append((*watch, seq, received, first, answers.get(watch, "not_found"), answer))
                answers[watch] = answer
    return alerts


@pytest.mark.parametrize("seed,batches", [(1, 1), (1, 3), (2, 7)])
def test_alerts_do_not_depend_on_batches(spark, scratch, seed, batches):
    rows, watches = _history(seed), spark.createDataFrame(_watches(), WATCHES)
    schema = spark.createDataFrame([], STATUS).schema
    times = sorted({r[5] for r in rows})
    cuts = [times[len(times) * i // batches] for i in range(batches)] + [None]
    start = lambda checkpoint: streaming.start_watch_alerts(spark, f"{scratch}/in", schema, watches, f"{scratch}/out", f"{scratch}/{checkpoint}")

    def run(checkpoint: str) -> None:
        query = start(checkpoint)
        query.awaitTermination()
        assert query.exception() is None

    for low, high in zip(cuts, cuts[1:]):
        part = [r for r in rows if r[5] >= low and (high is None or r[5] < high)]
        again = rows[:5] if low > times[0] else part[:5]  # delivered twice
        spark.createDataFrame(part + again, STATUS).write.mode("append").parquet(f"{scratch}/in")
        run("checkpoint")
    found = lambda: sorted(map(tuple, streaming.read_alerts(spark, f"{scratch}/out").collect()))
    expected = sorted(_one_by_one(rows, _watches()))
    assert len(expected) > 20 and found() == expected

    status = spark.createDataFrame(rows, STATUS)
    kept = streaming.current_prefix_matches(spark, f"{scratch}/out", watches)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(map(tuple, match_watch_prefixes(watches, status).collect()), key=repr)
    last = {(r[0], r[2]): r[7] for r in sorted(expected, key=lambda r: (r[4], r[3])) if r[1] == "exact"}
    assert last == {(r.namespace, r.app_name): r.decision for r in match_exact_watches(watches, status).collect() if r.decision != "not_found"}
    if batches == 3:
        run("new-checkpoint")  # reads every file again
        assert found() == expected


def test_nothing_arrived_yet(spark, scratch):
    watches = spark.createDataFrame(_watches(), WATCHES)
    assert streaming.read_alerts(spark, f"{scratch}/none").count() == 0
    assert {(r.name, r.is_complete) for r in streaming.current_prefix_matches(spark, f"{scratch}/none", watches).collect()} == {(None, False)}


def _commit(spark, folder, batch, change) -> None:
    tables = VersionedTables(spark, folder)
    tables.commit(["made-up run", tables.version + 1], change(batch, tables))


def test_a_batch_is_read_once_for_its_buckets_and_once_to_judge_it(spark, scratch):
    change, rows = _judge(spark.createDataFrame(_watches(), WATCHES)), _history(3)
    for part in (rows[:70], rows[70:]):
        read = spark.sparkContext.accumulator(0)
        counted = spark.sparkContext.parallelize(part, 2).map(lambda row: (read.add(1), row)[1])
        _commit(spark, f"{scratch}/out", spark.createDataFrame(counted, STATUS), change)
        assert read.value == 2 * len(part)
    assert sorted(map(tuple, streaming.read_alerts(spark, f"{scratch}/out").collect())) == sorted(_one_by_one(rows, _watches()))


def test_rows_and_watches_without_names_change_no_answer(spark, scratch):
    rows, late = _history(4), T0 + dt.timedelta(days=1)
    unnamed = [("x", None, late, 2000, "COMPLETED", T0), (None, "a", late, 2001, "FAILED", T0), ("x", None, late, 2000, "COMPLETED", T0)]
    watches = [*_watches(), (90, "x", "exact", None), (91, None, "prefix", "spark"), (92, "x", "prefix", None)]
    change = _judge(spark.createDataFrame(watches, WATCHES))
    for part in (unnamed + rows[:70], rows[70:] + unnamed):
        _commit(spark, f"{scratch}/out", spark.createDataFrame(part, STATUS), change)
    assert sorted(map(tuple, streaming.read_alerts(spark, f"{scratch}/out").collect())) == sorted(_one_by_one(rows, _watches()))


def test_names_above_the_followed_one_are_left_out_early(spark, scratch, monkeypatch):
    scanned = []

    def counted(rows, keys, *args, **options):
        if keys == alerts.WATCH_KEY:
            scanned.append(rows.where("received_at IS NOT NULL").count())
        return prefix_aggregate(rows, keys, *args, **options)

    prefix_aggregate = alerts.prefix_aggregate
    monkeypatch.setattr(alerts, "prefix_aggregate", counted)
    change = _judge(spark.createDataFrame([(1, "x", "prefix", "run-")], WATCHES))
    minute = lambda n: T0 + dt.timedelta(minutes=n)
    row = lambda seq, name, state: ("x", name, minute(seq), seq, state, minute(seq))
    _commit(spark, f"{scratch}/out", spark.createDataFrame([row(1, "run-5", "RUNNING")], STATUS), change)
    later = [row(10 + i, f"run-{i}", "RUNNING") for i in range(6, 10)] + [row(30, "run-5", "COMPLETED"), row(31, "run-4", "RUNNING")]
    _commit(spark, f"{scratch}/out", spark.createDataFrame(later, STATUS), change)
    assert scanned == [1, 2]
    found = sorted((r.seq, r.app_name, r.new_answer) for r in streaming.read_alerts(spark, f"{scratch}/out").collect())
    assert found == [(1, "run-5", "pending"), (30, "run-5", "succeeded"), (31, "run-4", "pending")]
