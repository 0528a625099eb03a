"""Streaming jobs: batches land, the job stops and resumes from its checkpoint each time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeshift import streaming
from lakeshift.plans.runs import classify_app_runs, latest_app_state
from lakeshift.sources import read_csv_lossless
from lakeshift.streaming.jobs import completions_per_hour

STATUS_SCHEMA = (
    "namespace string, name string, observed_at timestamp, seq bigint, state string, app_uid bigint, "
    "execution_attempts int, submission_attempts int, error_message string, received_at timestamp"
)
T0 = dt.datetime(2024, 2, 1, 9, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def row(name, observed, seq, state, uid, received, ns="default"):
    return (ns, name, at(observed), seq, state, uid, 1, 1, None, at(received))


BATCHES = [
    [row("a", 0, 1, "RUNNING", 1, 0), row("b", 0, 2, "RUNNING", 2, 0), row("a", 1, 3, "COMPLETED", 1, 1)],
    # b completes; a copy of seq 3 is delivered again
    [row("b", 59, 4, "COMPLETED", 2, 60), row("a", 1, 3, "COMPLETED", 1, 1), row("c", 61, 5, "", None, 61)],
    # a late, older observation of a; a new instance of a in another hour
    [row("a", 0.5, 6, "RUNNING", 1, 3000), row("a", 125, 7, "COMPLETED", 3, 3001), row("b", 70, 8, "running", 2, 3002)],
]


def _run_batches(spark, scratch, start):
    landing = f"{scratch}/landing"
    for batch in BATCHES:
        spark.createDataFrame(batch, STATUS_SCHEMA).write.mode("append").parquet(landing)
        query = start(landing)
        query.awaitTermination()
        assert query.exception() is None
    return spark.read.parquet(landing)


def _set(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_classify_runs_and_upsert_survive_restarts_late_rows_and_copies(spark, scratch):
    schema = spark.createDataFrame([], STATUS_SCHEMA).schema
    table, checkpoint = f"{scratch}/verdicts", f"{scratch}/ck1"
    everything = _run_batches(
        spark, scratch, lambda landing: streaming.start_classify_runs(spark, landing, schema, table, checkpoint)
    )
    got = streaming.read_snapshot(spark, table)
    assert _set(got, "namespace", "name", "state", "verdict") == _set(
        classify_app_runs(everything), "namespace", "name", "state", "verdict"
    )
    upserted, checkpoint2 = f"{scratch}/latest", f"{scratch}/ck2"
    landing2 = f"{scratch}/landing2"
    for batch in BATCHES:
        spark.createDataFrame(batch, STATUS_SCHEMA).write.mode("append").parquet(landing2)
        q = streaming.start_latest_state_upsert(spark, landing2, schema, upserted, checkpoint2)
        q.awaitTermination()
    columns = ("namespace", "name", "state", "observed_at", "seq", "app_uid")
    assert _set(streaming.read_snapshot(spark, upserted), *columns) == _set(latest_app_state(everything), *columns)
    # A restart with nothing new leaves the table as it is.
    q = streaming.start_latest_state_upsert(spark, landing2, schema, upserted, checkpoint2)
    q.awaitTermination()
    assert _set(streaming.read_snapshot(spark, upserted), *columns) == _set(latest_app_state(everything), *columns)


def test_dedupe_and_validate_write_each_row_once(spark, scratch):
    schema = spark.createDataFrame([], STATUS_SCHEMA).schema
    deduped, judged = f"{scratch}/once", f"{scratch}/judged"
    everything = _run_batches(spark, scratch, lambda landing: streaming.start_dedupe_status(
        spark, landing, schema, deduped, f"{scratch}/ck1"))
    assert _set(streaming.read_stored_once(spark, deduped, schema), "*") == _set(everything.distinct(), "*")
    landing = f"{scratch}/landing"
    q = streaming.start_validate_status(spark, landing, schema, judged, f"{scratch}/ck2")
    q.awaitTermination()
    out = spark.read.parquet(judged)
    assert out.count() == everything.count()
    quarantined = out.where(F.col("table") == "quarantine")
    assert sorted((r.seq, r.reason) for r in quarantined.collect()) == [(5, "missing_state"), (8, "unknown_state")]


def test_observations_are_stored_once_however_late_they_arrive(spark, scratch):
    """Made-up deliveries: newest first, days apart, in nested folders, with copies, then all of them once more."""
    day = lambda d: dt.datetime(2024, 2, d, 12)
    rows = [("ns", "app", day(d), d, "RUNNING", d, day(d)) for d in (20, 5, 12, 1)]
    names = "namespace string, name string, observed_at timestamp, seq bigint, state string, app_uid bigint, received_at timestamp"
    watches = spark.createDataFrame([("ns", "exact", "app")], "namespace string, match_mode string, target string")
    schema = spark.createDataFrame([], names).schema
    for batch in ([rows[0]], [rows[1], rows[1]], [rows[2], rows[0]], [rows[3]], rows):
        folder = f"{scratch}/landing/part{len(os.listdir(f'{scratch}/landing')) if os.path.exists(f'{scratch}/landing') else 0}"
        spark.createDataFrame(batch, names).write.parquet(folder)
        streaming.start_dedupe_status(spark, f"{scratch}/landing", schema, f"{scratch}/once", f"{scratch}/ck1").awaitTermination()
        streaming.start_watched_history(spark, f"{scratch}/landing", schema, watches, f"{scratch}/watched", f"{scratch}/ck2").awaitTermination()
    # A new checkpoint reads every file again and stores nothing twice.
    streaming.start_dedupe_status(spark, f"{scratch}/landing", schema, f"{scratch}/once", f"{scratch}/ck3").awaitTermination()
    for table in ("once", "watched"):
        assert sorted(r.seq for r in streaming.read_stored_once(spark, f"{scratch}/{table}", schema).collect()) == [1, 5, 12, 20]


def test_completions_per_hour_counts_first_completion_by_event_time(spark, scratch):
    schema = spark.createDataFrame([], STATUS_SCHEMA).schema
    table = f"{scratch}/firsts"
    _run_batches(spark, scratch, lambda landing: streaming.start_completions_per_hour(
        spark, landing, schema, table, f"{scratch}/ck"))
    counts = sorted(map(tuple, completions_per_hour(streaming.read_snapshot(spark, table)).collect()))
    assert counts == [("default", dt.datetime(2024, 2, 1, 9), 2), ("default", dt.datetime(2024, 2, 1, 11), 1)]


def test_file_streams_count_fetch_and_export_exactly_once(spark, people_edge, scratch):
    landing = f"{scratch}/people"
    counted, fetched, exported = f"{scratch}/count", f"{scratch}/fetched", f"{scratch}/csv"
    orc_landing = f"{scratch}/people-orc"
    for part in ("id <= 4", "id > 4 and id <= 8", "id > 8"):
        people_edge.where(part).write.mode("append").parquet(landing)
        people_edge.where(part).write.mode("append").orc(orc_landing)
        for query in (
            streaming.start_running_count(spark, landing, people_edge.schema, counted, f"{scratch}/ck-count"),
            streaming.start_fetch_records(spark, orc_landing, people_edge.schema, "Alice", fetched, f"{scratch}/ck-fetch"),
            streaming.start_export_csv(spark, landing, people_edge.schema, exported, f"{scratch}/ck-csv"),
        ):
            query.awaitTermination()
    assert streaming.read_snapshot(spark, counted).first().total_rows == people_edge.count()
    assert sorted(r.id for r in spark.read.parquet(fetched).collect()) == [1, 6]
    back = read_csv_lossless(spark, exported, people_edge.schema)
    assert back.exceptAll(people_edge).count() == 0 and people_edge.exceptAll(back).count() == 0


def test_tables_stay_current_with_a_new_checkpoint(spark, scratch):
    """Three runs count 4 rows in the end; a query that starts over then counts all 9 that have landed."""
    rows = spark.range(9).withColumnRenamed("id", "x")
    start = lambda checkpoint: streaming.start_running_count(
        spark, f"{scratch}/in", rows.schema, f"{scratch}/count", f"{scratch}/{checkpoint}").awaitTermination()
    for part in ("x < 2", "x = 2", "x = 3"):
        rows.where(part).write.mode("append").parquet(f"{scratch}/in")
        start("first")
    assert streaming.read_snapshot(spark, f"{scratch}/count").first().total_rows == 4
    rows.where("x > 3").write.mode("append").parquet(f"{scratch}/in")
    start("second")
    assert streaming.read_snapshot(spark, f"{scratch}/count").first().total_rows == 9


def test_a_batch_writes_only_the_buckets_it_touches(spark, scratch):
    schema = "namespace string, name string, observed_at timestamp, seq long, state string, app_uid long"
    apps = [("ns", f"app{i}", at(0), i, "RUNNING", i) for i in range(200)]
    start = lambda: streaming.start_latest_state_upsert(
        spark, f"{scratch}/in", spark.createDataFrame([], schema).schema, f"{scratch}/latest", f"{scratch}/ck").awaitTermination()
    for batch in (apps, [("ns", "app7", at(1), 900, "COMPLETED", 7)]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(f"{scratch}/in")
        start()
    buckets = lambda version: [d for d in os.listdir(f"{scratch}/latest/version={version:012d}/rows") if d.startswith("bucket=")]
    assert len(buckets(0)) == 16 and len(buckets(1)) == 1
    found = {r.name: r.state for r in streaming.read_snapshot(spark, f"{scratch}/latest").collect()}
    assert len(found) == 200 and [n for n, state in found.items() if state == "COMPLETED"] == ["app7"]


def test_completion_hours_are_utc_in_any_session_time_zone(spark):
    first = spark.createDataFrame(
        [("ns", dt.datetime(2024, 2, 1, 9, 59, 59)), ("ns", dt.datetime(2024, 2, 1, 10, 0, 0))],
        "namespace string, completed_at timestamp",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = sorted((r.hour, r.completions) for r in completions_per_hour(first).collect())
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(r[0] for r in spark.createDataFrame(hours, "hour timestamp, n long").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(hours) == 2 and [h.minute for h in utc] == [0, 0]


def _forget_last_commit(checkpoint: str) -> int:
    """Remove the newest commit-log entry, as if the job died after writing but before committing."""
    import os

    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")
    return last


def test_a_replayed_micro_batch_changes_nothing(spark, scratch):
    schema = spark.createDataFrame([], STATUS_SCHEMA).schema
    landing = f"{scratch}/landing"
    columns = ("namespace", "name", "state", "observed_at", "seq", "app_uid")
    jobs = {
        "upsert": (streaming.start_latest_state_upsert, latest_app_state, columns),
        "classify": (streaming.start_classify_runs, classify_app_runs, ("namespace", "name", "state", "verdict")),
    }
    for batch in BATCHES:
        spark.createDataFrame(batch, STATUS_SCHEMA).write.mode("append").parquet(landing)
        for label, (start, _, _) in jobs.items():
            start(spark, landing, schema, f"{scratch}/{label}", f"{scratch}/ck-{label}").awaitTermination()
    everything = spark.read.parquet(landing)
    for label, (start, batch_job, cols) in jobs.items():
        replayed = _forget_last_commit(f"{scratch}/ck-{label}")
        query = start(spark, landing, schema, f"{scratch}/{label}", f"{scratch}/ck-{label}")
        query.awaitTermination()
        assert query.exception() is None and query.lastProgress is not None
        assert query.lastProgress["batchId"] == replayed
        assert _set(streaming.read_snapshot(spark, f"{scratch}/{label}"), *cols) == _set(batch_job(everything), *cols)
