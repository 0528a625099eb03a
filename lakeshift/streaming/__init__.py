"""Structured Streaming versions of the dataset and status jobs.

Each `start_*` function builds a streaming query over files landing in a folder and starts it
with a given trigger (by default: process what is available, then stop). Progress lives in the
checkpoint folder, so a stopped query resumes where it left off: file sources remember which
files they took, stateful operators keep their state in the state store, and sinks are either
Spark's file sink (exactly-once through its commit log) or keyed tables with one version per micro-batch
(`lakeshift.streaming.tables`), which a replayed batch leaves as they are.
"""

from lakeshift.streaming.alerts import current_prefix_matches, read_alerts, start_watch_alerts
from lakeshift.streaming.jobs import (
    read_stored_once,
    start_classify_runs,
    start_completions_per_hour,
    start_dedupe_status,
    start_export_csv,
    start_fetch_records,
    start_latest_state_upsert,
    start_running_count,
    start_validate_status,
    start_watched_history,
)
from lakeshift.streaming.tables import read_snapshot

__all__ = [
    "current_prefix_matches",
    "read_alerts",
    "read_snapshot",
    "read_stored_once",
    "start_classify_runs",
    "start_completions_per_hour",
    "start_dedupe_status",
    "start_export_csv",
    "start_fetch_records",
    "start_latest_state_upsert",
    "start_running_count",
    "start_validate_status",
    "start_watch_alerts",
    "start_watched_history",
]
