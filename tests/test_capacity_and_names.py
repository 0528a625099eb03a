"""Peak demand and missed name lookups: written-out examples, and agreement with their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.plans import capacity, names
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, minute)


@pytest.mark.parametrize(
    "job, sql",
    [
        (capacity.peak_cluster_demand_job, capacity.PEAK_CLUSTER_DEMAND_SQL),
        (capacity.memory_kill_rates_job, capacity.MEMORY_KILL_RATES_SQL),
        (capacity.wasted_core_hours_job, capacity.WASTED_CORE_HOURS_SQL),
        (names.name_lookup_misses_job, names.NAME_LOOKUP_MISSES_SQL),
    ],
    ids=["peak_cluster_demand", "memory_kill_rates", "wasted_core_hours", "name_lookup_misses"],
)
def test_jobs_match_their_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sql, sf001))


def test_runs_that_meet_at_an_instant_add_up_and_long_runs_count_in_each_hour(spark):
    small, big = (1, "1g"), (2, "2g")
    specs = spark.createDataFrame(
        [(1, "n", small, (1, 1, "1g")), (2, "n", big, (2, 1, "2g")), (2, "n", big, (2, 1, "2g")), (3, "n", None, None)],
        "app_uid bigint, namespace string, driver struct<cores:int,memory:string>, executor struct<cores:int,instances:int,memory:string>",
    )
    rows = [
        (1, at(10), "RUNNING"), (1, at(10, 30), "RUNNING"), (1, at(10, 45), "COMPLETED"),
        (2, at(10, 30), "RUNNING"), (2, at(11), "RUNNING"), (2, at(11), "RUNNING"),
        (3, at(12, 10), "RUNNING"), (None, at(13), "RUNNING"),
    ]
    status = spark.createDataFrame(rows, "app_uid bigint, observed_at timestamp, state string")
    got = capacity.peak_cluster_demand(specs, status).orderBy("hour").collect()
    assert [tuple(r) for r in got] == [
        ("n", at(10), 2, 6, 6144.0, 1.0 + 2.0), ("n", at(11), 1, 4, 4096.0, 0.0), ("n", at(12), 1, 0, 0.0, 0.0),
    ]


def test_names_differing_in_case_spaces_or_accent_form_are_grouped(spark):
    written = ["Ann  Lee"] * 2 + [" ann\tlee", "ANN LEE\n", "Zoë", "Zoë", "zoe", "Bob", "Bob", "", " ", None]
    people = spark.createDataFrame([(name,) for name in written], "name string")
    got = names.name_lookup_misses(people).orderBy("lookup_name").collect()
    assert [tuple(r) for r in got] == [("ann lee", 3, 4, "Ann  Lee", 2), ("zoë", 2, 2, "Zoë", 1)]


SPECS = ("app_uid bigint, namespace string, dag_id string, driver struct<cores:int,memory:string>, "
         "executor struct<cores:int,instances:int,memory:string>")


def test_containers_killed_for_memory_by_size(spark):
    specs = spark.createDataFrame([(1, "n", "d", (1, "2g"), (1, 2, "1g")), (2, "n", "d", (1, "2048M"), None)], SPECS)
    exits = [
        (1, 1, "driver", "OOMKilled"), (1, 1, "driver", "OOMKilled"), (2, 1, "executor", "Error"), (3, 1, "executor", "OOMKilled"),
        (4, 2, "driver", None), (5, 2, "executor", "OOMKilled"), (6, 2, "other", "OOMKilled"), (7, 9, "driver", "OOMKilled"),
    ]
    got = capacity.memory_kill_rates(specs, spark.createDataFrame(exits, "exit_id bigint, app_uid bigint, role string, reason string"))
    assert {tuple(r)[2:] for r in got.collect()} == {
        ("driver", 2048.0, 2, 1, 2, 1), ("executor", 1024.0, 2, 1, 1, 1), ("executor", None, 1, 1, 1, 1),
    }


def test_core_hours_of_failed_attempts_by_error(spark):
    specs = spark.createDataFrame([(1, "n", "d", (1, "2g"), (1, 2, "1g")), (2, "n", "d", None, None)], SPECS)
    rows = [
        (1, 1, 1, "RUNNING", at(9), None), (2, 1, 1, "RUNNING", at(11), None), (2, 1, 1, "RUNNING", at(11), None),
        (3, 1, 1, "FAILED", at(11), "disk\nfull"), (4, 1, 2, "FAILED", at(12), "disk\rgone"), (5, 1, 3, "RUNNING", at(13), None),
        (6, 1, 3, "COMPLETED", at(14), None), (7, 2, 1, "UNKNOWN", at(9), "old"), (8, 2, 1, "UNKNOWN", at(10), None),
        (9, 3, 1, "FAILED", at(9), "no spec"), (10, 1, None, "FAILED", at(9), "no attempt"),
    ]
    status = spark.createDataFrame(rows, "seq bigint, app_uid bigint, execution_attempts int, state string, observed_at timestamp, error_message string")
    got = {tuple(r) for r in capacity.wasted_core_hours(specs, status).collect()}
    assert got == {("n", "d", "disk", 2, 1, 6.0), ("n", "d", None, 1, 1, 0.0)}
