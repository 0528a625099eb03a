"""Column profiles, load completeness, sorted copies and found submissions: agreement with SQL, and written-out examples."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.plans import datasets, profiles, runs, watches
from lakeshift.sources import SelfOverwriteError, read_orc
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (profiles.profile_people_job, profiles.PROFILE_PEOPLE_SQL),
        (profiles.load_completeness_job, profiles.LOAD_COMPLETENESS_SQL),
        (runs.attribute_status_rows_job, runs.ATTRIBUTE_STATUS_ROWS_SQL),
        (watches.false_sensor_alarms_job, watches.FALSE_SENSOR_ALARMS_SQL),
    ],
    ids=["profile_dataset", "load_completeness", "attribute_status_rows", "false_sensor_alarms"],
)
def test_jobs_match_their_sql(spark, sf001, job, sql):
    rows = spark_rows(job(spark, sf001))
    assert rows[1]
    assert_same_rows(rows, duckdb_rows(sql, sf001))


def test_profile_of_another_table_in_another_time_zone(spark):
    rows = [(2, "b", dt.datetime(1969, 12, 31, 23, 59, 59, 7), None), (10, "", None, None), (None, "b", None, None), (2, "é", None, None)]
    table = spark.createDataFrame(rows, "`a.b` int, t string, at timestamp, none string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    profile = profiles.profile_dataset(table)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = {r[0]: tuple(r)[1:] for r in profile.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    first = got["at"][4]
    assert got == {
        "a.b": ("int", 4, 1, 2, "2", "10", "2", 2), "t": ("string", 4, 0, 3, "", "é", "b", 2),
        "at": ("timestamp", 4, 3, 1, first, first, first, 1), "none": ("string", 4, 4, 0, None, None, None, 0),
    }
    assert first.endswith(":59.000007")
    assert {tuple(r)[2:] for r in profiles.profile_dataset(table.where("false")).collect()} == {(0, 0, 0, None, None, None, 0)}
    with pytest.raises(TypeError):
        profiles.profile_dataset(spark.range(1).selectExpr("array(id) AS a"))


def test_days_without_a_load_and_impossible_dates(spark):
    path = "people/{}/load_date={}/f{}"
    rows = [(1, "orc", path.format("orc", "2024-02-27", 1))] * 4 + [
        (1, "orc", path.format("orc", "2024-02-28", 1)), (2, "orc", path.format("orc", "2024-02-28", 2)),
        (3, "csv", path.format("csv", "2024-03-01", 1)), (4, "csv", path.format("csv", "2024-02-30", 1)), (5, "csv", "xload_date=2024-01-01/f"),
        (6, "csv", "load_date=2024-01-01"), (7, "csv", None),
    ]
    got = profiles.load_completeness(spark.createDataFrame(rows, "person_id bigint, source_format string, source_path string"))
    assert [(r.source_format, str(r.load_date), *tuple(r)[2:]) for r in got.orderBy("source_format", "load_date").collect()] == [
        ("csv", "2024-03-01", 1, 1, 1, None), ("orc", "2024-02-27", 1, 4, 1, None), ("orc", "2024-02-28", 2, 2, 2, 4.0),
        ("orc", "2024-02-29", 0, 0, 0, 3.0), ("orc", "2024-03-01", 0, 0, 0, 3.0),
    ]


def test_sorted_copy_has_files_of_bounded_size_in_name_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(datasets, "RECORDS_PER_FILE", 100)
    monkeypatch.setattr(datasets, "RECORDS_PER_TASK", 300)
    names = ["ann"] * 700 + [None] * 150 + ["", "Zoë", "b\nc"] + [f"n{i}" for i in range(400)]
    people = spark.createDataFrame([(i, name) for i, name in enumerate(names)] + [(0, "ann")], "person_id bigint, name string")
    people.write.orc(f"{scratch}/in/people")
    people.write.orc(f"{scratch}/out")
    files = datasets.sort_dataset(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sum(f.records for f in files) == people.count() and max(f.records for f in files) <= 100
    files.sort(key=lambda f: [(x is not None, x or "") for x in (f.first_name, f.last_name)])
    assert all(a.last_name is None or a.last_name <= b.first_name for a, b in zip(files, files[1:]))
    assert sum(0 < f.nameless < f.records for f in files) <= 1
    back = read_orc(spark, f"{scratch}/out")
    assert back.exceptAll(people).isEmpty() and people.exceptAll(back).isEmpty()
    with pytest.raises(SelfOverwriteError):
        datasets.sort_dataset(spark, f"{scratch}/in", f"{scratch}/in")


def test_filled_status_table_keeps_every_other_value(spark, sf0001):
    specs, status = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("app_specs", "app_status"))
    found = runs.attribute_status_rows(specs, status)
    filled = runs.fill_status_ids(status, found)
    others = [c for c in status.columns if c != "app_uid"]
    assert filled.columns == status.columns and filled.count() == status.count()
    assert filled.select(others).exceptAll(status.select(others)).isEmpty()
    assert status.where("app_uid IS NOT NULL").exceptAll(filled).isEmpty()
    assert found.where("app_uid IS NOT NULL").count() > 0
