"""Dataset jobs over people: lookups, previews, samples, dedupe, exports, counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshift.plans import datasets
from lakeshift.sources import SelfOverwriteError, read_csv_lossless, write_csv_lossless
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (datasets.scan_parquet_job, datasets.PEOPLE_SQL, False),
        (datasets.count_dataset_rows_job, datasets.COUNT_PEOPLE_SQL, False),
        (datasets.filter_equals_job, datasets.MOST_FREQUENT_NAME_ROWS_SQL, False),
        (datasets.count_matching_records_job, datasets.COUNT_MATCHING_RECORDS_SQL, False),
        (datasets.fetch_records_for_names_job, datasets.FETCH_RECORDS_FOR_NAMES_SQL, False),
        (datasets.preview_matches_job, datasets.PREVIEW_MATCHES_SQL, True),
        (datasets.preview_rows_job, datasets.PREVIEW_ROWS_SQL, True),
        (datasets.dedupe_people_records_job, datasets.DEDUPE_PEOPLE_RECORDS_SQL, False),
        (datasets.csv_lossless_roundtrip_job, datasets.PEOPLE_SQL, False),
    ],
    ids=lambda v: getattr(v, "__name__", None) if callable(v) else None,
)
def test_jobs_match_their_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sql, sf001), ordered=ordered)


def test_sample_and_estimate_are_within_bounds(spark, sf001):
    people = spark.read.parquet(f"{sf001}/people.parquet")
    n = people.count()
    sample = datasets.sample_rows_job(spark, sf001)
    assert abs(sample.count() - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5
    assert sample.exceptAll(people).count() == 0
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, datasets.sample_rows_job(spark, sf001).collect()))
    estimate = datasets.approx_distinct_names_job(spark, sf001).first()
    exact = people.where(F.col("name").isNotNull()).select("name").distinct().count()
    assert estimate.rows == n and abs(estimate.distinct_names - exact) <= 0.05 * exact


def test_count_dataset_main_logs_the_total(spark, people_edge, scratch, capsys):
    people_edge.write.parquet(f"{scratch}/p")
    assert datasets.count_dataset_main([f"{scratch}/p"], spark) == len(people_edge.collect())
    assert f"Total Rows: {len(people_edge.collect())}" in capsys.readouterr().out


def test_fetch_and_export_matches(spark, people_edge, scratch):
    people_edge.write.orc(f"{scratch}/root/nested/orc")
    people_edge.write.parquet(f"{scratch}/root/nested/parquet")
    fetched = datasets.fetch_records(spark, f"{scratch}/root", "Alice")
    assert sorted(r.id for r in fetched.collect()) == [1, 6]
    back = datasets.export_matches_csv(spark, f"{scratch}/root", " Alice ", f"{scratch}/out")
    assert [r.id for r in back.collect()] == [3]
    with pytest.raises(SelfOverwriteError):
        datasets.export_matches_csv(spark, f"{scratch}/root", "Alice", f"{scratch}/root")


def test_export_dataset_csv_from_parquet_and_orc(spark, people_edge, scratch):
    people_edge.write.parquet(f"{scratch}/p")
    people_edge.write.orc(f"{scratch}/o")
    for fmt, source in (("parquet", f"{scratch}/p"), ("orc", f"{scratch}/o")):
        back = datasets.export_dataset_csv(spark, source, f"{scratch}/csv-{fmt}", fmt)
        assert back.exceptAll(people_edge).count() == 0 and people_edge.exceptAll(back).count() == 0


def test_count_each_dataset_in_one_job(spark, people_edge, scratch):
    people_edge.where("id <= 4").write.orc(f"{scratch}/orc")
    people_edge.where("id > 4 and id <= 9").write.parquet(f"{scratch}/parquet")
    from lakeshift.sources import write_csv_lossless

    write_csv_lossless(people_edge.where("id > 9"), f"{scratch}/csv")
    folders = [
        datasets.DatasetFolder("orc", f"{scratch}/orc", "orc"),
        datasets.DatasetFolder("parquet", f"{scratch}/parquet", "parquet"),
        datasets.DatasetFolder("csv", f"{scratch}/csv", "csv", people_edge.schema),
    ]
    got = dict(map(tuple, datasets.count_each_dataset(spark, folders).collect()))
    assert got == {"orc": 4, "parquet": 5, "csv": 3}
    assert read_csv_lossless(spark, f"{scratch}/csv", people_edge.schema).count() == 3


@pytest.mark.parametrize("fmt", ["orc", "parquet"])
def test_converting_one_large_file_gives_small_csv_files(spark, scratch, fmt):
    rows = spark.range(0, 150_000, 1, 1).select("id", F.col("id").cast("string").alias("name"))
    rows.write.format(fmt).save(f"{scratch}/source")
    back = datasets.export_dataset_csv(spark, f"{scratch}/source", f"{scratch}/csv", fmt)
    sizes = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [50_000, 100_000]
    assert back.exceptAll(rows).isEmpty()


def test_refused_export_of_a_large_file_succeeds_elsewhere_in_small_files(spark, scratch):
    spark.range(0, 150_000, 1, 1).write.parquet(f"{scratch}/source")
    table = spark.read.parquet(f"{scratch}/source")
    with pytest.raises(SelfOverwriteError):
        datasets.export_csv(table, f"{scratch}/source")
    back = datasets.export_csv(table, f"{scratch}/elsewhere")
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [50_000, 100_000]
    assert spark.read.parquet(f"{scratch}/source").exceptAll(back).isEmpty()


def test_export_rows_seeds_and_writes_default_csv(spark, scratch):
    people = [("Alice", 34), ("Bob", 45), ("Cathy", 29)]
    datasets.export_rows(spark, [("old", 1)], ["name", "age"], f"{scratch}/seed")
    table = datasets.export_rows(spark, people, ["name", "age"], f"{scratch}/seed")
    assert table.dtypes == [("name", "string"), ("age", "bigint")]
    lines = sorted(spark.read.text(f"{scratch}/seed").collect())
    assert [r.value for r in lines] == ["Alice,34", "Bob,45", "Cathy,29"]


def test_command_line_count_and_fetch(spark, people_edge, scratch, capsys):
    from lakeshift import cli

    people_edge.write.parquet(f"{scratch}/p")
    people_edge.write.orc(f"{scratch}/root/o")
    assert cli.main(["count", f"{scratch}/p"]) == 0
    assert cli.main(["fetch", f"{scratch}/root", "Alice"]) == 0
    assert cli.main(["export", f"{scratch}/root", "Alice", f"{scratch}/csv"]) == 0
    out = capsys.readouterr().out
    assert f"Total Rows: {people_edge.count()}" in out and "Exported rows: 2" in out
    assert out.count("Alice") >= 2


def test_rows_in_nested_folders_are_counted(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/data")
    spark.range(10).write.parquet(f"{scratch}/data/more/below")
    assert datasets.count_dataset_rows(spark, f"{scratch}/data").first().total_rows == 20
    folder = datasets.DatasetFolder("data", f"{scratch}/data", "parquet")
    assert datasets.count_each_dataset(spark, [folder]).first().total_rows == 20


def test_counts_of_many_folders_come_from_one_scan_per_format(spark, people_edge, scratch):
    root = f"{scratch}/all of%20them"
    people_edge.write.parquet(f"{root}/a")
    people_edge.where("id < 4").repartition(3).write.parquet(f"{root}/b/nested/é")
    people_edge.where("false").write.parquet(f"{root}/empty")
    people_edge.write.orc(f"{root}/orc")
    write_csv_lossless(people_edge, f"{root}/csv")
    folder = datasets.DatasetFolder
    folders = [folder(n, f"{root}/{n}", "parquet") for n in ("a", "b", "empty")] + [
        folder("orc", f"{root}/orc/", "orc"), folder("csv", f"{root}/csv", "csv", people_edge.schema), folder("again", f"file://{root}/a", "parquet"),
    ]
    counted = datasets.count_each_dataset(spark, folders)
    n = people_edge.count()
    assert {r.dataset: r.total_rows for r in counted.collect()} == {"a": n, "b": 3, "empty": 0, "orc": n, "csv": n, "again": n}
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3
