"""Scans, CSV export and object-store addressing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshift.sources import (
    LOSSLESS_WRITE_OPTIONS,
    MissingCredentialsError,
    SelfOverwriteError,
    account_key_property,
    authenticate_from_env,
    blob_path,
    container_uri,
    from_rows,
    read_csv_lossless,
    read_merged,
    read_orc,
    read_orc_tree,
    read_parquet,
    read_partitioned,
    write_csv,
    write_csv_lossless,
)


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_parquet_and_orc_scans_keep_rows_and_types(spark, people_edge, scratch):
    people_edge.union(people_edge.limit(2)).write.parquet(f"{scratch}/p")
    people_edge.write.orc(f"{scratch}/o")
    parquet = read_parquet(spark, f"{scratch}/p")
    orc = read_orc(spark, f"{scratch}/o")
    assert parquet.schema == people_edge.schema
    assert parquet.count() == len(people_edge.collect()) + 2
    assert _multiset(orc) == _multiset(people_edge)


def test_missing_path_and_empty_folder_are_errors(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_parquet(spark, f"{scratch}/nowhere")
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_parquet(spark, f"{scratch}/empty")


def test_orc_tree_reads_only_orc_files_in_nested_folders(spark, people_edge, scratch):
    people_edge.where("id <= 6").write.orc(f"{scratch}/root/a/b")
    people_edge.where("id > 6").write.orc(f"{scratch}/root/c")
    people_edge.write.parquet(f"{scratch}/root/a/other")
    people_edge.write.option("header", "true").csv(f"{scratch}/root/text")
    assert _multiset(read_orc_tree(spark, f"{scratch}/root")) == _multiset(people_edge)


def test_merged_schema_keeps_columns_of_every_file(spark, scratch):
    spark.createDataFrame([(1, "a")], "id bigint, name string").write.mode("append").parquet(f"{scratch}/m")
    spark.createDataFrame([(2, "Paris")], "id bigint, city string").write.mode("append").parquet(f"{scratch}/m")
    merged = read_merged(spark, f"{scratch}/m")
    assert sorted(merged.columns) == ["city", "id", "name"]
    assert sorted(merged.select("id", "name", "city").collect(), key=lambda r: r.id) == [(1, "a", None), (2, None, "Paris")]


def test_partitioned_folders_become_typed_columns_and_prune(spark, scratch):
    rows = [(1, "orc", "2024-01-01"), (2, "csv", "2024-01-02"), (3, "orc", "2024-01-02")]
    spark.createDataFrame(rows, "id bigint, fmt string, load_date string").write.partitionBy("fmt", "load_date").parquet(
        f"{scratch}/t"
    )
    df = read_partitioned(spark, f"{scratch}/t", "parquet", {"fmt": "string", "load_date": "date"})
    assert dict(df.dtypes)["load_date"] == "date"
    one_day = df.where(F.col("load_date") == F.lit(dt.date(2024, 1, 2)))
    assert sorted(r.id for r in one_day.collect()) == [2, 3]
    assert "PartitionFilters: [isnotnull(load_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_folder_values_declared_as_text_keep_their_zeros(spark, scratch):
    rows = [(1, "007"), (2, "7.0"), (3, "x")]
    for folder in ("t", "numbers"):
        kept = rows if folder == "t" else rows[:2]
        spark.createDataFrame(kept, "id bigint, code string").write.partitionBy("code").parquet(f"{scratch}/{folder}")
        df = read_partitioned(spark, f"{scratch}/{folder}", "parquet", {"code": "string"})
        assert sorted(tuple(r) for r in df.collect()) == kept


def test_default_csv_is_lossy_lossless_csv_round_trips(spark, people_edge, scratch):
    write_csv(people_edge, f"{scratch}/default")
    default_back = spark.read.schema(people_edge.schema).csv(f"{scratch}/default")
    assert _multiset(default_back) != _multiset(people_edge)
    write_csv_lossless(people_edge, f"{scratch}/lossless")
    assert _multiset(read_csv_lossless(spark, f"{scratch}/lossless", people_edge.schema)) == _multiset(people_edge)


def _most_records_in_a_file(csv):
    return csv.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_lossless_csv_of_one_large_partition_is_parted_into_small_files(spark, scratch):
    df = spark.range(0, 250_000, 1, 1).select("id", F.concat(F.lit("two\nlines "), "id").alias("name"))
    write_csv_lossless(df, f"{scratch}/c")
    back = read_csv_lossless(spark, f"{scratch}/c", df.schema)
    assert _most_records_in_a_file(back) == 100_000
    assert back.count() == 250_000 and back.exceptAll(df).isEmpty()


def test_default_csv_of_one_large_partition_is_parted_into_small_files(spark, scratch):
    write_csv(spark.range(0, 250_000, 1, 1), f"{scratch}/c")
    back = spark.read.schema("id bigint").csv(f"{scratch}/c")
    assert _most_records_in_a_file(back) == 100_000
    assert back.count() == 250_000 and back.distinct().count() == 250_000


def test_lossless_csv_keeps_microsecond_timestamps_and_empty_strings(spark, scratch):
    ts = dt.datetime(2024, 3, 1, 12, 30, 45, 123456)
    df = spark.createDataFrame([(ts, "", None), (None, "  padded\t", "x")], "t timestamp, a string, b string")
    write_csv_lossless(df, f"{scratch}/c")
    assert _multiset(read_csv_lossless(spark, f"{scratch}/c", df.schema)) == _multiset(df)


def test_overwrite_replaces_earlier_contents(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "id bigint")
    second = spark.createDataFrame([(3,)], "id bigint")
    write_csv(first, f"{scratch}/out")
    write_csv(second, f"{scratch}/out")
    assert [r.id for r in spark.read.schema("id bigint").csv(f"{scratch}/out").collect()] == [3]


def test_export_onto_its_own_input_is_refused_and_files_stay(spark, people_edge, scratch):
    people_edge.write.parquet(f"{scratch}/parent/table")
    table = read_parquet(spark, f"{scratch}/parent/table")
    before = sorted(os.listdir(f"{scratch}/parent/table"))
    for target in (f"{scratch}/parent/table", f"{scratch}/parent", f"{scratch}/parent/table/"):
        with pytest.raises(SelfOverwriteError, match="refusing to overwrite"):
            write_csv_lossless(table, target)
    assert sorted(os.listdir(f"{scratch}/parent/table")) == before
    assert _multiset(read_parquet(spark, f"{scratch}/parent/table")) == _multiset(people_edge)
    write_csv_lossless(table, f"{scratch}/elsewhere")
    assert read_csv_lossless(spark, f"{scratch}/elsewhere", table.schema).count() == table.count()


def test_export_guard_sees_encoded_names_cached_tables_and_subqueries(spark, people_edge, scratch):
    folder = f"{scratch}/my data%20"
    people_edge.write.parquet(folder)
    before = sorted(os.listdir(folder))
    plain, cached = read_parquet(spark, folder), read_parquet(spark, folder).cache()
    cached.count()
    plain.createOrReplaceTempView("people_in_folder")
    nested = spark.sql("SELECT (SELECT max(id) FROM people_in_folder) AS top")
    for table in (plain, cached, nested):
        with pytest.raises(SelfOverwriteError):
            write_csv(table, folder)
    with pytest.raises(SelfOverwriteError):
        write_csv(read_parquet(spark, scratch, recursiveFileLookup="true"), folder)
    assert sorted(os.listdir(folder)) == before
    write_csv(read_parquet(spark, scratch, recursiveFileLookup="true"), f"{scratch}/new")
    cached.unpersist()


def test_lossless_options_name_a_header_and_null_marker():
    assert LOSSLESS_WRITE_OPTIONS["header"] == "true"
    assert LOSSLESS_WRITE_OPTIONS["nullValue"] not in ("", '""')


def test_from_rows_infers_bigint_and_takes_ddl(spark):
    df = from_rows(spark, [("Alice", 34), ("Bob", 45), ("Cathy", 29)], ["name", "age"])
    assert df.dtypes == [("name", "string"), ("age", "bigint")]
    empty = from_rows(spark, [], "name string, age bigint")
    assert empty.count() == 0 and empty.columns == ["name", "age"]


def test_container_uri_and_key_property():
    assert container_uri("data", "acct", "dir/file") == "wasbs://data@acct.blob.core.windows.net/dir/file"
    assert container_uri("data", "acct", secure=False) == "wasb://data@acct.blob.core.windows.net/"
    assert account_key_property("acct") == "fs.azure.account.key.acct.blob.core.windows.net"


def test_authentication_reads_env_and_never_reveals_the_key(spark):
    # A made-up key for the test; it is not a real credential.
    fake_key = "bm90LWEtcmVhbC1rZXk="
    with pytest.raises(MissingCredentialsError) as unset:
        authenticate_from_env(spark, {"AZURE_STORAGE_ACCOUNT_KEY": fake_key})
    assert "AZURE_STORAGE_ACCOUNT_NAME" in str(unset.value) and fake_key not in str(unset.value)
    with pytest.raises(MissingCredentialsError, match="AZURE_STORAGE_ACCOUNT_KEY"):
        authenticate_from_env(spark, {"AZURE_STORAGE_ACCOUNT_NAME": "acct"})
    account = authenticate_from_env(spark, {"AZURE_STORAGE_ACCOUNT_NAME": "acct", "AZURE_STORAGE_ACCOUNT_KEY": fake_key})
    assert account == "acct"
    assert spark.conf.get(account_key_property("acct")) == fake_key
    assert spark.conf.get("fs.azure.account.key.acct.dfs.core.windows.net") == fake_key


def test_blob_path_takes_the_account_from_the_environment(spark):
    # A made-up key for the test; it is not a real credential.
    env = {"AZURE_STORAGE_ACCOUNT_NAME": "envacct", "AZURE_STORAGE_ACCOUNT_KEY": "dGVzdC1vbmx5"}
    assert blob_path(spark, "data", "people/", env=env) == "wasbs://data@envacct.blob.core.windows.net/people/"
    assert spark.conf.get(account_key_property("envacct")) == "dGVzdC1vbmx5"
    assert blob_path(spark, "data", "x", account="given") == "wasbs://data@given.blob.core.windows.net/x"
    with pytest.raises(MissingCredentialsError):
        blob_path(spark, "data", env={})


def test_lossless_csv_round_trips_random_awkward_text(spark, scratch):
    import random

    rng = random.Random(17)
    alphabet = ['a', 'Z', ' ', '\t', '\n', '\r', '\r\n', '"', '""', ',', ';', '\\', '#', "'", 'é', 'é',
                ' ', '\u0000', '{', '}', '=', '0', '-']
    rows = []
    for i in range(400):
        choice = rng.random()
        if choice < 0.05:
            text = None
        elif choice < 0.1:
            text = ""
        else:
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 12)))
        rows.append((i, text, text if rng.random() < 0.5 else None))
    df = spark.createDataFrame(rows, "id bigint, a string, b string").repartition(7)
    write_csv_lossless(df, f"{scratch}/random")
    back = read_csv_lossless(spark, f"{scratch}/random", df.schema)
    assert _multiset(back) == _multiset(df)


def _names(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files}


def test_guard_sees_tables_of_other_readers_and_from_rdds(spark, people_edge, scratch):
    folder = f"{scratch}/in put%20/people"
    people_edge.repartition(4).write.parquet(folder)
    files = _names(folder)
    listed = spark.conf.get("spark.sql.sources.useV1SourceList")
    spark.conf.set("spark.sql.sources.useV1SourceList", "csv")
    try:
        table = spark.read.parquet(folder)
        rebuilt = spark.createDataFrame(table.rdd, table.schema)
        for source in (table, rebuilt):
            for target in (folder, f"{scratch}/in put%20"):
                with pytest.raises(SelfOverwriteError, match="refusing to overwrite"):
                    write_csv(source, target)
    finally:
        spark.conf.set("spark.sql.sources.useV1SourceList", listed)
    assert _names(folder) == files and _names(scratch) == files


def test_a_failed_export_leaves_the_target_as_it_was(spark, people_edge, scratch):
    target = f"{scratch}/out"
    write_csv(people_edge, target)
    files = _names(scratch)
    broken = people_edge.withColumn("age", F.expr("IF(id = 12, CAST(raise_error('made up') AS BIGINT), age)"))
    with pytest.raises(Exception, match="made up"):
        write_csv(broken, target)
    assert _names(scratch) == files
    write_csv(people_edge.where("id = 1"), target, header="true")
    assert spark.read.option("header", "true").csv(target).count() == 1
    assert os.listdir(scratch) == ["out"] and not files & {f for f in _names(scratch) if "part-" in f}
