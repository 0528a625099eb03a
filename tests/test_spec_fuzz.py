"""Spec jobs and their SQL statements agree on randomly built specs with awkward text."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshift.plans import specs
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows

SPEC_SCHEMA = (
    "app_uid bigint, namespace string, name string, submitted_at timestamp, dag_id string, task_id string, "
    "app_type string, mode string, image string, main_class string, main_application_file string, "
    "arguments array<string>, spark_version string, "
    "restart_policy struct<type:string,on_failure_retries:int,on_failure_retry_interval:int,"
    "on_submission_failure_retries:int,on_submission_failure_retry_interval:int>, "
    "driver struct<cores:int,memory:string,service_account:string>, "
    "executor struct<cores:int,instances:int,memory:string>, "
    "spark_conf array<struct<key:string,value:string>>, labels array<struct<key:string,value:string>>"
)


def _text(rng, alphabet, longest):
    return "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, longest)))


def _uri(rng):
    pieces = [
        rng.choice(["wasb", "wasbs", "abfs", "abfss", "WASBS", "s3", ""]),
        rng.choice(["://", "://", "://", ":/", ""]),
        _text(rng, ["c", "d", "0", "-", ".", "/", "@"], 5) if rng.random() < 0.3 else rng.choice(["data", "logs", "c"]),
        rng.choice(["@", "@", "@", ""]),
        _text(rng, ["a", "1", ".", "/", "@"], 4) if rng.random() < 0.3 else rng.choice(["acct", "store1"]),
        rng.choice([".blob.core.windows.net", ".dfs.core.windows.net", ".h", ".", "", ".x@y"]),
        rng.choice(["", "/", "/dir/file.parquet", "/a b/\nc", "//x", "/p?q=1"]),
    ]
    return "".join(pieces)


def _image(rng):
    registry = rng.choice(["registry", "registry:5000", "reg.example:443", ""])
    repo = rng.choice(["spark", "team/spark", "jobs/count-rows"])
    tag = rng.choice(["3.5.1", "3.5.2-python3", "latest", "1.4", "v3.5.0", "3.5.0.1", "", "3.5.1\n", "10.20.30"])
    separator = rng.choice([":", ":", ""])
    return f"{registry}/{repo}{separator}{tag}" if registry else f"{repo}{separator}{tag}"


def random_specs(seed: int, count: int = 300):
    rng = random.Random(seed)
    memory_parts = ["1", "2", "512", "0", "k", "m", "g", "t", "b", "K", "M", "G", "i", ".", " ", "\t", "\n", "-"]
    name_parts = ["a", "z", "0", "9", "-", "_", "A", ".", "é", "\n"]
    rows = []
    for uid in range(count):
        if rng.random() < 0.5:
            name = rng.choice(["etl-job", "a", "nightly-1", "x" * 63, "x" * 64, "job-", "-job", "Job", "job_1"])
        else:
            name = _text(rng, name_parts, 70 if rng.random() < 0.1 else 12) or "a"
        image = None if rng.random() < 0.05 else _image(rng)
        uris = [_uri(rng) for _ in range(rng.randrange(0, 4))]
        conf = [("k", u) for u in uris] + ([None] if rng.random() < 0.1 else [])
        rows.append((
            uid, "ns", name, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=uid), "dag", "task", "Python", "cluster",
            image, None, rng.choice(uris + [None]) if uris else None, uris, rng.choice(["3.5.1", "3.5.2", None]),
            None, (rng.choice([1, None]), _text(rng, memory_parts, 6), "sa"),
            (2, rng.choice([1, 3, None]), _text(rng, memory_parts, 6)), conf, [],
        ))
    return rows


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize(
    "job, sql",
    [
        (specs.spec_resource_requests, specs.SPEC_RESOURCE_REQUESTS_SQL),
        (specs.spec_storage_uris, specs.SPEC_STORAGE_URIS_SQL),
        (specs.spec_name_violations, specs.SPEC_NAME_VIOLATIONS_SQL),
        (specs.spec_version_mismatch, specs.SPEC_VERSION_MISMATCH_SQL),
    ],
    ids=["memory", "uris", "names", "versions"],
)
def test_spec_jobs_agree_with_sql_on_random_specs(spark, scratch, seed, job, sql):
    table = spark.createDataFrame(random_specs(seed), SPEC_SCHEMA)
    table.coalesce(1).write.parquet(f"{scratch}/app_specs.parquet")
    stored = spark.read.parquet(f"{scratch}/app_specs.parquet")
    expected = duckdb_rows(sql, scratch, ["app_specs"])
    assert len(expected[1]) > 10
    assert_same_rows(spark_rows(job(stored)), expected)
