"""Column expressions: verdicts, state validation, memory sizes, storage URIs, names, versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshift.functions import (
    image_version,
    invalid_state_reason,
    memory_mib,
    name_violation,
    storage_uri_parts,
    verdict,
)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r.y for r in df.select("i", expr(F.col("x")).alias("y")).orderBy("i").collect()]


def test_verdict_is_exact(spark):
    states = ["COMPLETED", "FAILED", "UNKNOWN", "SUBMISSION_FAILED", "RUNNING", "completed", " COMPLETED", "", None]
    assert _apply(spark, states, verdict) == [
        "succeeded", "failed", "failed", "failed", "pending", "pending", "pending", "pending", "pending"
    ]


def test_invalid_state_reason(spark):
    states = ["RUNNING", "PENDING_RERUN", "INVALIDATING", "NEW", "running", " RUNNING", "", None, "DONE"]
    assert _apply(spark, states, invalid_state_reason) == [
        None, None, None, None, "unknown_state", "unknown_state", "missing_state", "missing_state", "unknown_state"
    ]


def test_memory_mib(spark):
    texts = ["512m", "2G", "1024m", "2048M", " 2g", "1.5g", "768mi", None, "", "4096", "1gb", "3t", "512k", "2\tg", "10b"]
    assert _apply(spark, texts, memory_mib) == [
        512.0, 2048.0, 1024.0, 2048.0, 2048.0, None, None, None, None, 4096.0, 1024.0, 3145728.0, 0.5, None, None
    ]


@pytest.mark.parametrize(
    "value, parts",
    [
        ("wasbs://data@acct.blob.core.windows.net/dir/f.parquet", ("wasbs", "data", "acct", "blob.core.windows.net", "dir/f.parquet")),
        ("abfss://c@a.dfs.core.windows.net", ("abfss", "c", "a", "dfs.core.windows.net", "")),
        ("wasb://c@a.host/", ("wasb", "c", "a", "host", "")),
        ("abfs://c@a.h/x\ny", ("abfs", "c", "a", "h", "x\ny")),
        ("s3://bucket/key", None),
        ("WASBS://c@a.h/p", None),
        ("wasbs://c.d@a.h/p", None),
        ("wasbs://@a.h/p", None),
        ("local:///opt/app.py", None),
        (None, None),
    ],
)
def test_storage_uri_parts(spark, value, parts):
    got = _apply(spark, [value], storage_uri_parts)[0]
    assert (tuple(got) if got else None) == parts


def test_name_violation(spark):
    names = ["etl-job-1", "etl_job", "Etl-job", "-etl", "etl-", "a" * 63, "a" * 64, "a_" + "b" * 70, "x", "é", "job\n", ""]
    assert _apply(spark, names, name_violation) == [
        None, "underscore", "invalid", "invalid", "invalid", None, "too_long", "underscore", None, "invalid", "invalid",
        "invalid",
    ]


def test_image_version(spark):
    images = [
        "docker.io/team/spark:3.5.2",
        "spark:3.5.1-python3",
        "registry:5000/spark",
        "registry:5000/spark:latest",
        "spark:1.4",
        "spark",
        None,
        "spark:v3.5.0",
        "spark:3.5.0.1",
    ]
    assert _apply(spark, images, image_version) == ["3.5.2", "3.5.1", None, None, None, None, None, None, "3.5.0"]
