"""Spec jobs: secrets never leak, nested values survive, and agreement with their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshift.plans import specs
from lakeshift.testing import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (specs.outcome_by_image_job, specs.OUTCOME_BY_IMAGE_SQL),
        (specs.restart_budget_check_job, specs.RESTART_BUDGET_CHECK_SQL),
        (specs.reused_app_names_job, specs.REUSED_APP_NAMES_SQL),
        (specs.spec_resource_requests_job, specs.SPEC_RESOURCE_REQUESTS_SQL),
        (specs.spec_inline_secrets_job, specs.SPEC_INLINE_SECRETS_SQL),
        (specs.redact_spec_secrets_job, specs.REDACT_SPEC_SECRETS_SQL),
        (specs.spec_storage_uris_job, specs.SPEC_STORAGE_URIS_SQL),
        (specs.spec_name_violations_job, specs.SPEC_NAME_VIOLATIONS_SQL),
        (specs.spec_version_mismatch_job, specs.SPEC_VERSION_MISMATCH_SQL),
        (specs.spec_changes_job, specs.SPEC_CHANGES_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_jobs_match_their_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sql, sf001))


CONF_SCHEMA = "app_uid bigint, namespace string, name string, spark_conf array<struct<key:string,value:string>>"
# Made-up key values for the test; none is a real credential.
SECRET = "ZmFrZS1rZXktZm9yLXRlc3Rz"


@pytest.fixture()
def conf_specs(spark):
    return spark.createDataFrame([
        (1, "default", "a", [
            ("spark.hadoop.fs.azure.account.key.acct1.blob.core.windows.net", SECRET),
            ("spark.executor.memory", "2g"),
            ("spark.hadoop.fs.azure.account.key.acct1.blob.core.windows.net", SECRET),
            ("fs.azure.account.key.acct2.blob.core.windows.net", ""),
            ("fs.azure.account.key.acct3.blob.core.windows.net", None),
            ("FS.AZURE.ACCOUNT.KEY.acct4.blob.core.windows.net", SECRET + "x"),
        ]),
        (2, "default", "b", []),
        (3, "default", "c", None),
        (4, "default", "d", [None, ("fs.azure.account.key.acct5.dfs.core.windows.net", SECRET + "y")]),
    ], CONF_SCHEMA)


def test_inline_secrets_name_accounts_without_values(conf_specs):
    rows = specs.spec_inline_secrets(conf_specs).collect()
    assert [(r.app_uid, r.account) for r in rows] == [(1, "acct1")]
    assert all(SECRET not in str(tuple(r)) for r in rows)


def test_redaction_masks_values_and_keeps_everything_else(conf_specs):
    redacted = {r.app_uid: r.spark_conf for r in specs.redact_spec_secrets(conf_specs).collect()}
    first = [tuple(e) for e in redacted[1]]
    assert first == [
        ("spark.hadoop.fs.azure.account.key.acct1.blob.core.windows.net", "***"),
        ("spark.executor.memory", "2g"),
        ("spark.hadoop.fs.azure.account.key.acct1.blob.core.windows.net", "***"),
        ("fs.azure.account.key.acct2.blob.core.windows.net", "***"),
        ("fs.azure.account.key.acct3.blob.core.windows.net", None),
        ("FS.AZURE.ACCOUNT.KEY.acct4.blob.core.windows.net", SECRET + "x"),
    ]
    assert redacted[2] == [] and redacted[3] is None
    assert redacted[4][0] is None and tuple(redacted[4][1])[1] == "***"


def test_restart_budget_rules(spark):
    policy = "struct<type:string,on_failure_retries:int,on_failure_retry_interval:int,on_submission_failure_retries:int,on_submission_failure_retry_interval:int>"
    spec_rows = spark.createDataFrame([
        (1, ("OnFailure", 2, 10, 1, 10)),
        (2, ("Never", None, None, None, None)),
        (3, ("Always", 5, 10, 1, 10)),
        (4, None),
        (5, ("OnFailure", None, 10, 1, 10)),
        (6, ("onfailure", 3, 10, 1, 10)),
    ], f"app_uid bigint, restart_policy {policy}")
    status = spark.createDataFrame(
        [(1, 4), (1, 2), (2, 2), (3, None), (4, 1), (5, 3), (None, 9)], "app_uid bigint, execution_attempts int"
    )
    got = {r.app_uid: (r.retries_used, r.allowed_retries, r.over_budget)
           for r in specs.restart_budget_check(spec_rows, status).collect()}
    assert got == {1: (3, 2, True), 2: (1, 0, True), 3: (0, None, None), 4: (0, None, None),
                   5: (2, None, None), 6: (0, None, None)}


def test_resource_totals_are_null_when_a_term_is(spark):
    schema = ("app_uid bigint, driver struct<cores:int,memory:string,service_account:string>, "
              "executor struct<cores:int,instances:int,memory:string>")
    rows = spark.createDataFrame([
        (1, (1, "1g", "sa"), (2, 3, "2048m")),
        (2, (1, "1.5g", "sa"), (2, 3, "2g")),
        (3, None, (2, 3, "2g")),
        (4, (1, "512m", "sa"), (2, None, "2g")),
    ], schema)
    got = {r.app_uid: tuple(r)[1:] for r in specs.spec_resource_requests(rows).collect()}
    assert got == {
        1: (1024.0, 2048.0, 7, 7168.0),
        2: (None, 2048.0, 7, None),
        3: (None, 2048.0, None, None),
        4: (512.0, 2048.0, None, None),
    }


def test_preview_keeps_nested_values(spark, sf001):
    from lakeshift.plans.datasets import preview_rows_job

    first = preview_rows_job(spark, sf001)
    table = spark.read.parquet(f"{sf001}/app_specs.parquet")
    assert first.schema == table.schema
    expected = table.orderBy("app_uid").limit(20).select(F.to_json(F.struct("*"))).collect()
    assert first.select(F.to_json(F.struct("*"))).collect() == expected


def test_spec_changes_compare_each_submission_with_the_previous(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 1)
    rows = spark.createDataFrame([
        (1, "ns", "job", t, "spark:3.5.1", "3.5.1"),
        (2, "ns", "job", t + dt.timedelta(hours=1), "spark:3.5.1", "3.5.1"),
        (3, "ns", "job", t + dt.timedelta(hours=2), "spark:3.5.2", "3.5.2"),
        (4, "ns", "job", t + dt.timedelta(hours=2), None, "3.5.2"),
        (5, "ns", "other", t, "spark:3.5.1", None),
        (6, "NS", "job", t + dt.timedelta(hours=5), "spark:3.5.0", "3.5.0"),
    ], "app_uid bigint, namespace string, name string, submitted_at timestamp, image string, spark_version string")
    status = spark.createDataFrame(
        [(2, t, 1, "COMPLETED"), (3, t, 2, "FAILED")], "app_uid bigint, observed_at timestamp, seq bigint, state string"
    )
    got = [(r.app_uid, r.previous_app_uid, r.previous_verdict, r.verdict)
           for r in specs.spec_changes(rows, status).orderBy("app_uid").collect()]
    assert got == [(3, 2, "succeeded", "failed"), (4, 3, "failed", "pending")]
