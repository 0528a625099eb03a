"""Failure prediction learns a planted signal and scores every submission."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeshift.plans import failure_model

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


def test_planted_signal_is_learned_and_held_out_auc_is_high(spark):
    # Made-up submissions: those of workflow 'flaky' or with an unreadable executor memory fail.
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    specs, status = [], []
    for uid in range(600):
        flaky = rng.random() < 0.3
        bad_memory = rng.random() < 0.1
        fails = flaky or bad_memory
        specs.append((
            uid, "default", f"job-{uid}", start + dt.timedelta(hours=uid), "flaky" if flaky else f"steady{uid % 4}",
            "submit", rng.choice(["Python", "Scala"]), "cluster", "repo/spark:3.5.1", None, "local:///app.py",
            [], "3.5.1", ("OnFailure", 2, 10, 1, 10), (1, "1g", "sa"),
            (2, rng.choice([1, 2, 4]), "1.5g" if bad_memory else "2g"), [], [],
        ))
        status.append((uid, start + dt.timedelta(hours=uid, minutes=5), uid, "RUNNING" if uid % 10 == 0 else "FAILED" if fails else "COMPLETED"))
    spec_df = spark.createDataFrame(specs, SPEC_SCHEMA)
    status_df = spark.createDataFrame(status, "app_uid bigint, observed_at timestamp, seq bigint, state string")
    predictions = failure_model.predict_run_failure(spec_df, status_df)
    assert predictions.columns == ["app_uid", "failed", "held_out", "failure_probability", "baseline_probability"]
    assert predictions.count() == 600
    pending = predictions.where("failed IS NULL")
    assert pending.where("held_out IS NULL AND failure_probability BETWEEN 0 AND 1").count() == 60
    held_out = predictions.where("held_out")
    assert 70 <= held_out.count() <= 150
    assert failure_model.held_out_auc(held_out.withColumn("label", F.col("failed").cast("double"))) > 0.95
    model, baseline = log_losses(held_out)
    assert model <= 0.5 * baseline


@pytest.mark.parametrize("cause", ["main_class", "service_account", "cores"])
def test_a_spec_column_of_few_values_that_decides_is_learned(spark, cause):
    # Made-up submissions: those with one value of one column fail, whatever the others hold.
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    specs, status = [], []
    for uid in range(1200):
        chosen = {"main_class": rng.choice("abc"), "service_account": rng.choice("abc"), "cores": rng.choice([1, 2, 3])}
        specs.append((
            uid, "default", f"job-{uid}", start, "daily", "submit", "Scala", "cluster", "repo/spark:3.5.1", chosen["main_class"],
            "local:///app.jar", [], "3.5.1", ("OnFailure", 2, 10, 1, 10), (chosen["cores"], "1g", chosen["service_account"]), (2, 1, "2g"), [], [],
        ))
        status.append((uid, start, uid, "FAILED" if chosen[cause] in ("b", 2) else "COMPLETED"))
    status_df = spark.createDataFrame(status, "app_uid bigint, observed_at timestamp, seq bigint, state string")
    predictions = failure_model.predict_run_failure(spark.createDataFrame(specs, SPEC_SCHEMA), status_df)
    model, baseline = log_losses(predictions.where("held_out"))
    assert model <= 0.5 * baseline


def log_losses(predictions):
    """Mean log loss of the model's probabilities and of the plain share of failures."""
    losses = [
        F.avg(-F.log(F.greatest(F.when(F.col("failed"), F.col(p)).otherwise(1 - F.col(p)), F.lit(1e-15))))
        for p in ("failure_probability", "baseline_probability")
    ]
    return predictions.agg(*losses).first()


def test_without_outcomes_every_probability_is_even(spark, sf0001):
    specs = spark.read.parquet(f"{sf0001}/app_specs.parquet")
    status = spark.read.parquet(f"{sf0001}/app_status.parquet").where("false")
    rows = failure_model.predict_run_failure(specs, status).collect()
    assert len(rows) == specs.count() and {tuple(r)[1:] for r in rows} == {(None, None, 0.5, 0.5)}


def test_no_worse_than_the_failure_share_without_a_signal(spark, sf001):
    predictions = failure_model.predict_run_failure_job(spark, sf001)
    model, baseline = log_losses(predictions.where("held_out"))
    print("log loss", model, baseline, predictions.where("held_out").count())
    assert model <= 1.05 * baseline
