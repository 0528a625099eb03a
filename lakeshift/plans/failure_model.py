"""Predict from a submitted spec alone whether the application will fail.

Labels come from the status table: an instance whose current state is a failing final state
('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED') is a failure, one that 'COMPLETED' is a success;
instances still pending have no label yet: they are scored but not learned from. Features are
read from the spec only (categorical settings, parsed resource requests, counts of arguments and
settings, and the naming and version checks). The model is a Spark ML pipeline (hashed features
and a logistic regression), trained distributed on four fifths of the labelled submissions; the
rest is held out to judge it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.specs import SECRET_KEY_MARKER, image_version, memory_mib, name_violation
from lakeshift.functions.states import FAILED_STATES, SUCCEEDED_STATE
from lakeshift.plans.specs import current_state_per_instance
from lakeshift.session import load_table, work_dir

CATEGORICAL = [
    "namespace", "app_type", "mode", "spark_version", "policy_type", "image_repo", "file_scheme", "workflow", "task_id",
    "image", "dag_id", "main_class", "main_application_file", "service_account", "driver_memory", "executor_memory",
]
# Numbers that also enter as categories: any one value may be what makes runs fail.
COUNTS = {
    "driver_cores_is": "driver.cores", "executor_cores_is": "executor.cores", "executor_instances_is": "executor.instances",
    "retries_is": "restart_policy.on_failure_retries", "retry_interval_is": "restart_policy.on_failure_retry_interval",
    "submission_retries_is": "restart_policy.on_submission_failure_retries",
    "submission_retry_interval_is": "restart_policy.on_submission_failure_retry_interval",
}
NUMERIC = [
    "driver_cores", "driver_memory_mib", "executor_cores", "executor_instances", "executor_memory_mib",
    "allowed_retries", "argument_count", "conf_count", "has_inline_key", "bad_name", "version_mismatch",
    "missing_resources",
]
# One in so many labelled submissions is held out, chosen by a hash of its id.
HELD_OUT_ONE_IN = 5
# Length of the hashed feature vector; categories need no dictionary, however many there are.
HASHED_FEATURES = 1 << 12
# Penalty on the size of coefficients: without a signal the model stays close to the failure share.
PENALTY = 0.02


def _category(value) -> F.Column:
    """Category text; null and empty become '(none)' (an encoded category needs a non-empty name)."""
    return F.when(value.isNull() | (value == F.lit("")), F.lit("(none)")).otherwise(value)


def spec_features(specs: DataFrame) -> DataFrame:
    """One row per spec: app_uid, submitted_at and the model's input columns."""
    image = F.col("image")
    version = image_version(image)
    resources = [
        F.col("driver.cores"), memory_mib(F.col("driver.memory")), F.col("executor.cores"),
        F.col("executor.instances"), memory_mib(F.col("executor.memory")),
    ]
    missing = sum((r.isNull().cast("int") for r in resources), F.lit(0))
    return specs.select(
        "app_uid",
        "submitted_at",
        _category(F.col("namespace")).alias("namespace"),
        _category(F.lower(F.trim(F.col("app_type")))).alias("app_type"),
        _category(F.col("mode")).alias("mode"),
        _category(F.col("spark_version")).alias("spark_version"),
        _category(F.col("restart_policy.type")).alias("policy_type"),
        _category(F.regexp_replace(image, r":[^:/]*$", "")).alias("image_repo"),
        _category(F.regexp_extract(F.col("main_application_file"), r"^([a-z]+)://", 1)).alias("file_scheme"),
        _category(F.regexp_replace(F.col("dag_id"), r"[0-9]+", "")).alias("workflow"),
        _category(F.col("task_id")).alias("task_id"),
        *(_category(F.col(c)).alias(c) for c in ("image", "dag_id", "main_class", "main_application_file")),
        *(_category(F.col(c)).alias(c.replace(".", "_")) for c in ("driver.memory", "executor.memory")),
        _category(F.col("driver.service_account")).alias("service_account"),
        *(_category(F.col(c).cast("string")).alias(name) for name, c in COUNTS.items()),
        F.coalesce(resources[0], F.lit(0)).cast("double").alias("driver_cores"),
        F.coalesce(resources[1], F.lit(0.0)).alias("driver_memory_mib"),
        F.coalesce(resources[2], F.lit(0)).cast("double").alias("executor_cores"),
        F.coalesce(resources[3], F.lit(0)).cast("double").alias("executor_instances"),
        F.coalesce(resources[4], F.lit(0.0)).alias("executor_memory_mib"),
        F.coalesce(F.col("restart_policy.on_failure_retries"), F.lit(0)).cast("double").alias("allowed_retries"),
        F.coalesce(F.size("arguments"), F.lit(0)).cast("double").alias("argument_count"),
        F.coalesce(F.size("spark_conf"), F.lit(0)).cast("double").alias("conf_count"),
        F.coalesce(F.exists("spark_conf", lambda e: F.contains(e["key"], F.lit(SECRET_KEY_MARKER))), F.lit(False))
        .cast("double").alias("has_inline_key"),
        name_violation("name").isNotNull().cast("double").alias("bad_name"),
        (version.isNotNull() & ~F.coalesce(version == F.col("spark_version"), F.lit(False))).cast("double").alias("version_mismatch"),
        missing.cast("double").alias("missing_resources"),
    )


def labelled_specs(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Spec features with `label` 1.0 (failed), 0.0 (succeeded) or null (no final outcome yet)."""
    state = F.col("state")
    label = F.when(state.isin(*FAILED_STATES), F.lit(1.0)).when(state == F.lit(SUCCEEDED_STATE), F.lit(0.0))
    return spec_features(specs).join(current_state_per_instance(status), "app_uid", "left").withColumn("label", label)


def failure_pipeline() -> Pipeline:
    """Feature hashing and logistic regression over the spec features."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=[*CATEGORICAL, *COUNTS, *NUMERIC], outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=PENALTY, elasticNetParam=1.0, maxIter=50),
    ])


def train_failure_model(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled specs.

    The model is stored and read back: it then leaves its training summary behind, which holds the session and
    can't be sent to tasks once an observed export has run in it.
    """
    stored = work_dir(labelled.sparkSession, "failure-model")
    failure_pipeline().fit(labelled.where(F.col("label").isNotNull())).write().save(stored)
    return PipelineModel.load(stored)


def held_out_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve of held-out predictions (0.5 is chance)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label")
    return evaluator.evaluate(predictions)


def predict_run_failure(specs: DataFrame, status: DataFrame) -> DataFrame:
    """The probability of failure of every submission, pending ones included.

    Returns one row per spec: app_uid, failed (null while pending), held_out (whether a finished
    submission was kept out of the training; null while pending), failure_probability, and
    baseline_probability, the share of failures among the rows learned from. Until there are both
    failures and successes to learn from, every probability is that share (0.5 without any rows).

    The labelled features (a join of the specs with every instance's current state) are written
    once as a table, since the share, the regression and the scores each pass over them.
    """
    spark = specs.sparkSession
    stored = work_dir(spark, "labelled-specs")
    held_out = F.when(F.col("label").isNotNull(), F.pmod(F.xxhash64("app_uid"), F.lit(HELD_OUT_ONE_IN)) == 0)
    labelled_specs(specs, status).withColumn("held_out", held_out).write.parquet(stored)
    labelled = spark.read.parquet(stored)
    train = labelled.where("NOT held_out")
    share = train.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        share = 0.5 if share is None else share
        scored = labelled.withColumn("failure_probability", F.lit(share))
    else:
        scored = train_failure_model(train).transform(labelled).withColumn(
            "failure_probability", F.get(vector_to_array(F.col("probability")), 1)
        )
    return scored.select(
        "app_uid", (F.col("label") == 1.0).alias("failed"), "held_out", "failure_probability",
        F.lit(share).alias("baseline_probability"),
    )


def predict_run_failure_job(spark: SparkSession, root: str) -> DataFrame:
    return predict_run_failure(load_table(spark, root, "app_specs"), load_table(spark, root, "app_status"))
