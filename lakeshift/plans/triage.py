"""Jobs for whoever looks after failed applications: why they failed, who owns them, what is left to rerun.

They read the submitted specs (`app_specs`), the status observations (`app_status`), the exits of
finished containers (`container_exits`) and the submitters (`app_owners`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.states import FAILED_STATES, verdict
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.ordered import prefix_aggregate
from lakeshift.plans.specs import current_state_per_instance, inline_keys, spec_storage_uris
from lakeshift.session import load_table


def explain_failed_runs(status: DataFrame, exits: DataFrame) -> DataFrame:
    """For every failed run the container of its last attempt that failed first, and the reported error.

    A container failed if it ended with a code other than 0, or without a code for a reason other
    than 'Completed'. Runs without a failed container keep nulls and a count of 0.
    """
    values = ["state", "execution_attempts", "error_message"]
    current = latest_per_key(status.where("app_uid IS NOT NULL"), ["app_uid"], ["observed_at", "seq"], values)
    runs = current.where(F.col("state").isin(*FAILED_STATES)).select(
        "app_uid",
        F.col("execution_attempts").alias("attempt"),
        F.regexp_replace("error_message", r"(?s)[\r\n].*", "").alias("error"),
    )
    failed = exits.where("exit_code <> 0 OR (exit_code IS NULL AND reason <> 'Completed')")
    exit_order = F.struct("finished_at", "exit_id", "role", "container_no", "exit_code", "reason")
    causes = (
        failed.groupBy("app_uid", F.col("execution_attempt").alias("attempt"), "exit_id").agg(F.min(exit_order).alias("exit"))
        .groupBy("app_uid", "attempt").agg(F.min("exit").alias("exit"), F.count(F.lit(1)).alias("failed_containers"))
    )
    return runs.join(causes, ["app_uid", "attempt"], "left").select(
        "app_uid", "attempt", "exit.role", "exit.container_no", "exit.exit_code", F.col("exit.reason").alias("exit_reason"),
        F.coalesce("failed_containers", F.lit(0).cast("bigint")).alias("failed_containers"), "error",
    )


def _judged(specs: DataFrame, status: DataFrame) -> DataFrame:
    states = current_state_per_instance(status)
    return specs.join(states, "app_uid", "left").withColumn("verdict", verdict("state"))


def failure_recovery(specs: DataFrame, status: DataFrame) -> DataFrame:
    """For every failed submission the next one of the same application that succeeded, if any.

    Two ordered scans run from the newest submission to the oldest: the first counts the failures
    after each submission, the second carries the nearest success together with its count. The
    difference of both counts is the number of failures in between. A name that is resubmitted
    very often is spread over many tasks.
    """
    backwards = {"keys": ["namespace", "name"], "order": [F.col("submitted_at").desc(), F.col("app_uid").desc()], "inclusive": False}
    judged = _judged(specs, status).where("verdict <> 'pending'").select("app_uid", "namespace", "name", "submitted_at", "verdict")
    failed = F.col("verdict") == "failed"
    counted = prefix_aggregate(judged, value=failed.cast("bigint"), how="sum", out="failures", **backwards)
    success = F.when(~failed, F.struct("submitted_at", "app_uid", "failures"))
    scanned = prefix_aggregate(counted, value=success, how="min", out="recovery", **backwards)
    return scanned.where(failed).select(
        "app_uid", "namespace", "name", "submitted_at",
        F.col("recovery.app_uid").alias("recovered_by"),
        (F.col("recovery.submitted_at").cast("double") - F.col("submitted_at").cast("double")).alias("seconds_to_recovery"),
        (F.col("failures") - F.coalesce("recovery.failures", F.lit(0))).alias("later_failures"),
    )


def owner_run_health(specs: DataFrame, owners: DataFrame, status: DataFrame) -> DataFrame:
    """Submissions per team and submitting user by current outcome, with the share that failed.

    Users compare without regard to case and outer spaces; an unknown owner is null.
    """
    owners = owners.select("app_uid", "team", F.nullif(F.lower(F.trim("submitted_by")), F.lit("")).alias("owner")).distinct()
    judged = _judged(specs.select("app_uid", "submitted_at"), status).join(owners, "app_uid", "left")
    failed = F.col("verdict") == "failed"
    counts = judged.groupBy("team", "owner").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("verdict") == "succeeded").alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("verdict") == "pending").alias("pending"),
        F.max(F.when(failed, F.col("submitted_at"))).alias("last_failed"),
    )
    rate = F.try_divide(F.col("failed").cast("double"), F.col("succeeded") + F.col("failed"))
    return counts.select("team", "owner", "submissions", "succeeded", "failed", "pending", rate.alias("failure_rate"), "last_failed")


def key_rotation_impact(specs: DataFrame) -> DataFrame:
    """For every storage account whose key some spec carries inline, the workflows that use the account.

    Keys are compared by their hash only, and neither key nor hash is returned.
    """
    keys = inline_keys(specs).select("app_uid", "account", F.sha2("value", 256).alias("key_hash"))
    addresses = spec_storage_uris(specs).select("app_uid", "account").distinct()
    exposed = keys.select("account").distinct()
    uses = keys.unionByName(addresses.join(exposed, "account", "left_semi"), allowMissingColumns=True)
    submissions = specs.select("app_uid", "dag_id", "submitted_at")
    return uses.join(submissions, "app_uid").groupBy("account", "dag_id").agg(
        F.count_distinct("app_uid").alias("submissions"),
        F.count_distinct(F.when(F.col("key_hash").isNotNull(), F.col("app_uid"))).alias("inline_submissions"),
        F.count_distinct("key_hash").alias("distinct_keys"),
        F.max("submitted_at").alias("last_submitted"),
    )


def retry_storms(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Hours in which a run was retried sooner than its restart policy's retry interval allows.

    A run's attempts can only rise where a number of attempts is first observed, so one partially
    aggregated pass leaves a few rows for each run. Each RUNNING observation then counts towards
    the next rise after it. A retry is early if the last RUNNING observation before it is more
    recent than the interval: the failure came later still.
    """
    observed = status.where("app_uid IS NOT NULL AND execution_attempts IS NOT NULL").select(
        "app_uid", "execution_attempts", "state", F.struct("observed_at", "seq").alias("at")
    )
    history = Window.partitionBy("app_uid").orderBy("at")
    before = F.coalesce(F.max("execution_attempts").over(history.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1))
    rises = (
        observed.groupBy("app_uid", "execution_attempts").agg(F.min("at").alias("at"))
        .withColumn("retries", F.col("execution_attempts") - F.greatest(before, F.lit(1)))
        .where("retries > 0").select("app_uid", "at", "retries")
    )
    marks = rises.groupBy("app_uid").agg(F.collect_list("at").alias("rises"))
    next_rise = F.array_min(F.filter("rises", lambda rise: rise > F.col("at")))
    running = (
        observed.where("state = 'RUNNING'").join(marks, "app_uid")
        .select("app_uid", F.col("at.observed_at").alias("running_at"), next_rise.alias("at"))
        .groupBy("app_uid", "at").agg(F.max("running_at").alias("running_at"))
    )
    policies = specs.where("restart_policy.on_failure_retry_interval IS NOT NULL").select(
        "app_uid", "namespace", "name", F.col("restart_policy.on_failure_retry_interval").alias("retry_interval_s")
    )
    seconds = F.col("at.observed_at").cast("double") - F.col("running_at").cast("double")
    early = seconds < F.col("retries").cast("double") * F.col("retry_interval_s")
    return (
        rises.join(running, ["app_uid", "at"], "left")
        .withColumn("running_at", F.max("running_at").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(policies, "app_uid")
        .withColumn("hour", F.timestamp_seconds(F.floor(F.col("at.observed_at").cast("double") / 3600) * 3600))
        .groupBy("app_uid", "hour", "namespace", "name", "retry_interval_s")
        .agg(F.sum("retries").alias("retries"), F.sum(F.when(early, F.col("retries"))).alias("early_retries"))
        .where("early_retries > 0")
    )


# ---- jobs over a folder of tables -------------------------------------------------------


def explain_failed_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return explain_failed_runs(load_table(spark, root, "app_status"), load_table(spark, root, "container_exits"))


def failure_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_recovery(load_table(spark, root, "app_specs"), load_table(spark, root, "app_status"))


def owner_run_health_job(spark: SparkSession, root: str) -> DataFrame:
    specs, owners, status = (load_table(spark, root, name) for name in ("app_specs", "app_owners", "app_status"))
    return owner_run_health(specs, owners, status)


def key_rotation_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return key_rotation_impact(load_table(spark, root, "app_specs"))


def retry_storms_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_storms(load_table(spark, root, "app_specs"), load_table(spark, root, "app_status"))


# ---- results stated in SQL (DuckDB, over the tables registered as views) ---------------

_CURRENT = """
SELECT * FROM app_status WHERE app_uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_uid ORDER BY observed_at DESC, seq DESC) = 1
"""

_JUDGED = f"""
SELECT s.*, CASE WHEN c.state = 'COMPLETED' THEN 'succeeded'
                 WHEN c.state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED') THEN 'failed' ELSE 'pending' END AS verdict
FROM app_specs s LEFT JOIN ({_CURRENT}) c ON c.app_uid = s.app_uid
"""

EXPLAIN_FAILED_RUNS_SQL = f"""
WITH failed AS (
  SELECT DISTINCT app_uid, execution_attempt, exit_id, role, container_no, exit_code, reason, finished_at
  FROM container_exits WHERE exit_code <> 0 OR (exit_code IS NULL AND reason <> 'Completed')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_uid, execution_attempt ORDER BY finished_at, exit_id) AS place,
         count(*) OVER (PARTITION BY app_uid, execution_attempt) AS n FROM failed)
SELECT c.app_uid, c.execution_attempts AS attempt, r.role, r.container_no, r.exit_code, r.reason AS exit_reason,
       coalesce(r.n, 0) AS failed_containers, regexp_extract(c.error_message, '^[^\\r\\n]*') AS error
FROM ({_CURRENT}) c
LEFT JOIN ranked r ON r.app_uid = c.app_uid AND r.execution_attempt = c.execution_attempts AND r.place = 1
WHERE c.state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED')
"""

FAILURE_RECOVERY_SQL = f"""
WITH judged AS ({_JUDGED}),
next AS (
  SELECT f.app_uid, f.namespace, f.name, f.submitted_at, min((s.submitted_at, s.app_uid)) AS recovery
  FROM judged f LEFT JOIN judged s ON s.namespace = f.namespace AND s.name = f.name AND s.verdict = 'succeeded'
   AND (s.submitted_at, s.app_uid) > (f.submitted_at, f.app_uid)
  WHERE f.verdict = 'failed' GROUP BY ALL)
SELECT n.app_uid, n.namespace, n.name, n.submitted_at, n.recovery[2] AS recovered_by,
       epoch(n.recovery[1]) - epoch(n.submitted_at) AS seconds_to_recovery,
       (SELECT count(*) FROM judged l WHERE l.namespace = n.namespace AND l.name = n.name AND l.verdict = 'failed'
         AND (l.submitted_at, l.app_uid) > (n.submitted_at, n.app_uid)
         AND (n.recovery IS NULL OR (l.submitted_at, l.app_uid) < n.recovery)) AS later_failures
FROM next n
"""

OWNER_RUN_HEALTH_SQL = f"""
SELECT o.team, nullif(lower(trim(o.submitted_by, ' ')), '') AS owner, count(*) AS submissions,
       count(*) FILTER (verdict = 'succeeded') AS succeeded, count(*) FILTER (verdict = 'failed') AS failed,
       count(*) FILTER (verdict = 'pending') AS pending,
       count(*) FILTER (verdict = 'failed') / nullif(count(*) FILTER (verdict <> 'pending'), 0) AS failure_rate,
       max(submitted_at) FILTER (verdict = 'failed') AS last_failed
FROM ({_JUDGED}) j LEFT JOIN (SELECT DISTINCT * FROM app_owners) o ON o.app_uid = j.app_uid GROUP BY 1, 2
"""

RETRY_STORMS_SQL = """
WITH observed AS (
  SELECT DISTINCT app_uid, seq, observed_at, state, execution_attempts FROM app_status
  WHERE app_uid IS NOT NULL AND execution_attempts IS NOT NULL),
earlier AS (
  SELECT *, greatest(1, coalesce(max(execution_attempts) OVER before, 1)) AS most,
         max(observed_at) FILTER (state = 'RUNNING') OVER before AS running_at
  FROM observed
  WINDOW before AS (PARTITION BY app_uid ORDER BY observed_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rises AS (
  SELECT e.app_uid, date_trunc('hour', observed_at) AS hour, s.namespace, s.name,
         s.restart_policy.on_failure_retry_interval AS retry_interval_s, execution_attempts - most AS retries,
         epoch(observed_at) - epoch(running_at)
           < (execution_attempts - most) * s.restart_policy.on_failure_retry_interval AS early
  FROM earlier e JOIN app_specs s ON s.app_uid = e.app_uid
  WHERE execution_attempts > most AND s.restart_policy.on_failure_retry_interval IS NOT NULL)
SELECT app_uid, hour, namespace, name, retry_interval_s, sum(retries)::BIGINT AS retries,
       (sum(retries) FILTER (early))::BIGINT AS early_retries
FROM rises GROUP BY ALL HAVING count(*) FILTER (early) > 0
"""
