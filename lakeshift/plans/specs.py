"""Jobs over submitted application specs (`app_specs`, one row per app_uid).

Specs carry nested values: restart_policy, driver and executor are structs; arguments is a
list of text; spark_conf and labels are ordered lists of (key, value) entries. Everything here
works on those values with Spark's higher-order and nested-field expressions, without leaving
the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.specs import (
    SECRET_KEY_MARKER,
    SECRET_KEY_SUFFIX,
    image_version,
    memory_mib,
    name_violation,
    storage_uri_parts,
)
from lakeshift.functions.states import verdict
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.ordered import prefix_aggregate
from lakeshift.session import load_table, work_dir

MASK = "***"


def current_state_per_instance(status: DataFrame) -> DataFrame:
    """(app_uid, state) of the latest observation of every known instance."""
    known = status.where(F.col("app_uid").isNotNull())
    return latest_per_key(known, ["app_uid"], ["observed_at", "seq"], ["state"]).select("app_uid", "state")


def outcome_by_image(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Submissions per (image, spark_version) split by current verdict (no status counts as pending)."""
    states = current_state_per_instance(status)
    judged = specs.select("app_uid", "image", "spark_version").join(states, "app_uid", "left").withColumn(
        "verdict", verdict("state")
    )

    def count_verdict(name: str):
        return F.count(F.when(F.col("verdict") == F.lit(name), F.lit(1))).alias(name)

    return judged.groupBy("image", "spark_version").agg(
        F.count(F.lit(1)).alias("runs"),
        count_verdict("succeeded"),
        count_verdict("failed"),
        count_verdict("pending"),
    )


def restart_budget_check(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Retries used (greatest execution attempt - 1) against retries the restart policy allows."""
    attempts = status.where(F.col("app_uid").isNotNull()).groupBy("app_uid").agg(
        F.max("execution_attempts").alias("_attempts")
    )
    joined = specs.select("app_uid", "restart_policy").join(attempts, "app_uid", "left")
    used = F.greatest(F.coalesce(F.col("_attempts") - F.lit(1), F.lit(0)), F.lit(0)).cast("int")
    policy_type = F.col("restart_policy.type")
    allowed = (
        F.when(policy_type == F.lit("OnFailure"), F.col("restart_policy.on_failure_retries"))
        .when(policy_type == F.lit("Never"), F.lit(0))
        .cast("int")
    )
    return joined.select(
        "app_uid",
        used.alias("retries_used"),
        allowed.alias("allowed_retries"),
    ).withColumn("over_budget", F.col("retries_used") > F.col("allowed_retries"))


def reused_app_names(specs: DataFrame) -> DataFrame:
    """(namespace, name) submitted more than once, with count and first and last submission."""
    groups = specs.groupBy("namespace", "name").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return groups.where(F.col("submissions") > 1)


def spec_resource_requests(specs: DataFrame, *others: str) -> DataFrame:
    """Driver and executor memory in MiB and total cores and memory over driver plus executors.

    Further columns of the specs may be named and are kept after these.
    """
    driver_mib = memory_mib(F.col("driver.memory"))
    executor_mib = memory_mib(F.col("executor.memory"))
    instances = F.col("executor.instances")
    total_cores = F.col("driver.cores").cast("long") + F.col("executor.cores").cast("long") * instances.cast("long")
    return specs.select(
        "app_uid",
        driver_mib.alias("driver_memory_mib"),
        executor_mib.alias("executor_memory_mib"),
        total_cores.alias("total_cores"),
        (driver_mib + executor_mib * instances.cast("double")).alias("total_memory_mib"),
        *others,
    )


def _is_secret_key(key) -> F.Column:
    return F.contains(key, F.lit(SECRET_KEY_MARKER))


def inline_keys(specs: DataFrame) -> DataFrame:
    """Inline storage account keys: app_uid, namespace, name, conf_key, account and the secret value.

    For use inside a job only; what a job returns, logs or writes must not hold `value`.
    """
    entries = specs.select("app_uid", "namespace", "name", F.explode("spark_conf").alias("entry"))
    key = F.col("entry.key")
    value = F.col("entry.value")
    secrets = entries.where(
        _is_secret_key(key) & F.endswith(key, F.lit(SECRET_KEY_SUFFIX)) & value.isNotNull() & (value != F.lit(""))
    ).select("app_uid", key.alias("conf_key"), "namespace", "name", value.alias("value"))
    start = F.instr("conf_key", SECRET_KEY_MARKER) + F.lit(len(SECRET_KEY_MARKER))
    length = F.length("conf_key") - F.lit(len(SECRET_KEY_SUFFIX)) - start + F.lit(1)
    return secrets.withColumn("account", F.substring(F.col("conf_key"), start, F.greatest(length, F.lit(0))))


def spec_inline_secrets(specs: DataFrame) -> DataFrame:
    """(app_uid, conf_key) of every inline storage account key, with the account it unlocks; never the value."""
    return inline_keys(specs).select("app_uid", "conf_key", "namespace", "name", "account").distinct()


def redact_spec_secrets(specs: DataFrame) -> DataFrame:
    """Specs with the value of every storage-key entry of spark_conf replaced by '***'.

    Keys, positions, repeats and all other entries and columns are unchanged; a null value
    stays null and null or empty lists stay as they are.
    """

    def mask(entry):
        masked = F.struct(
            entry["key"].alias("key"),
            F.when(_is_secret_key(entry["key"]) & entry["value"].isNotNull(), F.lit(MASK))
            .otherwise(entry["value"])
            .alias("value"),
        )
        return F.when(entry.isNull(), entry).otherwise(masked)

    return specs.withColumn("spark_conf", F.transform("spark_conf", mask))


def spec_storage_uris(specs: DataFrame) -> DataFrame:
    """Every object-store address in a spec's main file, arguments and Spark settings, split into parts.

    The three sources are gathered into one list of (source, position, value) per spec and
    exploded once, so the specs are scanned a single time.
    """

    def entry(source: str, position, value):
        return F.struct(F.lit(source).alias("source"), position.cast("int").alias("position"), value.alias("value"))

    values = F.concat(
        F.array(entry("main_application_file", F.lit(0), F.col("main_application_file"))),
        F.coalesce(F.transform("arguments", lambda v, i: entry("arguments", i, v)), F.array()),
        F.coalesce(F.transform("spark_conf", lambda e, i: entry("spark_conf", i, e["value"])), F.array()),
    )
    exploded = specs.select("app_uid", F.explode(values).alias("v")).select("app_uid", "v.*")
    parsed = exploded.withColumn("_uri", storage_uri_parts("value")).where(F.col("_uri").isNotNull())
    return parsed.select(
        "app_uid", "source", "position",
        "_uri.scheme", "_uri.container", "_uri.account", "_uri.host", "_uri.path",
    )


def spec_name_violations(specs: DataFrame) -> DataFrame:
    """Specs whose application name the cluster would reject, with the first reason that applies."""
    judged = specs.select("app_uid", "namespace", "name", name_violation("name").alias("reason"))
    return judged.where(F.col("reason").isNotNull())


def spec_version_mismatch(specs: DataFrame) -> DataFrame:
    """Specs whose image tag names a Spark version other than the declared spark_version."""
    versions = specs.where(F.col("image").isNotNull()).select(
        "app_uid", "image", image_version("image").alias("image_version"), "spark_version"
    )
    differs = F.col("spark_version").isNull() | (F.col("spark_version") != F.col("image_version"))
    return versions.where(F.col("image_version").isNotNull() & differs)


def spec_changes(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Submissions whose image or spark_version differs from the previous submission of the same application.

    Submissions of one (namespace, name) are ordered by (submitted_at, app_uid); each one's
    predecessor comes from the skew-safe ordered scan, so a name resubmitted thousands of
    times is not one task. Both runs' current verdicts are attached (no status: pending),
    which shows whether an upgrade broke a job that used to succeed.
    """
    submissions = specs.select("namespace", "name", "app_uid", "submitted_at", "image", "spark_version")
    scanned = prefix_aggregate(
        submissions,
        keys=["namespace", "name"],
        order=[F.col("submitted_at").asc(), F.col("app_uid").asc()],
        value=F.struct("submitted_at", "app_uid", "image", "spark_version"),
        how="max",
        inclusive=False,
        out="previous",
    )
    same = F.col("previous.image").eqNullSafe(F.col("image")) & F.col("previous.spark_version").eqNullSafe(
        F.col("spark_version")
    )
    changed = scanned.where(F.col("previous").isNotNull() & ~same)
    states = current_state_per_instance(status)
    now = states.select("app_uid", verdict("state").alias("verdict"))
    before = states.select(F.col("app_uid").alias("previous_app_uid"), verdict("state").alias("previous_verdict"))
    joined = changed.withColumn("previous_app_uid", F.col("previous.app_uid")).join(now, "app_uid", "left").join(
        before, "previous_app_uid", "left"
    )
    return joined.select(
        "namespace",
        "name",
        "app_uid",
        "submitted_at",
        "previous_app_uid",
        F.col("previous.image").alias("previous_image"),
        "image",
        F.col("previous.spark_version").alias("previous_spark_version"),
        "spark_version",
        F.coalesce(F.col("previous_verdict"), F.lit("pending")).alias("previous_verdict"),
        F.coalesce(F.col("verdict"), F.lit("pending")).alias("verdict"),
    )


# ---- jobs over a folder of tables -------------------------------------------------------


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "app_specs")


def _status(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "app_status")


def outcome_by_image_job(spark: SparkSession, root: str) -> DataFrame:
    return outcome_by_image(_specs(spark, root), _status(spark, root))


def restart_budget_check_job(spark: SparkSession, root: str) -> DataFrame:
    return restart_budget_check(_specs(spark, root), _status(spark, root))


def reused_app_names_job(spark: SparkSession, root: str) -> DataFrame:
    return reused_app_names(_specs(spark, root))


def spec_resource_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return spec_resource_requests(_specs(spark, root))


def spec_inline_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    return spec_inline_secrets(_specs(spark, root))


def redact_spec_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Redact the specs and store them as a Parquet table; return the stored table."""
    target = work_dir(spark, "specs-redacted")
    redact_spec_secrets(_specs(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def spec_storage_uris_job(spark: SparkSession, root: str) -> DataFrame:
    return spec_storage_uris(_specs(spark, root))


def spec_name_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return spec_name_violations(_specs(spark, root))


def spec_version_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return spec_version_mismatch(_specs(spark, root))


def spec_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return spec_changes(_specs(spark, root), _status(spark, root))


# ---- results stated in SQL (DuckDB, over the tables registered as views) ---------------
# Independent statements of what each job returns, used by the tests to check the jobs.

_INSTANCE_STATE = """
SELECT app_uid, state FROM (
  SELECT *, row_number() OVER (PARTITION BY app_uid ORDER BY observed_at DESC, seq DESC) AS rn
  FROM app_status WHERE app_uid IS NOT NULL) WHERE rn = 1
"""

OUTCOME_BY_IMAGE_SQL = f"""
WITH judged AS (
  SELECT s.image, s.spark_version,
         CASE WHEN i.state = 'COMPLETED' THEN 'succeeded'
              WHEN i.state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED') THEN 'failed'
              ELSE 'pending' END AS verdict
  FROM app_specs s LEFT JOIN ({_INSTANCE_STATE}) i ON i.app_uid = s.app_uid)
SELECT image, spark_version, count(*) AS runs,
       count(*) FILTER (WHERE verdict = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE verdict = 'failed') AS failed,
       count(*) FILTER (WHERE verdict = 'pending') AS pending
FROM judged GROUP BY image, spark_version
"""

RESTART_BUDGET_CHECK_SQL = """
WITH attempts AS (
  SELECT app_uid, max(execution_attempts) AS attempts FROM app_status
  WHERE app_uid IS NOT NULL GROUP BY app_uid),
budget AS (
  SELECT s.app_uid, greatest(coalesce(a.attempts - 1, 0), 0)::INTEGER AS retries_used,
         (CASE WHEN s.restart_policy.type = 'OnFailure' THEN s.restart_policy.on_failure_retries
               WHEN s.restart_policy.type = 'Never' THEN 0 END)::INTEGER AS allowed_retries
  FROM app_specs s LEFT JOIN attempts a ON a.app_uid = s.app_uid)
SELECT app_uid, retries_used, allowed_retries, retries_used > allowed_retries AS over_budget FROM budget
"""

REUSED_APP_NAMES_SQL = """
SELECT namespace, name, count(*) AS submissions, min(submitted_at) AS first_submitted,
       max(submitted_at) AS last_submitted
FROM app_specs GROUP BY namespace, name HAVING count(*) > 1
"""

_MIB = """(CASE WHEN regexp_full_match(lower(regexp_replace({m}, '^\\s+|\\s+$', '', 'g')), '[0-9]+(([kmgt])b?)?')
  THEN CAST(regexp_extract(lower(regexp_replace({m}, '^\\s+|\\s+$', '', 'g')), '^[0-9]+') AS DOUBLE)
       * CASE regexp_extract(lower(regexp_replace({m}, '^\\s+|\\s+$', '', 'g')), '[0-9]+([kmgt])', 1)
           WHEN 'k' THEN 1.0 / 1024 WHEN 'g' THEN 1024.0 WHEN 't' THEN 1048576.0 ELSE 1.0 END END)"""

SPEC_RESOURCE_REQUESTS_SQL = f"""
SELECT app_uid,
       {_MIB.format(m="driver.memory")} AS driver_memory_mib,
       {_MIB.format(m="executor.memory")} AS executor_memory_mib,
       driver.cores::BIGINT + executor.cores::BIGINT * executor.instances::BIGINT AS total_cores,
       {_MIB.format(m="driver.memory")} + {_MIB.format(m="executor.memory")} * executor.instances AS total_memory_mib
FROM app_specs
"""

SPEC_INLINE_SECRETS_SQL = """
WITH entries AS (SELECT app_uid, namespace, name, unnest(spark_conf) AS e FROM app_specs)
SELECT DISTINCT app_uid, e.key AS conf_key, namespace, name,
       substr(e.key, strpos(e.key, 'fs.azure.account.key.') + 21,
              greatest(length(e.key) - 22 - (strpos(e.key, 'fs.azure.account.key.') + 21) + 1, 0)) AS account
FROM entries
WHERE contains(e.key, 'fs.azure.account.key.') AND ends_with(e.key, '.blob.core.windows.net')
  AND e.value IS NOT NULL AND e.value <> ''
"""

REDACT_SPEC_SECRETS_SQL = """
SELECT * REPLACE (
  list_transform(spark_conf, lambda e: CASE WHEN e IS NULL THEN NULL
    ELSE {'key': e.key, 'value': CASE WHEN contains(e.key, 'fs.azure.account.key.') AND e.value IS NOT NULL
                                      THEN '***' ELSE e.value END} END) AS spark_conf)
FROM app_specs
"""

_URI = "'^(wasb|wasbs|abfs|abfss)://([^/@.]+)@([^/@.]+)\\.([^/]*)(/(.*))?$'"

SPEC_STORAGE_URIS_SQL = f"""
WITH v AS (
  SELECT app_uid, 'main_application_file' AS source, 0 AS position, main_application_file AS value FROM app_specs
  UNION ALL
  SELECT app_uid, 'arguments', i - 1, arguments[i] FROM app_specs, range(1, len(arguments) + 1) r(i)
  UNION ALL
  SELECT app_uid, 'spark_conf', i - 1, spark_conf[i].value FROM app_specs, range(1, len(spark_conf) + 1) r(i))
SELECT app_uid, source, position::INTEGER AS position,
       regexp_extract(value, {_URI}, 1, 's') AS scheme,
       regexp_extract(value, {_URI}, 2, 's') AS container,
       regexp_extract(value, {_URI}, 3, 's') AS account,
       regexp_extract(value, {_URI}, 4, 's') AS host,
       regexp_extract(value, {_URI}, 6, 's') AS path
FROM v WHERE regexp_full_match(value, {_URI}, 's')
"""

SPEC_NAME_VIOLATIONS_SQL = """
SELECT app_uid, namespace, name,
       CASE WHEN contains(name, '_') THEN 'underscore' WHEN length(name) > 63 THEN 'too_long' ELSE 'invalid' END AS reason
FROM app_specs
WHERE NOT (regexp_full_match(name, '[a-z0-9]([a-z0-9-]*[a-z0-9])?') AND length(name) <= 63)
"""

SPEC_VERSION_MISMATCH_SQL = """
WITH v AS (
  SELECT app_uid, image, spark_version,
         regexp_extract(regexp_extract(image, ':([^:/]*)$', 1), '^([0-9]+\\.[0-9]+\\.[0-9]+)', 1) AS image_version
  FROM app_specs WHERE image IS NOT NULL)
SELECT app_uid, image, image_version, spark_version FROM v
WHERE image_version <> '' AND (spark_version IS NULL OR spark_version <> image_version)
"""

SPEC_CHANGES_SQL = f"""
WITH ordered AS (
  SELECT namespace, name, app_uid, submitted_at, image, spark_version,
         lag(app_uid) OVER w AS previous_app_uid, lag(image) OVER w AS previous_image,
         lag(spark_version) OVER w AS previous_spark_version, row_number() OVER w AS position
  FROM app_specs WINDOW w AS (PARTITION BY namespace, name ORDER BY submitted_at, app_uid)),
verdicts AS (
  SELECT app_uid, CASE WHEN state = 'COMPLETED' THEN 'succeeded'
                       WHEN state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED') THEN 'failed'
                       ELSE 'pending' END AS verdict
  FROM ({_INSTANCE_STATE}))
SELECT o.namespace, o.name, o.app_uid, o.submitted_at, o.previous_app_uid, o.previous_image, o.image,
       o.previous_spark_version, o.spark_version,
       coalesce(b.verdict, 'pending') AS previous_verdict, coalesce(a.verdict, 'pending') AS verdict
FROM ordered o
LEFT JOIN verdicts a ON a.app_uid = o.app_uid
LEFT JOIN verdicts b ON b.app_uid = o.previous_app_uid
WHERE o.position > 1
  AND (o.previous_image IS DISTINCT FROM o.image OR o.previous_spark_version IS DISTINCT FROM o.spark_version)
"""
