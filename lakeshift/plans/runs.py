"""Jobs over the table of polled application status observations.

Input table `app_status(namespace, name, observed_at, seq, state, app_uid, execution_attempts,
submission_attempts, error_message, received_at)`. An application is a distinct
(namespace, name), compared as exact text; an application instance is a distinct app_uid.
The current observation of either is the one with the greatest (observed_at, seq): arrival time
(received_at) never decides. Rows delivered twice are exact copies sharing their seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.functions.states import SUCCEEDED_STATE, invalid_state_reason, verdict
from lakeshift.operators.basic import count_rows
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.ordered import prefix_aggregate
from lakeshift.session import load_table, work_dir

APP_KEY = ("namespace", "name")
LATEST_ORDER = ("observed_at", "seq")
# Seconds without news after which a pending application counts as stuck (the sensor timeout).
STUCK_AFTER_SECONDS = 3600


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def attribute_status_rows(specs: DataFrame, status: DataFrame) -> DataFrame:
    """The submission behind every observation that came without its id, with a null id where there is none.

    Returns seq, namespace, name, observed_at, app_uid and submitted_at, once per seq. A submission belongs to
    the application that its spec names, and to those that observations with its id name, as these may be
    spelled otherwise. The latest one submitted by the time of the observation is taken.
    """
    submissions = specs.where("app_uid IS NOT NULL AND submitted_at IS NOT NULL")
    columns = ["namespace", "name", "app_uid", "submitted_at"]
    seen = status.where("app_uid IS NOT NULL").select("namespace", "name", "app_uid").distinct()
    seen = seen.join(submissions.select("app_uid", "submitted_at").distinct(), "app_uid")
    belonging = submissions.select(columns).unionByName(seen.select(columns)).where("namespace IS NOT NULL AND name IS NOT NULL").distinct()
    submitted = belonging.select("namespace", "name", F.col("submitted_at").alias("_t"), F.struct("submitted_at", "app_uid").alias("_submission"))
    unknown = status.where("app_uid IS NULL").dropDuplicates(["seq"]).select("seq", "namespace", "name", F.col("observed_at").alias("_t"))
    both = submitted.unionByName(unknown.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    order = [F.col("_t"), F.col("_asks").asc_nulls_first()]
    found = prefix_aggregate(both, APP_KEY, order, F.col("_submission"), "max", out="found").where("_asks")
    return found.select("seq", "namespace", "name", F.col("_t").alias("observed_at"), "found.app_uid", "found.submitted_at")


def fill_status_ids(status: DataFrame, attributed: DataFrame) -> DataFrame:
    """The status table with the ids that `attribute_status_rows` found filled in; only rows without an id are joined."""
    unknown = status.where("app_uid IS NULL").drop("app_uid").join(attributed.select("seq", "app_uid"), "seq", "left")
    return status.where("app_uid IS NOT NULL").unionByName(unknown.select(status.columns))


def latest_app_state(status: DataFrame) -> DataFrame:
    """Latest observation of every application: state, observed_at, seq, app_uid."""
    latest = latest_per_key(status, APP_KEY, LATEST_ORDER, ["state", "app_uid"])
    return latest.select("namespace", "name", "state", "observed_at", "seq", "app_uid")


def classify_app_runs(status: DataFrame) -> DataFrame:
    """Current state and verdict ('succeeded', 'failed', 'pending') of every application."""
    latest = latest_per_key(status, APP_KEY, LATEST_ORDER, ["state"])
    return latest.select("namespace", "name", "state", verdict("state").alias("verdict"))


def classify_runs_per_instance(status: DataFrame) -> DataFrame:
    """Current state and verdict of every application instance (non-null app_uid)."""
    known = status.where(F.col("app_uid").isNotNull())
    latest = latest_per_key(known, ["app_uid"], LATEST_ORDER, ["state"])
    return latest.select("app_uid", "state", verdict("state").alias("verdict"))


def run_verdict_summary(status: DataFrame) -> DataFrame:
    """Number of applications per namespace and current verdict."""
    runs = classify_app_runs(status)
    return runs.groupBy("namespace", "verdict").agg(F.count(F.lit(1)).alias("apps"))


def stuck_runs(status: DataFrame, stuck_after_seconds: int = STUCK_AFTER_SECONDS) -> DataFrame:
    """Pending applications last seen more than `stuck_after_seconds` before the newest observation.

    The newest observation time is a scalar subquery that Spark evaluates once and inlines
    into the filter.
    """
    latest = latest_per_key(status, APP_KEY, LATEST_ORDER, ["state"])
    newest = status.agg(F.max("observed_at")).scalar()
    cutoff = F.timestamp_add("SECOND", F.lit(-stuck_after_seconds), newest)
    pending = latest.where(verdict("state") == F.lit("pending"))
    return pending.where(F.col("observed_at") < cutoff).select(
        "namespace", "name", "state", F.col("observed_at").alias("last_seen")
    )


def time_to_completion(status: DataFrame) -> DataFrame:
    """Per instance: first observation, first exactly-'COMPLETED' observation, seconds between."""
    known = status.where(F.col("app_uid").isNotNull())
    per_instance = known.groupBy("app_uid").agg(
        F.min("observed_at").alias("first_seen"),
        F.min(F.when(F.col("state") == F.lit(SUCCEEDED_STATE), F.col("observed_at"))).alias("completed_at"),
    )
    return per_instance.withColumn("seconds", _seconds_between(F.col("completed_at"), F.col("first_seen")))


def approx_completion_quantiles(status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per namespace: completed instances, and estimated median and 95th percentile seconds to completion.

    The estimates come from a mergeable quantile sketch (`percentile_approx`) whose rank error
    is at most 1/accuracy of the count, and are values that occur in the data.
    """
    known = status.where(F.col("app_uid").isNotNull())
    per_instance = known.groupBy("app_uid").agg(
        F.max("namespace").alias("namespace"),
        F.min("observed_at").alias("first_seen"),
        F.min(F.when(F.col("state") == F.lit(SUCCEEDED_STATE), F.col("observed_at"))).alias("completed_at"),
    )
    completed = per_instance.where(F.col("completed_at").isNotNull()).withColumn(
        "seconds", _seconds_between(F.col("completed_at"), F.col("first_seen"))
    )
    quantiles = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return completed.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("completed"), quantiles.alias("_q")
    ).select(
        "namespace",
        "completed",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p95_seconds"),
    )


def approx_distinct_apps(status: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per namespace: estimated distinct application names (HyperLogLog++) and exact row count."""
    return status.groupBy("namespace").agg(
        F.approx_count_distinct("name", relative_error).cast("double").alias("apps"),
        F.count(F.lit(1)).alias("observations"),
    )


def failure_reasons(status: DataFrame) -> DataFrame:
    """Failure reasons (first line of error_message) with observation and application counts."""
    errors = status.where(F.col("error_message").isNotNull()).select(
        "seq", "namespace", "name", F.regexp_extract("error_message", r"^[^\n]*", 0).alias("reason")
    ).dropDuplicates(["seq"])
    return errors.groupBy("reason").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("namespace", "name").alias("apps"),
    )


def dedupe_status_rows(status: DataFrame) -> DataFrame:
    """Each distinct observation once; rows differing in any column are all kept.

    Copies collapse in a map-side partial aggregation before the shuffle.
    """
    return status.distinct()


def validate_status_rows(status: DataFrame) -> DataFrame:
    """Every row with `reason`: null when its state is known, else why it is quarantined."""
    return status.withColumn("reason", invalid_state_reason("state"))


def split_status_rows(status: DataFrame, target: str) -> tuple[str, str]:
    """Write valid rows to `target`/table=clean and quarantined rows (with reason) to table=quarantine.

    One pass over the input writes both tables. Returns the two table paths.
    """
    judged = validate_status_rows(status).withColumn(
        "table", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    judged.write.mode("overwrite").partitionBy("table").parquet(target)
    return f"{target}/table=clean", f"{target}/table=quarantine"


def read_split_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one of the tables of `split_status_rows`; one that got no rows is empty."""
    target, _, table = path.rpartition("/table=")
    return spark.read.schema(schema.add("table", "string")).parquet(target).where(F.col("table") == table).drop("table")


def late_status_rows(status: DataFrame) -> DataFrame:
    """Observations that arrived after a newer observation of the same application.

    An observation is late when some observation with a greater (observed_at, seq) arrived
    strictly earlier, i.e. when the earliest arrival among all newer observations precedes its
    own arrival. That earliest arrival is a running minimum over the history in descending
    (observed_at, seq) order, computed by the skew-safe ordered scan.
    """
    distinct = status.select("namespace", "name", "seq", "observed_at", "received_at").distinct()
    scanned = prefix_aggregate(
        distinct,
        keys=list(APP_KEY),
        order=[F.col("observed_at").desc(), F.col("seq").desc()],
        value=F.col("received_at"),
        how="min",
        inclusive=False,
        out="earliest_newer_arrival",
    )
    late = scanned.where(F.col("earliest_newer_arrival") < F.col("received_at"))
    return late.select(
        "seq",
        "namespace",
        "name",
        "observed_at",
        "received_at",
        _seconds_between(F.col("received_at"), F.col("observed_at")).alias("lag_seconds"),
    )


def state_intervals(status: DataFrame) -> DataFrame:
    """Each instance's history collapsed into maximal runs of one state.

    Two ordered scans over (app_uid; observed_at, seq): the first finds each observation's
    predecessor, marking where the state changes (null equals null); the second gives every
    observation the most recent change point, which identifies its run. Runs then reduce with
    a partially aggregated group-by.
    """
    distinct = (
        status.where(F.col("app_uid").isNotNull())
        .select("app_uid", "seq", "observed_at", "state")
        .distinct()
    )
    order = [F.col("observed_at").asc(), F.col("seq").asc()]
    with_prev = prefix_aggregate(
        distinct,
        keys=["app_uid"],
        order=order,
        value=F.struct("observed_at", "seq", "state"),
        how="max",
        inclusive=False,
        out="previous",
    )
    starts = with_prev.withColumn(
        "run_start",
        F.when(
            F.col("previous").isNull() | ~F.col("previous.state").eqNullSafe(F.col("state")),
            F.struct("observed_at", "seq"),
        ),
    ).drop("previous")
    with_run = prefix_aggregate(
        starts,
        keys=["app_uid"],
        order=order,
        value=F.col("run_start"),
        how="max",
        inclusive=True,
        out="run",
    )
    return with_run.groupBy("app_uid", "run").agg(
        F.max("state").alias("state"),
        F.max("observed_at").alias("ended_at"),
        F.count(F.lit(1)).alias("observations"),
    ).select(
        "app_uid",
        F.col("run.seq").alias("first_seq"),
        "state",
        F.col("run.observed_at").alias("started_at"),
        "ended_at",
        "observations",
    )


def state_dwell_times(status: DataFrame) -> DataFrame:
    """Per (namespace, state): runs of that state and the mean and longest seconds each lasted.

    A run is a maximal stretch of one state in an instance's history (see `state_intervals`);
    it lasts from its first to its last observation. The namespace of an instance is that of
    its rows. Shows which phases are slow, such as long stretches in SUBMITTED.
    """
    runs_of_states = state_intervals(status)
    namespaces = status.where(F.col("app_uid").isNotNull()).groupBy("app_uid").agg(
        F.max("namespace").alias("namespace")
    )
    lasted = _seconds_between(F.col("ended_at"), F.col("started_at"))
    return runs_of_states.join(namespaces, "app_uid").groupBy("namespace", "state").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(lasted).alias("avg_seconds"),
        F.max(lasted).alias("max_seconds"),
    )


def queue_wait_time(status: DataFrame) -> DataFrame:
    """Per instance: first 'SUBMITTED' and first 'RUNNING' observation, and seconds waited between.

    Shows how long submitted applications wait for the cluster to start them. Only instances
    observed in both states, with the first run at or after the first submission, get a row;
    states compare as exact text. One partially aggregated group-by per instance.
    """
    known = status.where(F.col("app_uid").isNotNull())
    firsts = known.groupBy("app_uid").agg(
        F.max("namespace").alias("namespace"),
        F.min(F.when(F.col("state") == F.lit("SUBMITTED"), F.col("observed_at"))).alias("submitted_at"),
        F.min(F.when(F.col("state") == F.lit("RUNNING"), F.col("observed_at"))).alias("running_at"),
    )
    waited = firsts.where(F.col("running_at") >= F.col("submitted_at"))
    return waited.withColumn("wait_seconds", _seconds_between(F.col("running_at"), F.col("submitted_at")))


# ---- jobs over a folder of tables -------------------------------------------------------


def _status(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "app_status")


def count_status_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the status table, repeated deliveries included."""
    return count_rows(_status(spark, root))


def latest_app_state_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_app_state(_status(spark, root))


def attribute_status_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the status table with the found ids, and return what was found."""
    status = load_table(spark, root, "app_status")
    found = work_dir(spark, "attributed-status-rows")
    attribute_status_rows(load_table(spark, root, "app_specs"), status).write.parquet(found)
    attributed = spark.read.parquet(found)
    fill_status_ids(status, attributed).write.parquet(work_dir(spark, "status-with-ids"))
    return attributed


def classify_app_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_app_runs(_status(spark, root))


def classify_runs_per_instance_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_runs_per_instance(_status(spark, root))


def run_verdict_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return run_verdict_summary(_status(spark, root))


def stuck_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return stuck_runs(_status(spark, root))


def time_to_completion_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_completion(_status(spark, root))


def approx_completion_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_completion_quantiles(_status(spark, root))


def approx_distinct_apps_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_apps(_status(spark, root))


def failure_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_reasons(_status(spark, root))


def dedupe_status_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_status_rows(_status(spark, root))


def validate_status_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the status table into clean and quarantine tables; return the quarantine table, empty if all rows are valid."""
    status = _status(spark, root)
    _, quarantine = split_status_rows(status, work_dir(spark, "validated-status"))
    return read_split_table(spark, quarantine, validate_status_rows(status).schema)


def late_status_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_status_rows(_status(spark, root))


def state_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return state_intervals(_status(spark, root))


def queue_wait_time_job(spark: SparkSession, root: str) -> DataFrame:
    return queue_wait_time(_status(spark, root))


def state_dwell_times_job(spark: SparkSession, root: str) -> DataFrame:
    return state_dwell_times(_status(spark, root))


# ---- results stated in SQL (DuckDB, over the tables registered as views) ---------------
# Independent statements of what each job returns, used by the tests to check the jobs.

_LATEST_APP_ROWS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY namespace, name ORDER BY observed_at DESC, seq DESC) AS rn
  FROM app_status) WHERE rn = 1
"""

_VERDICT_CASE = """CASE WHEN state = 'COMPLETED' THEN 'succeeded'
     WHEN state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED') THEN 'failed'
     ELSE 'pending' END"""

COUNT_STATUS_ROWS_SQL = "SELECT count(*) AS total_rows FROM app_status"

LATEST_APP_STATE_SQL = f"""
SELECT namespace, name, state, observed_at, seq, app_uid FROM ({_LATEST_APP_ROWS})
"""

CLASSIFY_APP_RUNS_SQL = f"""
SELECT namespace, name, state, {_VERDICT_CASE} AS verdict FROM ({_LATEST_APP_ROWS})
"""

CLASSIFY_RUNS_PER_INSTANCE_SQL = f"""
SELECT app_uid, state, {_VERDICT_CASE} AS verdict FROM (
  SELECT *, row_number() OVER (PARTITION BY app_uid ORDER BY observed_at DESC, seq DESC) AS rn
  FROM app_status WHERE app_uid IS NOT NULL) WHERE rn = 1
"""

RUN_VERDICT_SUMMARY_SQL = f"""
SELECT namespace, verdict, count(*) AS apps FROM ({CLASSIFY_APP_RUNS_SQL}) GROUP BY namespace, verdict
"""

STUCK_RUNS_SQL = f"""
SELECT namespace, name, state, observed_at AS last_seen FROM ({_LATEST_APP_ROWS})
WHERE {_VERDICT_CASE} = 'pending'
  AND observed_at < (SELECT max(observed_at) FROM app_status) - INTERVAL 3600 SECOND
"""

TIME_TO_COMPLETION_SQL = """
SELECT app_uid, first_seen, completed_at,
       (epoch_us(completed_at) - epoch_us(first_seen)) / 1e6 AS seconds
FROM (SELECT app_uid, min(observed_at) AS first_seen,
             min(observed_at) FILTER (WHERE state = 'COMPLETED') AS completed_at
      FROM app_status WHERE app_uid IS NOT NULL GROUP BY app_uid)
"""

FAILURE_REASONS_SQL = """
WITH errors AS (
  SELECT DISTINCT seq, namespace, name, split_part(error_message, chr(10), 1) AS reason
  FROM app_status WHERE error_message IS NOT NULL)
SELECT reason, count(DISTINCT seq) AS observations, count(DISTINCT (namespace, name)) AS apps
FROM errors GROUP BY reason
"""

DEDUPE_STATUS_ROWS_SQL = "SELECT DISTINCT * FROM app_status"

VALIDATE_STATUS_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN state IS NULL OR state = '' THEN 'missing_state'
                 WHEN state NOT IN ('NEW', 'SUBMITTED', 'RUNNING', 'PENDING', 'COMPLETED', 'FAILED',
                                    'SUBMISSION_FAILED', 'PENDING_RERUN', 'INVALIDATING', 'SUCCEEDING',
                                    'FAILING', 'UNKNOWN') THEN 'unknown_state' END AS reason
  FROM app_status) WHERE reason IS NOT NULL
"""

LATE_STATUS_ROWS_SQL = """
WITH obs AS (SELECT DISTINCT namespace, name, seq, observed_at, received_at FROM app_status)
SELECT a.seq, a.namespace, a.name, a.observed_at, a.received_at,
       (epoch_us(a.received_at) - epoch_us(a.observed_at)) / 1e6 AS lag_seconds
FROM obs a
WHERE EXISTS (SELECT 1 FROM obs b
              WHERE b.namespace = a.namespace AND b.name = a.name
                AND (b.observed_at > a.observed_at OR (b.observed_at = a.observed_at AND b.seq > a.seq))
                AND b.received_at < a.received_at)
"""

STATE_INTERVALS_SQL = """
WITH obs AS (SELECT DISTINCT app_uid, seq, observed_at, state FROM app_status WHERE app_uid IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(state) OVER w IS DISTINCT FROM state THEN 1 ELSE 0 END AS starts
  FROM obs WINDOW w AS (PARTITION BY app_uid ORDER BY observed_at, seq)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY app_uid ORDER BY observed_at, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT app_uid, first(seq ORDER BY observed_at, seq) AS first_seq, first(state) AS state,
       min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS observations
FROM numbered GROUP BY app_uid, run
"""

QUEUE_WAIT_TIME_SQL = """
SELECT app_uid, namespace, submitted_at, running_at,
       (epoch_us(running_at) - epoch_us(submitted_at)) / 1e6 AS wait_seconds
FROM (SELECT app_uid, max(namespace) AS namespace,
             min(observed_at) FILTER (WHERE state = 'SUBMITTED') AS submitted_at,
             min(observed_at) FILTER (WHERE state = 'RUNNING') AS running_at
      FROM app_status WHERE app_uid IS NOT NULL GROUP BY app_uid)
WHERE running_at >= submitted_at
"""

STATE_DWELL_TIMES_SQL = f"""
WITH intervals AS ({STATE_INTERVALS_SQL}),
namespaces AS (SELECT app_uid, max(namespace) AS namespace FROM app_status WHERE app_uid IS NOT NULL GROUP BY app_uid)
SELECT n.namespace, i.state, count(*) AS runs,
       avg((epoch_us(i.ended_at) - epoch_us(i.started_at)) / 1e6) AS avg_seconds,
       max((epoch_us(i.ended_at) - epoch_us(i.started_at)) / 1e6) AS max_seconds
FROM intervals i JOIN namespaces n ON n.app_uid = i.app_uid
GROUP BY n.namespace, i.state
"""

ATTRIBUTE_STATUS_ROWS_SQL = """
WITH belonging AS (
  SELECT namespace, name, app_uid, submitted_at FROM app_specs
  UNION SELECT t.namespace, t.name, s.app_uid, s.submitted_at FROM app_status t JOIN app_specs s USING (app_uid)
), unknown AS (SELECT DISTINCT seq, namespace, name, observed_at FROM app_status WHERE app_uid IS NULL)
SELECT u.*, b.app_uid, b.submitted_at FROM unknown u
LEFT JOIN belonging b ON b.namespace = u.namespace AND b.name = u.name AND b.submitted_at <= u.observed_at
QUALIFY row_number() OVER (PARTITION BY u.seq ORDER BY b.submitted_at DESC NULLS LAST, b.app_uid DESC NULLS LAST) = 1
"""
