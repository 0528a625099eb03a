"""How much of the cluster the submitted applications use, waste in failures, and ask for in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.states import FAILED_STATES
from lakeshift.functions.times import utc_hour
from lakeshift.plans.specs import SPEC_RESOURCE_REQUESTS_SQL, spec_resource_requests
from lakeshift.session import load_table


def peak_cluster_demand(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Per namespace and hour: the most runs, cores and memory in use at one instant, and the core-hours.

    A submission runs from its first to its last 'RUNNING' observation, both included. Unknown
    requests count as 0. The three peaks may lie at different instants.

    Starts and ends are summed per instant before they are put in order. Observations are stamped in
    whole seconds, so the running totals of one hour cover some thousand rows however many
    applications run in it.
    """
    spans = status.where("state = 'RUNNING' AND app_uid IS NOT NULL").groupBy("app_uid").agg(
        F.min("observed_at").alias("first"), F.max("observed_at").alias("last")
    )
    requests = spec_resource_requests(specs, "namespace").select(
        "app_uid", "namespace", F.coalesce("total_cores", F.lit(0).cast("bigint")).alias("cores"),
        F.coalesce("total_memory_mib", F.lit(0.0)).alias("memory"),
    ).distinct()
    an_hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(utc_hour("first"), utc_hour("last"), an_hour)
    parts = requests.join(spans, "app_uid").select("*", F.explode(hours).alias("hour"))

    next_hour = F.col("hour") + an_hour
    begin, end = F.greatest("first", "hour"), F.least(F.col("last"), next_hour)
    core_hours = F.col("cores") * (F.unix_micros(end) - F.unix_micros(begin)) / F.lit(3.6e9)
    one = F.lit(1).cast("bigint")
    starts = F.struct(
        begin.alias("at"), F.lit(False).alias("ends"), one.alias("runs"), F.col("cores"), F.col("memory"), core_hours.alias("core_hours")
    )
    # A run that goes on into the next hour does not end in this one.
    ends = F.struct(
        F.when(F.col("last") < next_hour, F.col("last")).alias("at"), F.lit(True).alias("ends"), (-one).alias("runs"),
        (-F.col("cores")).alias("cores"), (-F.col("memory")).alias("memory"), F.lit(0.0).alias("core_hours"),
    )
    changes = (
        parts.select("namespace", "hour", F.inline(F.array(starts, ends))).where("at IS NOT NULL")
        .groupBy("namespace", "hour", "at", "ends").agg(*(F.sum(c).alias(c) for c in ("runs", "cores", "memory", "core_hours")))
    )
    # At one instant starts come before ends: a run still counts at its last observation.
    so_far = Window.partitionBy("namespace", "hour").orderBy("at", "ends").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("namespace", "hour", "core_hours", *(F.sum(c).over(so_far).alias(c) for c in ("runs", "cores", "memory")))
    return totals.groupBy("namespace", "hour").agg(
        F.max("runs").alias("peak_runs"), F.max("cores").alias("peak_cores"), F.max("memory").alias("peak_memory_mib"),
        F.sum("core_hours").alias("core_hours"),
    )


def memory_kill_rates(specs: DataFrame, exits: DataFrame) -> DataFrame:
    """Per workflow, role and requested memory: containers and runs, and how many were killed for lack of memory.

    A repeated exit record counts once. Sizes written differently ('2g', '2048M') are one; a missing or
    unreadable request is a null size of its own. Containers are counted for each run before the specs
    are joined, so a workflow with very many containers is no burden for one task.
    """
    killed = F.coalesce(F.col("reason") == "OOMKilled", F.lit(False))
    containers = exits.where(F.col("role").isin("driver", "executor")).groupBy("exit_id").agg(
        F.max(F.struct("app_uid", "role", killed.alias("killed"))).alias("exit")
    )
    runs = containers.groupBy("exit.app_uid", "exit.role").agg(
        F.count(F.lit(1)).alias("containers"), F.count_if("exit.killed").alias("killed_containers")
    )
    requests = spec_resource_requests(specs, "namespace", "dag_id")
    size = F.when(F.col("role") == "driver", F.col("driver_memory_mib")).otherwise(F.col("executor_memory_mib"))
    return runs.join(requests, "app_uid").groupBy("namespace", "dag_id", "role", size.alias("memory_mib")).agg(
        F.sum("containers").alias("containers"), F.sum("killed_containers").alias("killed_containers"),
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("killed_containers") > 0).alias("killed_runs"),
    )


def wasted_core_hours(specs: DataFrame, status: DataFrame) -> DataFrame:
    """Per workflow and error: failed attempts, the runs they belong to, and the core-hours they used up.

    An attempt fails if any observation says so; its error is the first line of the latest of these. It used
    its run's requested cores from its first to its last 'RUNNING' observation. Unknown requests count as 0,
    repeated and late deliveries change nothing, and a later success of the run does not matter.
    """
    running = F.when(F.col("state") == "RUNNING", F.col("observed_at"))
    failure = F.when(F.col("state").isin(*FAILED_STATES), F.struct("observed_at", "seq", "error_message"))
    attempts = status.where("app_uid IS NOT NULL AND execution_attempts IS NOT NULL").groupBy("app_uid", "execution_attempts").agg(
        F.max(failure).alias("failure"), F.min(running).alias("first"), F.max(running).alias("last")
    ).where("failure IS NOT NULL")
    hours = F.coalesce((F.unix_micros("last") - F.unix_micros("first")) / F.lit(3.6e9), F.lit(0.0))
    error = F.regexp_extract("failure.error_message", r"^([^\r\n]*)", 1)
    runs = attempts.groupBy("app_uid", error.alias("error")).agg(F.count(F.lit(1)).alias("attempts"), F.sum(hours).alias("hours"))
    requests = spec_resource_requests(specs, "namespace", "dag_id")
    return runs.join(requests, "app_uid").groupBy("namespace", "dag_id", "error").agg(
        F.sum("attempts").alias("failed_attempts"), F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("hours") * F.coalesce("total_cores", F.lit(0))).alias("core_hours"),
    )


def memory_kill_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return memory_kill_rates(load_table(spark, root, "app_specs"), load_table(spark, root, "container_exits"))


def wasted_core_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return wasted_core_hours(load_table(spark, root, "app_specs"), load_table(spark, root, "app_status"))


def peak_cluster_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_cluster_demand(load_table(spark, root, "app_specs"), load_table(spark, root, "app_status"))


# The same result in DuckDB's SQL: at every start, all runs under way are added up.
PEAK_CLUSTER_DEMAND_SQL = f"""
WITH runs AS (
  SELECT app_uid, min(observed_at) AS first, max(observed_at) AS last
  FROM app_status WHERE state = 'RUNNING' GROUP BY app_uid
), requests AS (
  SELECT DISTINCT s.app_uid, s.namespace, coalesce(r.total_cores, 0) AS cores, coalesce(r.total_memory_mib, 0) AS memory
  FROM app_specs s JOIN ({SPEC_RESOURCE_REQUESTS_SQL}) r USING (app_uid)
), hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', first), last, INTERVAL 1 HOUR)) AS hour FROM requests JOIN runs USING (app_uid)
), parts AS (
  SELECT *, greatest(first, hour) AS start FROM hours
), instants AS (
  SELECT p.namespace, p.hour, p.start, count(*) AS runs, sum(q.cores) AS cores, sum(q.memory) AS memory
  FROM (SELECT DISTINCT namespace, hour, start FROM parts) p
  JOIN parts q ON q.namespace = p.namespace AND q.hour = p.hour AND q.start <= p.start AND q.last >= p.start
  GROUP BY ALL
), used AS (
  SELECT namespace, hour, sum(cores * epoch(least(last, hour + INTERVAL 1 HOUR) - start) / 3600.0) AS core_hours
  FROM parts GROUP BY ALL
)
SELECT namespace, hour, max(runs)::BIGINT AS peak_runs, max(cores)::BIGINT AS peak_cores, max(memory)::DOUBLE AS peak_memory_mib,
       any_value(core_hours)::DOUBLE AS core_hours
FROM instants JOIN used USING (namespace, hour) GROUP BY namespace, hour
"""

MEMORY_KILL_RATES_SQL = f"""
SELECT s.namespace, s.dag_id, e.role, CASE e.role WHEN 'driver' THEN r.driver_memory_mib ELSE r.executor_memory_mib END AS memory_mib,
       count(*) AS containers, count(*) FILTER (WHERE e.reason = 'OOMKilled') AS killed_containers,
       count(DISTINCT e.app_uid) AS runs, count(DISTINCT e.app_uid) FILTER (WHERE e.reason = 'OOMKilled') AS killed_runs
FROM (SELECT DISTINCT exit_id, app_uid, role, reason FROM container_exits WHERE role IN ('driver', 'executor')) e
JOIN app_specs s USING (app_uid) JOIN ({SPEC_RESOURCE_REQUESTS_SQL}) r USING (app_uid)
GROUP BY ALL
"""

WASTED_CORE_HOURS_SQL = f"""
WITH rows_once AS (
  SELECT DISTINCT seq, app_uid, execution_attempts, state, observed_at, error_message FROM app_status WHERE execution_attempts IS NOT NULL
), failures AS (
  SELECT app_uid, execution_attempts, regexp_extract(error_message, '^[^\\r\\n]*') AS error FROM rows_once
  WHERE state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED')
  QUALIFY row_number() OVER (PARTITION BY app_uid, execution_attempts ORDER BY observed_at DESC, seq DESC) = 1
), spans AS (
  SELECT app_uid, execution_attempts, epoch(max(observed_at) - min(observed_at)) / 3600.0 AS hours FROM rows_once
  WHERE state = 'RUNNING' GROUP BY ALL
)
SELECT s.namespace, s.dag_id, f.error, count(*) AS failed_attempts, count(DISTINCT f.app_uid) AS runs,
       sum(coalesce(p.hours, 0) * coalesce(r.total_cores, 0))::DOUBLE AS core_hours
FROM failures f JOIN app_specs s USING (app_uid) JOIN ({SPEC_RESOURCE_REQUESTS_SQL}) r USING (app_uid)
LEFT JOIN spans p ON p.app_uid = f.app_uid AND p.execution_attempts = f.execution_attempts
GROUP BY s.namespace, s.dag_id, f.error
"""
