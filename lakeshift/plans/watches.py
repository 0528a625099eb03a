"""Sensor watches answered from the status table, for all watches at once.

Input tables: `watches(watch_id, dag_id, task_id, namespace, match_mode, target,
poke_interval_s, timeout_s, started_at)` and `app_status` (see lakeshift.plans.runs).
A watch in mode 'exact' names one application; a watch in mode 'prefix' follows the smallest
application name in its namespace that starts with the target as literal text (case-sensitive;
'_' and '%' are ordinary characters; the empty prefix matches every name).

The smallest name under a prefix is found in one ordered scan (`first_names`). Where all names under a
prefix matter, each name is cut to the lengths that watched prefixes have and joined with them on
(namespace, prefix), so no name is paired with a prefix it does not start with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.states import FAILED_STATES, SUCCEEDED_STATE, verdict
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.ordered import prefix_aggregate
from lakeshift.session import load_table

APP_KEY = ("namespace", "name")
LATEST_ORDER = ("observed_at", "seq")
EXACT = "exact"
PREFIX = "prefix"


def _names(status: DataFrame) -> DataFrame:
    return status.select("namespace", "name").distinct()


def name_prefix_candidates(names: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(namespace, prefix, name, ...) for every name of `names` starting with a prefix of `prefixes`.

    `names` carries namespace and name, `prefixes` carries namespace and prefix; extra columns
    of both are kept.
    """
    prefixes = prefixes.distinct()
    lengths = prefixes.groupBy("namespace").agg(F.collect_set(F.length("prefix")).alias("_lengths"))
    expanded = names.join(lengths, "namespace").withColumn("_length", F.explode("_lengths")).where(F.col("_length") <= F.length("name"))
    expanded = expanded.withColumn("prefix", F.expr("substring(name, 1, _length)")).drop("_length", "_lengths")
    return expanded.join(prefixes, ["namespace", "prefix"], "inner")


def first_names(names: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(namespace, prefix, name): for each distinct prefix the smallest name of its namespace that starts with it, or null.

    All names that start with a prefix follow it directly in order of text. The first name at or above
    the prefix is therefore the answer, or there is none: one ordered scan over names and prefixes together
    finds it, and no name is expanded into its prefixes.
    """
    prefixes = prefixes.select("namespace", "prefix").distinct()
    both = names.select("namespace", F.col("name").alias("text"), "name").unionByName(
        prefixes.withColumnRenamed("prefix", "text"), allowMissingColumns=True
    ).withColumn("is_prefix", F.col("name").isNull())
    # From the greatest text down, a name comes before a prefix equal to it.
    order = [F.col("text").desc(), F.col("is_prefix").asc()]
    above = prefix_aggregate(both, ["namespace"], order, F.col("name"), "min", out="above").where("is_prefix")
    return above.select(
        "namespace", F.col("text").alias("prefix"), F.when(F.startswith("above", "text"), F.col("above")).alias("name")
    )


def match_watch_prefixes(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Per distinct prefix watch: the smallest matching name, its current state, whether it completed."""
    prefixes = watches.where(F.col("match_mode") == F.lit(PREFIX)).select("namespace", F.col("target").alias("prefix"))
    latest = latest_per_key(status, APP_KEY, LATEST_ORDER, ["state"]).select("namespace", "name", "state")
    answered = first_names(_names(status), prefixes).join(latest, ["namespace", "name"], "left")
    return answered.select(
        "namespace",
        "prefix",
        "name",
        "state",
        F.coalesce(F.col("state") == F.lit(SUCCEEDED_STATE), F.lit(False)).alias("is_complete"),
    )


def match_exact_watches(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Per distinct exact watch: current state and decision ('succeeded', 'failed', 'pending', 'not_found')."""
    targets = watches.where(F.col("match_mode") == F.lit(EXACT)).select(
        "namespace", F.col("target").alias("name")
    ).distinct()
    latest = latest_per_key(status, APP_KEY, LATEST_ORDER, ["state"]).select(
        "namespace", "name", "state", F.lit(True).alias("_found")
    )
    answered = targets.join(latest, ["namespace", "name"], "left")
    return answered.select(
        "namespace",
        F.col("name").alias("app_name"),
        "state",
        F.when(F.col("_found").isNull(), F.lit("not_found")).otherwise(verdict("state")).alias("decision"),
    )


def unmatched_watches(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Watches whose target names no application of their namespace at any time."""
    names = _names(status)
    exact = watches.where(F.col("match_mode") == F.lit(EXACT))
    exact_unmatched = exact.join(
        names.withColumnRenamed("name", "target"), ["namespace", "target"], "left_anti"
    )
    prefix = watches.where(F.col("match_mode") == F.lit(PREFIX))
    prefixes = prefix.select("namespace", F.col("target").alias("prefix")).distinct()
    matched_prefixes = first_names(names, prefixes).where("name IS NOT NULL").select(
        "namespace", F.col("prefix").alias("target")
    )
    prefix_unmatched = prefix.join(matched_prefixes, ["namespace", "target"], "left_anti")
    other = watches.where(~F.col("match_mode").isin(EXACT, PREFIX) | F.col("match_mode").isNull())
    columns = ["watch_id", "dag_id", "namespace", "match_mode", "target"]
    return exact_unmatched.select(*columns).unionByName(prefix_unmatched.select(*columns)).unionByName(
        other.select(*columns)
    )


def poll_grid(watches: DataFrame) -> DataFrame:
    """One row per poll: watch columns plus poll index `k` and `poll_at` = started_at + k * poke_interval_s.

    Polls run while poll_at <= started_at + timeout_s; a non-positive interval polls once.
    """
    last_k = F.when(
        F.col("poke_interval_s") > 0, F.floor(F.col("timeout_s") / F.col("poke_interval_s"))
    ).otherwise(F.lit(0))
    ks = F.when(F.col("timeout_s") >= 0, F.sequence(F.lit(0), last_k.cast("int"))).otherwise(
        F.array().cast("array<int>")
    )
    polls = watches.select(
        "watch_id", "namespace", "match_mode", "target", "started_at", "poke_interval_s", F.explode(ks).alias("k")
    )
    return polls.withColumn(
        "poll_at", F.timestamp_add("SECOND", F.col("k").cast("long") * F.col("poke_interval_s"), F.col("started_at"))
    )


def _as_of(events: DataFrame, probes: DataFrame, keys: list[str], value_name: str, how: str, out: str) -> DataFrame:
    """Give every probe row the running max/min of the events' `value_name` up to its time.

    Both inputs carry `keys`, `_t` and `value_name` (null on probes). An event at the same
    time as a probe is visible to it.
    """
    tagged = events.withColumn("_kind", F.lit(0)).unionByName(
        probes.withColumn("_kind", F.lit(1)), allowMissingColumns=True
    )
    scanned = prefix_aggregate(
        tagged,
        keys=keys,
        order=[F.col("_t").asc(), F.col("_kind").asc()],
        value=F.col(value_name),
        how=how,
        inclusive=True,
        out=out,
    )
    return scanned.where(F.col("_kind") == 1).drop("_kind", value_name)


def decide_watches(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Replay every watch that polls at all over the status history on its poll grid.

    Returns watch_id, verdict, decided_at, app_name and state, then ended_at (the deciding poll, or the last
    one) and app_uid (the submission whose observation gave the watch its state at that poll; null if the status
    table has no such column).

    At each poll only observations with observed_at <= poll time are visible. A prefix
    watch follows the smallest visible matching name (a running minimum over names in
    order of first appearance); the state at a poll is the latest visible observation of the
    followed application (a running maximum of (observed_at, seq, state)). Both are as-of
    lookups done by the skew-safe ordered scan, so a heavily polled application or an empty
    prefix matching every name never lands whole in one task. The first poll whose state
    decides ('COMPLETED' for both modes; 'FAILED', 'UNKNOWN', 'SUBMISSION_FAILED' also for
    exact watches) gives the verdict and time; with none the watch timed out.
    """
    polls = poll_grid(watches).withColumn("_probe", F.struct("watch_id", "k"))

    # Which application each poll looks at.
    exact_polls = polls.where(F.col("match_mode") == F.lit(EXACT)).select(
        "_probe", "namespace", F.col("target").alias("name"), "poll_at"
    )
    prefix_polls = polls.where(F.col("match_mode") == F.lit(PREFIX))
    prefixes = prefix_polls.select("namespace", F.col("target").alias("prefix")).distinct()
    first_seen = status.groupBy("namespace", "name").agg(F.min("observed_at").alias("first_seen"))
    candidates = name_prefix_candidates(first_seen, prefixes)
    followed = _as_of(
        candidates.select("namespace", "prefix", F.col("first_seen").alias("_t"), F.col("name").alias("_candidate")),
        prefix_polls.select("_probe", "namespace", F.col("target").alias("prefix"), F.col("poll_at").alias("_t")),
        keys=["namespace", "prefix"],
        value_name="_candidate",
        how="min",
        out="name",
    ).select("_probe", "namespace", "name", F.col("_t").alias("poll_at"))
    looked_at = exact_polls.unionByName(followed.where(F.col("name").isNotNull()))

    # State of the looked-at application at each poll.
    app_uid = F.col("app_uid") if "app_uid" in status.columns else F.lit(None).cast("bigint")
    watched_apps = looked_at.select("namespace", "name").distinct()
    observations = status.join(watched_apps, ["namespace", "name"], "left_semi").select(
        "namespace",
        "name",
        F.col("observed_at").alias("_t"),
        F.struct("observed_at", "seq", "state", app_uid.alias("app_uid")).alias("_observation"),
    )
    seen = _as_of(
        observations,
        looked_at.withColumnRenamed("poll_at", "_t"),
        keys=["namespace", "name"],
        value_name="_observation",
        how="max",
        out="latest",
    )

    mode = polls.select("_probe", "match_mode", "poll_at")
    judged = mode.join(
        seen.select("_probe", "name", F.col("latest.state").alias("state"), F.col("latest.app_uid").alias("app_uid"), F.col("latest").isNotNull().alias("visible")),
        "_probe",
        "left",
    )
    state = F.col("state")
    decides = F.when(
        F.col("match_mode") == F.lit(EXACT), (state == F.lit(SUCCEEDED_STATE)) | state.isin(*FAILED_STATES)
    ).otherwise(state == F.lit(SUCCEEDED_STATE))
    judged = judged.withColumn("_decides", F.coalesce(decides & F.col("visible"), F.lit(False)))
    seen_name = F.when(F.col("visible"), F.col("name"))
    per_watch = judged.groupBy(F.col("_probe.watch_id").alias("watch_id")).agg(
        F.min(F.when(F.col("_decides"), F.struct("poll_at", seen_name.alias("app_name"), "state", "app_uid"))).alias("_first"),
        F.max(F.struct("poll_at", seen_name.alias("app_name"), F.when(F.col("visible"), state).alias("state"), "app_uid")).alias("_last"),
    )
    return per_watch.select(
        "watch_id",
        F.when(F.col("_first").isNull(), F.lit("timed_out"))
        .when(F.col("_first.state") == F.lit(SUCCEEDED_STATE), F.lit("succeeded"))
        .otherwise(F.lit("failed"))
        .alias("verdict"),
        F.col("_first.poll_at").alias("decided_at"),
        F.coalesce(F.col("_first.app_name"), F.when(F.col("_first").isNull(), F.col("_last.app_name"))).alias("app_name"),
        F.when(F.col("_first").isNotNull(), F.col("_first.state")).otherwise(F.col("_last.state")).alias("state"),
        F.coalesce("_first.poll_at", "_last.poll_at").alias("ended_at"),
        F.when(F.col("_first").isNotNull(), F.col("_first.app_uid")).otherwise(F.col("_last.app_uid")).alias("app_uid"),
    )


def await_app_outcome(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Verdict of every watch ('succeeded', 'failed' or 'timed_out'), its time, and the application and state it saw."""
    decided = decide_watches(watches, status)
    every_watch = watches.select("watch_id").distinct()
    return every_watch.join(decided, "watch_id", "left").select(
        "watch_id",
        F.coalesce(F.col("verdict"), F.lit("timed_out")).alias("verdict"),
        "decided_at",
        "app_name",
        "state",
    )


def false_sensor_alarms(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Watches that reported failure or timed out although the run they followed completed later.

    Returns watch_id, dag_id, verdict, app_name, app_uid, gave_up_at (the watch's last poll), completed_at (the
    run's first 'COMPLETED' observation after it) and seconds_short (the time between them). A later submission
    of the same name is another run. The next completion comes from one scan back in time over each run's
    history, so many watches of one run are not paired with all of its observations.
    """
    alarms = decide_watches(watches, status).where("verdict <> 'succeeded' AND app_name IS NOT NULL AND app_uid IS NOT NULL")
    completed = status.where((F.col("state") == SUCCEEDED_STATE) & F.col("app_uid").isNotNull()).select(
        "app_uid", F.col("observed_at").alias("_t"), F.col("observed_at").alias("_completed")
    ).distinct()
    probes = alarms.select("app_uid", F.col("ended_at").alias("_t"), "watch_id", "verdict", "app_name")
    both = completed.unionByName(probes, allowMissingColumns=True)
    # A completion at the time of the poll itself is not a later one, so polls come first.
    backwards = [F.col("_t").desc(), F.col("watch_id").isNull().asc()]
    late = prefix_aggregate(both, ["app_uid"], backwards, F.col("_completed"), "min", out="completed_at")
    late = late.where("watch_id IS NOT NULL AND completed_at IS NOT NULL").withColumnRenamed("_t", "gave_up_at")
    short = (F.unix_micros("completed_at") - F.unix_micros("gave_up_at")) / F.lit(1_000_000.0)
    return late.join(watches.select("watch_id", "dag_id").distinct(), "watch_id").select(
        "watch_id", "dag_id", "verdict", "app_name", "app_uid", "gave_up_at", "completed_at", short.alias("seconds_short")
    )


def sensor_outcome_summary(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Per (dag_id, match_mode): number of watches and how many succeeded, failed or timed out."""
    outcomes = await_app_outcome(watches, status)
    joined = watches.select("watch_id", "dag_id", "match_mode").join(outcomes, "watch_id", "left")

    def count_verdict(name: str):
        return F.count(F.when(F.col("verdict") == F.lit(name), F.lit(1))).alias(name)

    return joined.groupBy("dag_id", "match_mode").agg(
        F.count(F.lit(1)).alias("watches"),
        count_verdict("succeeded"),
        count_verdict("failed"),
        count_verdict("timed_out"),
    )


def sensor_wait_summary(watches: DataFrame, status: DataFrame) -> DataFrame:
    """Per (dag_id, match_mode): watches, how many were decided, and seconds waited until the deciding poll.

    Waits are measured from started_at to decided_at of decided watches (succeeded or
    failed); timed-out watches count in `watches` only. Used to size poke intervals and
    timeouts: a workflow that decides late or never is waiting in vain.
    """
    outcomes = await_app_outcome(watches, status)
    joined = watches.select("watch_id", "dag_id", "match_mode", "started_at").join(outcomes, "watch_id", "left")
    waited = (F.unix_micros("decided_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return joined.groupBy("dag_id", "match_mode").agg(
        F.count(F.lit(1)).alias("watches"),
        F.count("decided_at").alias("decided"),
        F.avg(waited).alias("avg_wait_seconds"),
        F.max(waited).alias("max_wait_seconds"),
    )


# ---- jobs over a folder of tables -------------------------------------------------------


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, root, "watches"), load_table(spark, root, "app_status")


def match_watch_prefixes_job(spark: SparkSession, root: str) -> DataFrame:
    return match_watch_prefixes(*_tables(spark, root))


def match_exact_watches_job(spark: SparkSession, root: str) -> DataFrame:
    return match_exact_watches(*_tables(spark, root))


def unmatched_watches_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_watches(*_tables(spark, root))


def await_app_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    return await_app_outcome(*_tables(spark, root))


def false_sensor_alarms_job(spark: SparkSession, root: str) -> DataFrame:
    return false_sensor_alarms(*_tables(spark, root))


def sensor_outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_outcome_summary(*_tables(spark, root))


def sensor_wait_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_wait_summary(*_tables(spark, root))


# ---- results stated in SQL (DuckDB, over the tables registered as views) ---------------
# Independent statements of what each job returns, used by the tests to check the jobs.

_LATEST_STATE = """
SELECT namespace, name, state FROM (
  SELECT *, row_number() OVER (PARTITION BY namespace, name ORDER BY observed_at DESC, seq DESC) AS rn
  FROM app_status) WHERE rn = 1
"""

MATCH_WATCH_PREFIXES_SQL = f"""
WITH prefixes AS (SELECT DISTINCT namespace, target AS prefix FROM watches WHERE match_mode = 'prefix'),
names AS (SELECT DISTINCT namespace, name FROM app_status),
firsts AS (
  SELECT p.namespace, p.prefix, min(n.name) AS name
  FROM prefixes p JOIN names n ON n.namespace = p.namespace AND starts_with(n.name, p.prefix)
  GROUP BY p.namespace, p.prefix)
SELECT p.namespace, p.prefix, f.name, l.state, coalesce(l.state = 'COMPLETED', false) AS is_complete
FROM prefixes p
LEFT JOIN firsts f ON f.namespace = p.namespace AND f.prefix = p.prefix
LEFT JOIN ({_LATEST_STATE}) l ON l.namespace = p.namespace AND l.name = f.name
"""

MATCH_EXACT_WATCHES_SQL = f"""
WITH targets AS (SELECT DISTINCT namespace, target FROM watches WHERE match_mode = 'exact')
SELECT t.namespace, t.target AS app_name, l.state,
       CASE WHEN l.name IS NULL THEN 'not_found'
            WHEN l.state = 'COMPLETED' THEN 'succeeded'
            WHEN l.state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED') THEN 'failed'
            ELSE 'pending' END AS decision
FROM targets t LEFT JOIN ({_LATEST_STATE}) l ON l.namespace = t.namespace AND l.name = t.target
"""

UNMATCHED_WATCHES_SQL = """
SELECT watch_id, dag_id, namespace, match_mode, target FROM watches w
WHERE NOT EXISTS (
  SELECT 1 FROM app_status s
  WHERE s.namespace = w.namespace
    AND ((w.match_mode = 'exact' AND s.name = w.target)
      OR (w.match_mode = 'prefix' AND starts_with(s.name, w.target))))
"""

AWAIT_APP_OUTCOME_SQL = """
WITH polls AS (
  SELECT w.watch_id, w.namespace, w.match_mode, w.target, r.k,
         w.started_at + to_seconds(r.k * w.poke_interval_s) AS poll_at
  FROM watches w,
       range(0, CASE WHEN w.poke_interval_s > 0 THEN floor(w.timeout_s / w.poke_interval_s)::BIGINT ELSE 0 END + 1) r(k)
  WHERE w.timeout_s >= 0),
first_seen AS (SELECT namespace, name, min(observed_at) AS first_seen FROM app_status GROUP BY namespace, name),
followed AS (
  SELECT p.*,
         CASE WHEN p.match_mode = 'exact' THEN
                (SELECT min(f.name) FROM first_seen f
                 WHERE f.namespace = p.namespace AND f.name = p.target AND f.first_seen <= p.poll_at)
              WHEN p.match_mode = 'prefix' THEN
                (SELECT min(f.name) FROM first_seen f
                 WHERE f.namespace = p.namespace AND starts_with(f.name, p.target) AND f.first_seen <= p.poll_at)
         END AS app_name
  FROM polls p),
effective AS (
  SELECT namespace, name, observed_at, state FROM (
    SELECT *, row_number() OVER (PARTITION BY namespace, name, observed_at ORDER BY seq DESC) AS rn
    FROM app_status) WHERE rn = 1),
judged AS (
  SELECT f.watch_id, f.k, f.poll_at, f.app_name, e.state,
         f.app_name IS NOT NULL AND (e.state = 'COMPLETED'
           OR (f.match_mode = 'exact' AND e.state IN ('FAILED', 'UNKNOWN', 'SUBMISSION_FAILED'))) AS decides
  FROM followed f ASOF LEFT JOIN effective e
    ON e.namespace = f.namespace AND e.name = f.app_name AND f.poll_at >= e.observed_at),
bounds AS (
  SELECT watch_id, min(k) FILTER (WHERE decides) AS first_k, max(k) AS last_k FROM judged GROUP BY watch_id)
SELECT w.watch_id,
       CASE WHEN b.first_k IS NULL THEN 'timed_out' WHEN d.state = 'COMPLETED' THEN 'succeeded' ELSE 'failed' END AS verdict,
       d.poll_at AS decided_at,
       CASE WHEN b.first_k IS NULL THEN l.app_name ELSE d.app_name END AS app_name,
       CASE WHEN b.first_k IS NULL THEN l.state ELSE d.state END AS state
FROM watches w
LEFT JOIN bounds b ON b.watch_id = w.watch_id
LEFT JOIN judged d ON d.watch_id = w.watch_id AND d.k = b.first_k
LEFT JOIN judged l ON l.watch_id = w.watch_id AND l.k = b.last_k
"""

SENSOR_OUTCOME_SUMMARY_SQL = f"""
WITH outcome AS ({AWAIT_APP_OUTCOME_SQL})
SELECT w.dag_id, w.match_mode, count(*) AS watches,
       count(*) FILTER (WHERE o.verdict = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE o.verdict = 'failed') AS failed,
       count(*) FILTER (WHERE o.verdict = 'timed_out') AS timed_out
FROM watches w JOIN outcome o ON o.watch_id = w.watch_id
GROUP BY w.dag_id, w.match_mode
"""

SENSOR_WAIT_SUMMARY_SQL = f"""
WITH outcome AS ({AWAIT_APP_OUTCOME_SQL})
SELECT w.dag_id, w.match_mode, count(*) AS watches, count(o.decided_at) AS decided,
       avg((epoch_us(o.decided_at) - epoch_us(w.started_at)) / 1e6) AS avg_wait_seconds,
       max((epoch_us(o.decided_at) - epoch_us(w.started_at)) / 1e6) AS max_wait_seconds
FROM watches w JOIN outcome o ON o.watch_id = w.watch_id
GROUP BY w.dag_id, w.match_mode
"""

FALSE_SENSOR_ALARMS_SQL = f"""
WITH outcome AS ({AWAIT_APP_OUTCOME_SQL}), alarms AS (
  SELECT w.watch_id, w.dag_id, w.namespace, o.verdict, o.app_name, coalesce(o.decided_at, w.started_at + to_seconds(
           CASE WHEN w.poke_interval_s > 0 THEN floor(w.timeout_s / w.poke_interval_s)::BIGINT * w.poke_interval_s ELSE 0 END)) AS gave_up_at
  FROM watches w JOIN outcome o USING (watch_id) WHERE o.verdict <> 'succeeded' AND o.app_name IS NOT NULL
), followed AS (
  SELECT a.*, s.app_uid FROM alarms a JOIN app_status s
  ON s.namespace = a.namespace AND s.name = a.app_name AND s.observed_at <= a.gave_up_at
  QUALIFY row_number() OVER (PARTITION BY a.watch_id ORDER BY s.observed_at DESC, s.seq DESC) = 1
), late AS (
  SELECT f.watch_id, f.dag_id, f.verdict, f.app_name, f.app_uid, f.gave_up_at, min(s.observed_at) AS completed_at
  FROM followed f JOIN app_status s ON s.app_uid = f.app_uid AND s.state = 'COMPLETED' AND s.observed_at > f.gave_up_at
  GROUP BY ALL
)
SELECT *, (epoch_us(completed_at) - epoch_us(gave_up_at)) / 1e6 AS seconds_short FROM late
"""
