"""Answers of sensor watches, kept current while status observations stream in.

Each arriving row is judged by itself, in order of arrival, so the changes found don't depend on how the
stream is cut into micro-batches. Three tables change together with every batch: the latest observation
of each application, the current answer of each watch, and the list of changes (alerts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeshift.functions.states import SUCCEEDED_STATE, verdict
from lakeshift.operators.keyed import latest_per_key
from lakeshift.operators.ordered import prefix_aggregate
from lakeshift.plans.watches import EXACT, PREFIX, name_prefix_candidates
from lakeshift.session import work_dir
from lakeshift.streaming.jobs import APP_KEY, _trigger, file_stream
from lakeshift.streaming.tables import BUCKETS, VersionedTables, bucket_of, each_batch, merged, read_snapshot, stored_with

WATCH_KEY = ["namespace", "match_mode", "target"]
NOT_FOUND = "not_found"
LATEST, ANSWERS, ALERTS = "latest", "answers", "alerts"
# What is stored already has no time of arrival and so comes first.
_ARRIVAL = ["received_at", "seq"]
_ALERT_COLUMNS = [*WATCH_KEY, "seq", "changed_at", "app_name", "old_answer", "new_answer"]


def _written(rows: DataFrame, label: str) -> DataFrame:
    """The rows, stored once for all steps that read them."""
    path = work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_newest_before(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New and stored rows, each with the newest observation of its application that arrived before it."""
    if stored is not None:
        rows = rows.unionByName(stored.select(*APP_KEY, "observed_at", "seq", "state"), allowMissingColumns=True)
    return prefix_aggregate(rows, APP_KEY, _ARRIVAL, F.struct("observed_at", "seq", "state"), "max", inclusive=False, out="before")


def _state_changes(rows: DataFrame) -> DataFrame:
    """The new rows that give their application another current state, or its first one.

    A row counts only if it is newer, by (observed_at, seq), than all of its application that arrived before.
    """
    newer = F.col("before").isNull() | (F.struct("observed_at", "seq") > F.struct("before.observed_at", "before.seq"))
    other = F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before.state"))
    return rows.where(F.col("received_at").isNotNull() & newer & other).drop("before")


def _answer_changes(changes: DataFrame, watches: DataFrame, answers: DataFrame | None) -> DataFrame:
    """One row for each change of state that a watch can see, with the watch's answers before and after.

    A prefix watch follows the smallest name that has arrived, so only changes of a name no greater than
    all earlier ones under its prefix matter to it. Names above the one it already follows are left out early.
    """
    exact = watches.where(F.col("match_mode") == EXACT).select(*WATCH_KEY).distinct()
    exact = changes.join(exact.withColumn("name", F.col("target")), APP_KEY)
    prefixes = watches.where(F.col("match_mode") == PREFIX).select("namespace", F.col("target").alias("prefix")).distinct()
    if answers is not None:
        following = answers.where(F.col("match_mode") == PREFIX).select("namespace", F.col("target").alias("prefix"), F.col("app_name").alias("follows"))
        prefixes = prefixes.join(following, ["namespace", "prefix"], "left")
    prefix = name_prefix_candidates(changes, prefixes).withColumnRenamed("prefix", "target").withColumn("match_mode", F.lit(PREFIX))
    if answers is not None:
        prefix = prefix.where("follows IS NULL OR name <= follows").drop("follows")
    seen = exact.unionByName(prefix)
    if answers is not None:
        stored = answers.select(*WATCH_KEY, F.col("app_name").alias("name"), "state")
        seen = seen.unionByName(stored, allowMissingColumns=True)
    seen = prefix_aggregate(seen, WATCH_KEY, _ARRIVAL, F.col("name"), "min", out="followed").where("name = followed")
    done = F.when(F.col("state") == SUCCEEDED_STATE, "succeeded").otherwise("pending")
    answer = F.when(F.col("match_mode") == EXACT, verdict("state")).otherwise(done)
    earlier = F.lag("new_answer").over(Window.partitionBy(*WATCH_KEY).orderBy(*_ARRIVAL))
    seen = seen.withColumn("new_answer", answer).withColumn("old_answer", F.coalesce(earlier, F.lit(NOT_FOUND)))
    return seen.where("received_at IS NOT NULL")


def _judge(watches: DataFrame):
    def change(batch: DataFrame, tables: VersionedTables) -> dict[str, DataFrame]:
        rows = batch.select(*APP_KEY, "observed_at", "seq", "state", "received_at").dropDuplicates(["received_at", "seq"])
        # The buckets need only the keys, so the lookup skips the search for copies. The scan then holds all
        # rows of these buckets, stored and new, and the latest observations come from it too.
        scanned = _with_newest_before(rows, stored_with(batch, tables, APP_KEY, LATEST))
        changes = _written(_state_changes(scanned), "state-changes")
        version = tables.version + 1
        seen = _answer_changes(changes, watches, tables.read(ANSWERS)).select(
            *WATCH_KEY, F.lit(version).alias("version"), "received_at", "seq", F.col("name").alias("app_name"), "state",
            "old_answer", "new_answer",
        )
        seen = _written(seen, "answer-changes")
        alerts = seen.where("old_answer <> new_answer").withColumnRenamed("received_at", "changed_at").select(*_ALERT_COLUMNS)
        last = lambda both: latest_per_key(both, WATCH_KEY, ["version", "received_at", "seq"], ["app_name", "state", "new_answer"])
        newest = latest_per_key(scanned, APP_KEY, ["observed_at", "seq"], ["state"])
        return {
            LATEST: newest.withColumn("bucket", bucket_of(APP_KEY, BUCKETS)),
            ANSWERS: merged(seen.drop("old_answer"), tables, WATCH_KEY, last, ANSWERS),
            ALERTS: alerts.withColumn("bucket", F.lit(version)),
        }

    return change


def start_watch_alerts(spark: SparkSession, source: str, schema: StructType, watches: DataFrame, folder: str, checkpoint: str,
                       available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep every watch's answer current in `folder` and add an alert whenever an arriving row changes it.

    An exact watch answers with its application's verdict ('succeeded', 'failed', 'pending'), a prefix watch
    with 'succeeded' or 'pending' for the smallest name that has arrived under its prefix; both start as
    'not_found'. Late observations and repeated deliveries change nothing, nor does a replayed micro-batch or
    a second reading of all files with a new checkpoint. Read the results with `read_alerts` and
    `current_prefix_matches`.
    """
    rows = file_stream(spark, source, "parquet", schema)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch(folder, _judge(watches)))
    return _trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All changes of answers so far: the watch, the row that caused the change, and the answers before and after."""
    alerts = read_snapshot(spark, folder, ALERTS)
    if alerts is None:
        alerts = spark.createDataFrame([], "namespace string, match_mode string, target string, seq long, changed_at timestamp, "
                                           "app_name string, old_answer string, new_answer string")
    return alerts.select(*_ALERT_COLUMNS)


def current_prefix_matches(spark: SparkSession, folder: str, watches: DataFrame) -> DataFrame:
    """The kept answers of all prefix watches, in the form of `lakeshift.plans.watches.match_watch_prefixes`."""
    prefixes = watches.where(F.col("match_mode") == PREFIX).select(*WATCH_KEY).distinct()
    answers = read_snapshot(spark, folder, ANSWERS)
    if answers is None:
        answers = prefixes.limit(0).select(*WATCH_KEY, F.lit("").alias("app_name"), F.lit("").alias("state"))
    return prefixes.join(answers, WATCH_KEY, "left").select(
        "namespace", F.col("target").alias("prefix"), F.col("app_name").alias("name"), "state",
        F.coalesce(F.col("state") == SUCCEEDED_STATE, F.lit(False)).alias("is_complete"),
    )
