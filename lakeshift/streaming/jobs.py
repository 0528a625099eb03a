"""Streaming jobs; see the package docstring for the recovery model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeshift.functions.states import SUCCEEDED_STATE, invalid_state_reason, verdict
from lakeshift.functions.times import utc_hour
from lakeshift.operators.basic import filter_equals
from lakeshift.operators.keyed import latest_per_key
from lakeshift.sources.csv import LOSSLESS_WRITE_OPTIONS
from lakeshift.streaming.tables import ROWS, VersionedTables, each_batch, merged

APP_KEY = ["namespace", "name"]


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "30 seconds")


def file_stream(spark: SparkSession, path: str, fmt: str, schema: StructType, max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Stream the files landing in `path` or folders below it, with the schema declared up front."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true").options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _keep_latest(keys: list[str], order: list[str], values: list[str]):
    """Merges a batch into a keyed table: the greatest `order` of each key stays."""

    def change(batch: DataFrame, tables: VersionedTables) -> dict[str, DataFrame]:
        rows = batch.select(*keys, *order, *values)
        return {ROWS: merged(rows, tables, keys, lambda both: latest_per_key(both, keys, order, values))}

    return change


# ---- rows stored once --------------------------------------------------------------------

_DAY = "received_day"


def _store_once(target: str):
    """foreachBatch function appending the observations that `target` does not hold yet.

    Copies share seq and received_at, so a batch is compared only with what is stored for the
    days its rows were received on, however late they come. A replayed batch finds its rows
    stored and adds only what an interrupted attempt left out.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86_400)).cast("int"))
        rows = batch.dropDuplicates(["seq", "received_at"]).withColumn(_DAY, day)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            days = [r[_DAY] for r in rows.select(_DAY).distinct().collect()]
            stored = spark.read.schema(rows.schema).parquet(target).where(F.col(_DAY).isin(days))
            rows = rows.join(stored.select("seq", "received_at"), ["seq", "received_at"], "left_anti").select(*rows.columns)
        rows.write.mode("append").partitionBy(_DAY).parquet(target)

    return write


def read_stored_once(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The observations that `start_dedupe_status` or `start_watched_history` stored; none give an empty table."""
    return spark.read.schema(schema).parquet(target).select(*schema.names)


# ---- jobs --------------------------------------------------------------------------------


def start_running_count(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep a running row count of the Parquet files landing in `source` in the one-row table `table`."""
    counts = file_stream(spark, source, "parquet", schema).agg(F.count(F.lit(1)).alias("total_rows"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        each_batch(table, lambda batch, _: {ROWS: batch.withColumn("bucket", F.lit(0))})
    )
    return _trigger(writer, available_now, interval).start()


def start_fetch_records(spark: SparkSession, source: str, schema: StructType, value, target: str, checkpoint: str,
                        column: str = "name", available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append the records of ORC files landing in `source` whose `column` equals `value` to a Parquet table."""
    matches = filter_equals(file_stream(spark, source, "orc", schema, pathGlobFilter="*.orc"), column, value)
    writer = matches.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_export_csv(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Export the Parquet files landing in `source` to a lossless CSV folder, each row once."""
    rows = file_stream(spark, source, "parquet", schema)
    writer = rows.writeStream.format("csv").options(**LOSSLESS_WRITE_OPTIONS).option("path", target).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def start_dedupe_status(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Store each status observation once, however late it or a copy of it arrives.

    Read the result with `read_stored_once`. No observation is dropped for being late and no
    state is kept in the stream; the stored table itself tells what has been seen.
    """
    rows = file_stream(spark, source, "parquet", schema)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_store_once(target))
    return _trigger(writer, available_now, interval).start()


def start_validate_status(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Judge each streamed status row; valid rows go to `target`/table=clean, the rest with a reason to table=quarantine."""
    rows = file_stream(spark, source, "parquet", schema)
    judged = rows.withColumn("reason", invalid_state_reason("state")).withColumn(
        "table", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    writer = judged.writeStream.format("parquet").partitionBy("table").option("path", target).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def start_classify_runs(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Maintain every application's current state and verdict in a keyed table.

    The table keeps each application's greatest (observed_at, seq), so late rows older than the
    current observation and repeated deliveries change nothing.
    """
    rows = file_stream(spark, source, "parquet", schema)

    def change(batch: DataFrame, tables: VersionedTables) -> dict[str, DataFrame]:
        rows = batch.withColumn("verdict", verdict("state"))
        return _keep_latest(APP_KEY, ["observed_at", "seq"], ["state", "verdict"])(rows, tables)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch(table, change))
    return _trigger(writer, available_now, interval).start()


def start_latest_state_upsert(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Upsert streamed status rows into a table keyed by (namespace, name).

    A streamed row replaces the stored one only when its (observed_at, seq) is greater; new
    keys are inserted. A micro-batch rewrites only the hash buckets it touches, and a replayed one
    changes nothing.
    """
    rows = file_stream(spark, source, "parquet", schema)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        each_batch(table, _keep_latest(APP_KEY, ["observed_at", "seq"], ["state", "app_uid"]))
    )
    return _trigger(writer, available_now, interval).start()


def start_completions_per_hour(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep each instance's first completion time, by observed_at, in a table keyed by app_uid.

    The table keeps the earliest completion per instance across batches, so rows count by
    observed_at however late they arrive.
    """
    rows = file_stream(spark, source, "parquet", schema)
    firsts = rows.where((F.col("state") == F.lit(SUCCEEDED_STATE)) & F.col("app_uid").isNotNull()).select(
        "app_uid", F.col("observed_at").alias("completed_at"), "namespace"
    )

    def first(rows: DataFrame) -> DataFrame:
        return rows.groupBy("app_uid").agg(F.min(F.struct("completed_at", "namespace")).alias("_f")).select(
            "app_uid", "_f.completed_at", "_f.namespace"
        )

    writer = firsts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        each_batch(table, lambda batch, tables: {ROWS: merged(batch, tables, ["app_uid"], first)})
    )
    return _trigger(writer, available_now, interval).start()


def completions_per_hour(first_completions: DataFrame) -> DataFrame:
    """Count instances per namespace and UTC hour of their first completion."""
    return first_completions.groupBy("namespace", utc_hour(F.col("completed_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("completions")
    )


def start_watched_history(spark: SparkSession, source: str, schema: StructType, watches: DataFrame, target: str,
                          checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Store, once each, the streamed observations of applications some watch can look at (see `read_stored_once`).

    An observation is kept when its (namespace, name) is an exact target or starts with a
    prefix target; the name's prefixes are equi-joined with the watched prefixes (a fixed
    table), so no row is compared with every watch. Verdicts are then replayed on the poll
    grid over the stored history (lakeshift.plans.watches.await_app_outcome), which is what
    makes late rows count by observed_at and never by arrival.
    """
    rows = file_stream(spark, source, "parquet", schema)
    targets = watches.where(F.col("match_mode").isin("exact", "prefix")).select(
        "namespace", F.col("target").alias("_key"), (F.col("match_mode") == F.lit("exact")).alias("_whole_only")
    ).distinct()
    keyed = rows.withColumn("_length", F.explode(F.sequence(F.lit(0), F.length("name")))).withColumn(
        "_key", F.expr("substring(name, 1, _length)")
    ).withColumn("_whole", F.col("_length") == F.length("name"))
    matches = (keyed["namespace"] == targets["namespace"]) & (keyed["_key"] == targets["_key"]) & (
        ~targets["_whole_only"] | keyed["_whole"]
    )
    relevant = keyed.join(targets, matches, "left_semi").select(*rows.columns)
    writer = relevant.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_store_once(target))
    return _trigger(writer, available_now, interval).start()
