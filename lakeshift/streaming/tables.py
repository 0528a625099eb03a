"""Keyed tables that streams keep current, one new version per micro-batch.

A folder holds one or more tables that change together. Rows are spread over hash buckets by key, and a
version writes only the buckets its micro-batch touches:

    <folder>/version=<n>/<table>/bucket=<b>/...   rows of a bucket as of version n
    <folder>/versions/<n>.json                    which version of each bucket is current

A version counts once its list is in place, so readers never see half of a micro-batch. The list also
names the query run and batch it came from: a batch that is replayed after its version was committed
changes nothing. Version numbers only ever grow, also when a query starts over with a new checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import hadoop_path

BUCKETS = 16
ROWS = "rows"
_BUCKET = "bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class VersionedTables:
    """The tables of one folder, as of its newest version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        path, files = hadoop_path(spark, f"{self.folder}/versions")
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        self.version = max((int(n[:-5]) for n in names if n.endswith(".json")), default=-1)
        self._list = {"batch": None, "tables": {}}
        if self.version >= 0:
            path, files = hadoop_path(spark, self._list_path(self.version))
            stream = files.open(path)
            self._list = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()

    def _list_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:012d}.json"

    def _bucket_path(self, table: str, bucket: str, version: int) -> str:
        return f"{self.folder}/version={version:012d}/{table}/{_BUCKET}={bucket}"

    def holds(self, batch: Sequence) -> bool:
        """Whether the newest version came from this query run and batch."""
        return self._list["batch"] == list(batch)

    def read(self, table: str = ROWS, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The current rows of a table, or of some of its buckets; None if there are none yet."""
        current = self._list["tables"].get(table, {})
        wanted = current if buckets is None else [str(b) for b in buckets if str(b) in current]
        paths = [self._bucket_path(table, b, current[b]) for b in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, batch: Sequence, changed: dict[str, DataFrame]) -> list[str]:
        """Write the next version; `changed` has all rows of every changed bucket, with a column `bucket`.

        Returns the folders that the new version replaces.
        """
        version = self.version + 1
        tables, replaced = {t: dict(b) for t, b in self._list["tables"].items()}, []
        for table, rows in changed.items():
            target = f"{self.folder}/version={version:012d}/{table}"
            rows.hint("rebalance", _BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(target)
            path, files = hadoop_path(self.spark, target)
            current = tables.setdefault(table, {})
            for name in (f.getPath().getName() for f in files.listStatus(path)):
                if name.startswith(f"{_BUCKET}="):
                    bucket = name.partition("=")[2]
                    if bucket in current:
                        replaced.append(self._bucket_path(table, bucket, current[bucket]))
                    current[bucket] = version
        self._list, self.version = {"batch": list(batch), "tables": tables}, version
        path, files = hadoop_path(self.spark, self._list_path(version))
        unfinished = path.suffix(".unfinished")
        stream = files.create(unfinished, True)
        stream.write(bytearray(json.dumps(self._list).encode()))
        stream.close()
        if not files.rename(unfinished, path):
            raise RuntimeError(f"version {version} of {self.folder} was already written by another job")
        return replaced


def each_batch(folder: str, change: Callable[[DataFrame, VersionedTables], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that commits what `change` returns as the next version of the tables in `folder`.

    Buckets that this run wrote and later replaced are removed one version after that, so a reader that
    has just looked up the current version can finish. What an earlier run wrote is left alone.
    """
    written: set[str] = set()
    outdated: list[str] = []

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        tables = VersionedTables(spark, folder)
        key = [spark.sparkContext.getLocalProperty("sql.streaming.queryId"), epoch]
        if tables.holds(key):
            batch.write.format("noop").mode("overwrite").save()  # a stream with state expects every row to be read
            return
        replaced = tables.commit(key, change(batch, tables))
        for path in outdated:
            path, files = hadoop_path(spark, path)
            files.delete(path, True)
        outdated[:] = [path for path in replaced if path in written]
        written.difference_update(outdated)
        written.update(
            tables._bucket_path(table, bucket, version)
            for table, buckets in tables._list["tables"].items() for bucket, version in buckets.items() if version == tables.version
        )

    return write


def stored_with(rows: DataFrame, tables: VersionedTables, keys: Sequence[str], table: str = ROWS, buckets: int = BUCKETS) -> DataFrame | None:
    """What `table` holds in the buckets that the keys of `rows` fall into; None if that is nothing."""
    touched = [r[0] for r in rows.select(bucket_of(keys, buckets)).distinct().collect()]
    return tables.read(table, touched)


def merged(
    rows: DataFrame, tables: VersionedTables, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame],
    table: str = ROWS, buckets: int = BUCKETS,
) -> DataFrame:
    """The buckets of `table` that `rows` touch, with `merge` applied to the stored and new rows together."""
    stored = stored_with(rows, tables, keys, table, buckets)
    rows = rows if stored is None else rows.unionByName(stored.select(*rows.columns))
    return merge(rows).withColumn(_BUCKET, bucket_of(keys, buckets))


def read_snapshot(spark: SparkSession, folder: str, table: str = ROWS) -> DataFrame | None:
    """The rows of a table as of the newest version; None before the first."""
    return VersionedTables(spark, folder).read(table)
