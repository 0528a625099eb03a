"""Session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution (partition coalescing and
# skew-join splitting at run time), UTC wall clock so timestamps print as stored, and a
# RocksDB state store for streaming state (one entry per application, kept off the JVM heap,
# with changelog checkpoints so each micro-batch uploads only what changed).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "lakeshift", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch data.

    It is read from `spark.checkpoint.dir` (or the context's checkpoint folder). A session
    running with a local master and no such setting gets a fresh folder of its own, since a
    single machine is then the whole cluster; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="lakeshift-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def hadoop_path(spark: SparkSession, path):
    """A path, given as text or as a Hadoop path, and the file system it lies in."""
    if isinstance(path, str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


_MADE_HERE: list[str] = []


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, for one job run."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders handed out by `work_dir` in this process; returns how many existed.

    Call it once the results that read from them are no longer needed (results of jobs are
    lazy and may still read their work folders). Nothing else is touched: not the checkpoint
    root, not any path that came from an argument or the data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _MADE_HERE:
        path = jvm.org.apache.hadoop.fs.Path(_MADE_HERE.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table `name` in a folder of tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table `name` from a folder of tables."""
    return spark.read.parquet(table_path(root, name))
