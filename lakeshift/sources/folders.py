"""Exports that replace a folder without ever losing what it held before.

An export first writes beside its target and then swaps the files in; one that reads from its own target
is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import hadoop_path


class SelfOverwriteError(RuntimeError):
    """Raised when an export would overwrite files the exported table is read from."""


def _qualify(spark: SparkSession, path) -> str:
    """The full address of a path, given as text or as a Hadoop path."""
    path, files = hadoop_path(spark, path)
    return str(files.makeQualified(path).toString()).rstrip("/")


def _file_sources(df: DataFrame) -> list:
    """The file listings behind a table, whichever of Spark's readers it uses, those of cached tables and of subqueries included."""
    plan = df._jdf.queryExecution().analyzed()
    subqueries = plan.subqueriesAll()
    found = []
    for part in [plan, *(subqueries.apply(i) for i in range(subqueries.size()))]:
        leaves = part.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            kind = leaf.getClass().getSimpleName()
            if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                found.append(leaf.relation().location())
            elif kind == "DataSourceV2Relation" and leaf.table().getClass().getSuperclass().getSimpleName() == "FileTable":
                found.append(leaf.table().fileIndex())
    return found


def assert_not_input_of(df: DataFrame, target: str) -> None:
    """Raise SelfOverwriteError if `df` reads any file in `target` or below it.

    Overwriting such a target would first empty it and then fail to read the deleted input.
    The folders a table reads are compared; single files are looked at only if the target lies
    inside one of those folders. Nothing is touched.
    """
    spark = df.sparkSession
    qualified_target = _qualify(spark, target)

    def refuse_if_inside(path) -> None:
        source = _qualify(spark, path)
        if source == qualified_target or source.startswith(qualified_target + "/"):
            raise _clash(target, source)

    for location in _file_sources(df):
        roots = location.rootPaths()
        for root in (roots.apply(i) for i in range(roots.size())):
            refuse_if_inside(root)
            if qualified_target.startswith(_qualify(spark, root) + "/"):
                uri, path = spark.sparkContext._jvm.java.net.URI, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
                for file in location.inputFiles():  # addresses with encoded characters
                    refuse_if_inside(path(uri(file)))


def _clash(target: str, source: str) -> SelfOverwriteError:
    return SelfOverwriteError(f"refusing to overwrite {target}: the exported table reads {source} from that folder")


def write_folder(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", **options: str) -> None:
    """Write `df` in a file format, with Spark's defaults unless options say otherwise.

    The default mode replaces the target's earlier contents, and only once all rows are written: they go
    to a new folder beside the target first, so an export that fails leaves the target as it was. A target
    that holds the table's own input is refused before anything in it is touched. The plan tells most such
    tables; for the others, such as tables rebuilt from an RDD, every row reports the file it was read from
    while it is written.
    """
    spark = df.sparkSession
    target, files = hadoop_path(spark, path)
    if mode != "overwrite" or not files.exists(target):
        df.write.mode(mode).options(**options).format(fmt).save(path)
        return
    assert_not_input_of(df, path)
    unfinished = target.suffix(f".unfinished-{uuid.uuid4().hex[:12]}")
    try:
        source = _write_and_watch(df, unfinished.toString(), files.makeQualified(target), fmt, options)
        if source:
            raise _clash(path, source)
    except BaseException:
        files.delete(unfinished, True)
        raise
    # Spark clears the target by writing no rows to it; then the finished files move in. Should that stop
    # midway, the rest of them stays in the folder beside the target.
    df.limit(0).write.mode("overwrite").options(**options).format(fmt).save(path)
    for part in files.listStatus(unfinished):
        name = part.getPath().getName()
        if name != "_SUCCESS" and not files.rename(part.getPath(), target.suffix(f"/{name}")):
            raise OSError(f"could not move {part.getPath().toString()} to {path}")
    files.delete(unfinished, True)


def _write_and_watch(df: DataFrame, path: str, target, fmt: str, options: dict[str, str]) -> str | None:
    """Write `df` to `path`; returns a file inside the folder `target` that rows were read from, if any."""
    one_slash = lambda address: F.regexp_replace(address, "^file:/+", "file:/")
    folder = one_slash(F.lit(f"{target.toUri().toString()}/"))
    read = Observation()
    inside = F.max(F.when(F.startswith(one_slash(F.input_file_name()), folder), F.input_file_name()))
    df.observe(read, inside.alias("source")).write.options(**options).format(fmt).save(path)
    return read.get["source"]
