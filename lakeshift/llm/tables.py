"""Written intermediate tables, bit maps of ids, row numbers and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import work_dir


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows of 64 bits in a bit map of ids: small enough to send to every worker, whatever the number of ids.
ID_MAP_PARTS = 1 << 20
_MAP_PART = f"(shiftright(xxhash64(id), 6) & {ID_MAP_PARTS - 1}L)"
_MAP_BIT = "shiftleft(1L, CAST(xxhash64(id) & 63 AS INT))"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets queries built and run inside remove their shuffle files when they end, not when memory is next cleared.

    A table built earlier keeps its shuffle files, even if it is first collected inside.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and return the table read back.

    This cuts the lineage: what several later steps read is computed once, and a lost executor
    costs a re-read of shared files instead of a recomputation. The shuffle files behind the table
    are removed once it is written.
    """
    path = work_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_map(ids: DataFrame) -> DataFrame:
    """Bit map of the column `id` of a table, for `in_map` and `not_in_map`: at most ID_MAP_PARTS rows of 64 bits."""
    return ids.groupBy(F.expr(_MAP_PART).alias("map_part")).agg(F.bit_or(F.expr(_MAP_BIT)).alias("map_bits"))


def in_map(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `df` whose `id` is in a bit map, without shuffling `df`.

    No row is missed, but ids that share their bit with another one pass too: few, unless the map
    holds tens of millions. A join on the ids themselves should follow.
    """
    return df.join(F.broadcast(ids), _in_map(), "left_semi")


def not_in_map(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `df` that `in_map` leaves out: their `id` surely is none of those in the map."""
    return df.join(F.broadcast(ids), _in_map(), "left_anti")


def _in_map() -> Column:
    return F.expr(f"map_part = {_MAP_PART} AND map_bits & {_MAP_BIT} <> 0")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Adds `number`: the place of each row in the given order, from 0.

    The rows are sorted into ranges; each range is numbered on its own and starts where the rows of all
    earlier ranges end, so no task sees more than its range.
    """
    in_range = 33  # bits that hold a row's place in its partition
    ranges = written(df.orderBy(*order).withColumn("number", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("number", in_range)
    sizes = ranges.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    starts, start = [], 0
    for size in sizes:
        starts.append((size["part"], start))
        start += size["n"]
    starts = df.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    place = F.col("number").bitwiseAND(F.lit((1 << in_range) - 1))
    return ranges.join(F.broadcast(starts), part == F.col("part")).withColumn("number", F.col("start") + place).drop("part", "start")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected graph whose links are the columns `a` and `b`.

    Returns (node, component): one row for each id that occurs in a link between two different
    ids, and the smallest id it can reach. Ids must not be null.

    Every round merges each node into the neighbour with the smallest hash, itself included,
    and keeps the links that still join different nodes. Hashed priorities shrink even a long
    chain by a constant factor a round, so the rounds grow with the logarithm of the longest
    path. Minima are combined before the shuffle, so a node with very many links is no burden
    for one task.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = written(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")),
        "labels",
    )
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        best = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))
        target = (
            both.groupBy("a").agg(best.alias("best"))
            .select(
                F.col("a").alias("old"),
                F.least("best", F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id")))["id"].alias("new"),
            )
        )
        target = written(target, "merges")
        labels = written(
            labels.join(target, F.col("label") == F.col("old"), "left")
            .select("node", F.coalesce("new", "label").alias("label")),
            "labels",
        )
        links = (
            links.join(target, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
            .join(target, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
        links = written(links, "links")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
