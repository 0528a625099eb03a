"""Skew-safe running aggregates over each key's ordered history.

A window partitioned by the key puts all of a key's rows in one task. When one key holds a
large share of the data (one application polled for months, one prefix matching every name)
that task holds an unbounded group. Here the rows are instead range-partitioned on
(key, order) into chunks of bounded size: Spark samples the sort keys and cuts the ordered
rows into contiguous ranges, so a hot key spans many chunks. Each chunk is scanned with a
window over (key, chunk); each (key, chunk) also contributes one summary value, and the
summaries of a key's earlier chunks are folded (a window over at most one row per chunk) and
joined back as the value carried into the chunk. The result equals a window over the whole
key, for any associative, idempotent aggregate: max and min (over structs too, which gives
"latest row" and as-of lookups).

The chunk of a row is the id of the range partition it lands in, and the range bounds come
from a sample of the input. Two evaluations of the range exchange could sample different
bounds, so the locally scanned rows are written once as a Parquet table in the shared
checkpoint folder before the summaries are taken from them: both branches then read the same
chunk assignment, the scan runs once, and the lineage is cut, so a lost executor costs a
re-read, not a re-sampled recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.session import work_dir

_CHUNK = "_scan_chunk"
_LOCAL = "_scan_local"
_TOTAL = "_scan_total"
_CARRY = "_scan_carry"



def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


_AGGREGATES = {"max": (F.max, F.greatest), "min": (F.min, F.least), "sum": (F.sum, _plus)}


def _as_order(expr: str | Column) -> Column:
    return F.col(expr).asc() if isinstance(expr, str) else expr


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    how: str = "max",
    inclusive: bool = True,
    out: str = "prefix_value",
    chunks: int | None = None,
) -> DataFrame:
    """Add `out`: the max, min or sum of `value` over the same key's rows up to this row in `order`.

    With `inclusive` the row itself counts; otherwise only rows strictly before it (rows
    tied in `order` must then be interchangeable). Nulls are ignored, so rows carrying a null
    `value` act as probes that read the running result. A sum over no rows is 0. Key columns must not be null.
    `chunks` defaults to the session's shuffle partition count.
    """
    if how not in _AGGREGATES:
        raise ValueError(f"how must be one of {sorted(_AGGREGATES)}")
    aggregate, combine = _AGGREGATES[how]
    spark = df.sparkSession
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_order = [F.col(k).asc() for k in keys] + [_as_order(o) for o in order]
    within = [_as_order(o) for o in order]

    ranged = df.withColumn("_scan_value", value).repartitionByRange(chunks, *sort_order)
    ranged = ranged.withColumn(_CHUNK, F.spark_partition_id())

    frame_end = Window.currentRow if inclusive else -1
    local_window = Window.partitionBy(*keys, _CHUNK).orderBy(*within).rowsBetween(Window.unboundedPreceding, frame_end)
    local = ranged.withColumn(_LOCAL, aggregate("_scan_value").over(local_window))
    fixed = work_dir(spark, "ordered-scan")
    local.write.parquet(fixed)
    local = spark.read.parquet(fixed)

    totals = local.groupBy(*keys, _CHUNK).agg(aggregate("_scan_value").alias(_TOTAL))
    carry_window = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, _CHUNK, aggregate(_TOTAL).over(carry_window).alias(_CARRY))
    # Only a chunk that continues a key begun in an earlier chunk receives a carried value.
    # Chunks are contiguous ranges of the sort order, so at most chunks - 1 (key, chunk)
    # pairs do: the carried table is bounded by the chunk count and is broadcast, leaving
    # the scanned rows where they are.
    carried = F.broadcast(carried.where(F.col(_CARRY).isNotNull()))

    joined = local.join(carried, [*keys, _CHUNK], "left")
    return joined.withColumn(out, combine(F.col(_LOCAL), F.col(_CARRY))).drop(_CHUNK, _LOCAL, _CARRY, "_scan_value")
