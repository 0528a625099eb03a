"""Constant-time placement of keys on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards
take turns, and each claims the first slot on its list that is still free. All shards end up
with equally many slots, give or take one, and when a shard joins or leaves, few other slots
change hands. A key's hash picks the slot, and with it the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import load_table

TABLE_SIZE = 65_537  # a prime; shards differ in load by about shards / TABLE_SIZE
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def slot_owners(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot of a table of prime `size`, the position in `shards` of its owner."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one, and no more than the slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    next_slot = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    owners, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owners[next_slot[shard]] >= 0:
                next_slot[shard] = (next_slot[shard] + step[shard]) % size
            owners[next_slot[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def assign_shards(
    rows: DataFrame,
    key: str = "doc_id",
    shards: Sequence[str] = SHARDS,
    size: int = TABLE_SIZE,
    slot_column: str = "slot",
    shard_column: str = "shard",
) -> DataFrame:
    """Add `slot_column` and `shard_column` to every row; existing columns of those names are replaced.

    Equal keys always go to the same shard. Rows without a key are spread by the hash of their
    whole content, so they don't gather on one shard; equal ones stay together. The lookup table
    has `size` rows however large the data is, and is broadcast: no row is shuffled.
    """
    rows = rows.drop(slot_column, shard_column)
    owners = slot_owners(shards, size)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], f"`{slot_column}` int, `{shard_column}` string"
    )
    content = F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns))
    spot = F.when(F.col(f"`{key}`").isNull(), content).otherwise(F.xxhash64(F.col(f"`{key}`")))
    placed = rows.withColumn(slot_column, F.pmod(spot, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), slot_column).select(*rows.columns, slot_column, shard_column)


def write_shards(rows: DataFrame, path: str, shard_column: str = "shard", max_rows_per_file: int = 1_000_000) -> None:
    """Write rows that have a shard into one folder for each shard under `path`, which must not exist yet."""
    rows.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(shard_column).parquet(path)


def shard_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """All `documents` with their slot and shard."""
    return assign_shards(load_table(spark, tables, "documents"))
