"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document keeps the k smallest hashes of its shingles, all under one hash function. Two
documents whose shingle sets overlap by the wanted share retain many values in common, so they
meet in the inverted list of a retained value. How many of the k smallest values of both
sketches together lie in both estimates their similarity; pairs estimated far below the limit
are dropped, and the rest are decided on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.arrays import list_column, mix, shingle_hashes, text_slices
from lakeshift.llm.tables import components, id_map, in_map, not_in_map, written
from lakeshift.session import load_table

SKETCH_SIZE = 160
SHINGLE_WORDS = 5
LEAST_SHARE = 0.75
# Length of the parity map of a shingle set, in 64-bit words.
PARITY_WORDS = 8
# Hashes are unsigned but stored as signed numbers. With the top bit flipped both sort alike, so the
# smallest values of two sketches together are the smallest of both texts.
_TOP_BIT = np.uint64(1 << 63)
# An estimate may fall short of the limit by so many standard errors; even a pair exactly at the
# limit is then missed only a few times in a million.
STANDARD_ERRORS = 4.5


def _least_estimate(union: Column) -> Column:
    """The least share of common values that sketches of similar documents show.

    `union` is the most shingles the two documents can have together. A sketch that holds them
    all is exact; otherwise its values are a sample without replacement from the union.
    """
    unseen = F.greatest(F.lit(0.0), 1 - SKETCH_SIZE / union)
    return LEAST_SHARE - STANDARD_ERRORS * F.sqrt(LEAST_SHARE * (1 - LEAST_SHARE) / SKETCH_SIZE * unseen)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """A bit map in which every shingle flips one bit.

    The maps of two sets differ in no more bits than the sets differ in shingles.
    """
    bits = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sets = shingle_hashes(texts, SHINGLE_WORDS)
            sums = [x.sum(dtype=np.uint64) for x in sets], [mix(x ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first_row, len(texts)),
                    pa.array([len(x) for x in sets], pa.int64()),
                    *(pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in sums),
                    list_column([(x[:SKETCH_SIZE] ^ _TOP_BIT).view(np.int64) for x in sets], pa.int64()),
                    list_column([_parity(x) for x in sets], pa.int64()),
                ],
                ["id", "n_shingles", "sum1", "sum2", "sketch", "parity"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sets = [x.view(np.int64) for x in shingle_hashes(texts, SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first_row, len(texts)), list_column(sets, pa.int64())], ["id", "shingles"]
            )


def _confirmed(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches, then whose full shingle sets, overlap enough.

    Most documents are in no pair; their sketches and texts are left out before anything is shuffled.
    """
    members = lambda pairs: id_map(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    pairs = written(pairs, "pairs")
    sketches = in_map(sketches, members(pairs))
    side = lambda name: sketches.select(
        F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"n_{name}")
    )
    smallest = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect("smallest", F.array_intersect("sketch_a", "sketch_b")))
    pairs = (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .withColumn("smallest", smallest)
        .where(shared >= _least_estimate((F.col("n_a") + F.col("n_b")) / (1 + LEAST_SHARE)) * F.size("smallest") - 1e-6)
        .select("a", "b")
    )
    pairs = written(pairs, "likely-pairs")
    sets = in_map(docs, members(pairs)).mapInArrow(_shingle_sets, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<bigint>")
    sets = written(sets, "shingle-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    # The set of b joins first: a is the document that many pairs may share, and its set then
    # stays on the side with one row for each document.
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .where(both >= LEAST_SHARE * (F.size("set_a") + F.size("set_b") - both))
        .select("a", "b")
    )


def _can_agree(n: Column, left: Column, parity: Column, other_n: Column, other_left: Column, other_parity: Column) -> Column:
    """Whether two documents can be similar if this is the first value they have in common.

    As many values as similar documents share must be left from here on, and their parity maps
    must not differ in more bits than similar sets differ in shingles.
    """
    union = (n + other_n) / (1 + LEAST_SHARE)
    common = _least_estimate(union) * F.least(union, F.lit(SKETCH_SIZE)) - 1e-6
    differing = sum(F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(PARITY_WORDS))
    return (F.least(left, other_left) >= common) & (differing <= (1 - LEAST_SHARE) * union + 1e-6)


def _rare_values(sketches: DataFrame) -> DataFrame:
    """Rows (value, id, n_shingles, parity, left, earlier) of the inverted lists that can show a similar pair.

    Similar documents share most of their retained values, so they also share one of the rarest,
    taken over little more than the part that may differ. Values that only one document retains
    lead nowhere but fill that part first: a text of its own leaves no rows here, nor does a copy
    with too many edits, and passages repeated in many documents, being the most frequent, come
    last. `left` counts the document's shared values from this one on in that order: if it is the
    first value two documents have in common, they cannot have more. `earlier` holds the document's
    values before this one, cut to 32 bits, which tell whether it is the first.
    """
    # Dealt out by value once, for the counts as well as for the join with them: counting ids, which are
    # never null here, keeps both sides alike.
    values = sketches.select("id", F.explode("sketch").alias("value")).repartition("value")
    counts = values.groupBy("value").agg(F.count("id").alias("n")).where("n > 1")
    shared = values.join(counts, "value").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values")  # SKETCH_SIZE at most
    )
    size = F.least("n_shingles", F.lit(SKETCH_SIZE))
    agreeing = F.ceil(_least_estimate(F.col("n_shingles") / LEAST_SHARE) * size - 1e-6)
    earlier = F.transform(F.slice("values", 1, F.col("pos")), lambda v: F.shiftright(v["value"], 16).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    # The part that may differ, and one more; less the values that no other document retains.
    taken = (F.size("values") - agreeing + 1).cast("int")
    return (
        shared.join(sketches.select("id", "n_shingles", "parity"), "id")
        .withColumn("taken", taken).where("taken > 0")
        .select("id", "n_shingles", "parity", "values", F.posexplode(F.slice("values", 1, F.col("taken"))))
        .select(
            F.col("col.value").alias("value"), "id", "n_shingles", "parity",
            (F.size("values") - F.col("pos")).alias("left"), earlier.alias("earlier"),
        )
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of distinct five-word shingles have a Jaccard index of 0.75 or more.

    Returns one row per input row: the id, n_shingles, component_id (smallest id reachable over
    such links, itself included) and kept (whether the id is that smallest one). Words are runs
    without white space, A-Z taken as a-z; a text with fewer than five words is one shingle.

    Null and empty texts have no shingles and link with nothing. Rows that share an id count as
    one document and stay or go together. A row without an id links with nothing, keeps a null
    component_id and is kept. Other columns are ignored; an empty table gives an empty result.

    Equal shingle sets are one class from the start. A first round links every class to one
    less edited class it shares most rare values with, which joins large groups of copies by as
    many links as they have members; a second round checks all remaining pairs between different
    groups, so no link between groups is lost and none is checked within a group.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketched = written(
        docs.mapInArrow(_sketches, f"id {id_type}, n_shingles bigint, sum1 bigint, sum2 bigint, sketch array<bigint>, parity array<bigint>"),
        "sketches",
    )
    docs = docs.where("id IS NOT NULL")
    known = sketched.where("id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "sum1", "sum2"]
    classes = written(known.groupBy(*same).agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("n")), "classes")
    copies = classes.where("n > 1").drop("n")
    copies = written(known.join(copies, same).select(F.col("class").alias("a"), F.col("id").alias("b")).where("a <> b"), "copies")
    # A document that is no copy leads its class. Only those that may be copies, by the bit map, are looked up.
    copied = id_map(copies.select(F.col("b").alias("id")))
    leaders = not_in_map(known, copied).union(in_map(known, copied).join(classes.select(F.col("class").alias("id")), "id", "left_semi"))

    index = written(_rare_values(leaders), "rare-values")
    least_edited = F.max(F.struct("left", "id", "n_shingles", "parity")).alias("first")
    meeting = ["n_shingles", "left", "parity"]
    met = (
        index.join(index.groupBy("value").agg(least_edited), "value")
        .where((F.col("id") != F.col("first.id")) & _can_agree(*(F.col(f"{side}{c}") for side in ("", "first.") for c in meeting)))
        .groupBy("id", F.col("first.id").alias("a")).agg(F.count(F.lit(1)).alias("n"))
    )
    stars = met.groupBy("id").agg(F.max(F.struct("n", "a"))["a"].alias("a"))
    stars = written(_confirmed(stars.select("a", F.col("id").alias("b")), docs, known), "star-links")

    groups = components(stars)
    index = index.join(groups, F.col("id") == F.col("node"), "left").select(
        "value", "id", *meeting, "earlier", F.coalesce("component", "id").alias("group")
    )
    index = written(index, "grouped-values")
    # Of two members of different groups, one at least lies outside the largest group of a list.
    largest = (
        index.groupBy("value", "group").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("value", "largest")
    )
    mixed = index.join(largest, "value")
    outside = mixed.where("group <> largest").select("value", *(F.col(c).alias(f"x_{c}") for c in ("id", *meeting, "earlier", "group")))
    pairs = (
        mixed.join(outside, "value")
        .where((F.col("group") != F.col("x_group")) & ((F.col("group") == F.col("largest")) | (F.col("id") < F.col("x_id"))))
        .where(_can_agree(*(F.col(f"{side}{c}") for side in ("", "x_") for c in meeting)))
        # Each pair passes once, at the first value it has in common.
        .where(~F.arrays_overlap("earlier", "x_earlier"))
        .select(F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b"))
    )
    rest = _confirmed(pairs, docs, known)

    groups = components(copies.union(stars).union(rest))
    component = F.coalesce("component", "id")
    return sketched.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table."""
    return near_duplicates(load_table(spark, tables, "documents"))
