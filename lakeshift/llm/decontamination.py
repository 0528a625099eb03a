"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short test item hidden in a long document has almost no Jaccard similarity with it, so the
search asks for containment: which share of the item's five-word shingles the document holds.
Every item keeps the smallest hashes of its shingles, under one hash function for all texts. How
many depends on its size class: just more than may be missing from a document that still contains
the item, so a contaminated document always holds one of them. The pairs found are then decided on
all shingles of the item. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import written
from lakeshift.session import load_table

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.75
# A table of at most so many 64-bit values is sent to every task; a larger one is shuffled.
BROADCAST_VALUES = 4_000_000


def _shingles(text: str, widths: Sequence[int] = ()) -> Column:
    """Hashes of the runs of five words of a text column, and of the runs of as many words as `widths` says.

    Without widths, fewer than five words are one run, and no words none.
    """
    words = F.filter(F.split(F.lower(F.col(text)), "[ \t-\r]+"), lambda w: w != "")
    none = F.array().cast("array<bigint>")

    def runs(w: Column, n: int) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(n))))
        return F.when(F.size(w) >= n, each)

    def found(w: Column) -> Column:
        if widths:
            return F.concat(*(F.coalesce(runs(w, n), none) for n in (SHINGLE_WORDS, *widths)))
        return F.coalesce(runs(w, SHINGLE_WORDS), F.when(F.size(w) > 0, F.array(F.xxhash64(w))), none)

    # A one-element array binds the words once for all uses.
    return F.get(F.transform(F.array(words), found), F.lit(0))


def _sized(table: DataFrame, values: str = "2") -> DataFrame:
    """`table`, marked for broadcast if the measured number of values in it allows it; `values` counts those of a row."""
    return F.broadcast(table) if (table.agg(F.sum(F.expr(values))).first()[0] or 0) <= BROADCAST_VALUES else table


def contained_items(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of whose distinct shingles it holds 75 percent or more.

    Returns (id_column, item_column, item_shingles, shared_shingles, containment). Words are parted
    by white space and compared without regard to case. An item with fewer than five words is one
    shingle, found wherever a document holds those words in a row. Null and empty texts, and rows without an id, are in no
    pair. Rows that share an id count as one text each, and the best match is returned once.
    """
    items = written(
        items.select(
            F.col(item_column).alias("item"), F.array_distinct(_shingles(item_text_column)).alias("shingles"),
            F.size(F.filter(F.split(item_text_column, "[ \t-\r]+"), lambda w: w != "")).alias("n_words"),
        )
        .where("item IS NOT NULL AND size(shingles) > 0"),
        "benchmark-items",
    )
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    short = [row["n_words"] for row in items.where(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect()]
    items = items.drop("n_words")
    # Size classes end at powers of two; all items of a class keep as many values as its largest needs.
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    kept = (F.floor(size_class * (1 - LEAST_CONTAINED)) + 1).cast("int")
    sketches = written(items.select("item", F.explode(F.slice(F.array_sort("shingles"), 1, kept)).alias("value")), "item-sketches")

    met = docs.select("id", F.explode(_shingles("text", short)).alias("value")).join(_sized(sketches), "value")
    pairs = written(met.select("id", "item").distinct(), "possible-leaks")

    suspects = docs.join(_sized(pairs.select("id").distinct()), "id", "left_semi")
    found = suspects.select("id", F.array_distinct(_shingles("text", short)).alias("held")).join(pairs, "id").join(_sized(items, "size(shingles) + 1"), "item")
    total, shared = F.size("shingles"), F.size(F.array_intersect("shingles", "held"))
    matches = found.select("id", "item", total.alias("item_shingles"), shared.alias("shared_shingles"))
    best = matches.groupBy("id", "item").agg(F.max(F.struct("shared_shingles", "item_shingles")).alias("best"))
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return (
        best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.item_shingles", "best.shared_shingles")
        .withColumn("containment", containment).where(F.col("containment") >= LEAST_CONTAINED)
    )


def contained_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """Items of the `benchmark` table that `documents` contain."""
    return contained_items(load_table(spark, tables, "documents"), load_table(spark, tables, "benchmark"))
