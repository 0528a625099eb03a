"""Mixing the sources of a corpus to target weights.

The words of every source are added up, and each source gets a share of all words by its weight. The
ratio of target to size is the source's repetition rate: a document is taken as often as the rate has
wholes, and once more by a draw whose probability is the fraction left. A draw is a hash of document
and seed, so it needs no state and falls the same way on every run.

A few very long documents can make one draw over a source miss its target by far. Several seeds are
therefore added up in the same pass, and each source uses the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import numbered, written
from lakeshift.session import load_table

# Weights that the sources take in turn, ordered by name with the missing name last.
WEIGHTS = (5, 2, 1)
# No document is taken more often than this.
MOST_REPEATS = 3
SEEDS = 32
_WORD = r"[^\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on key and seed only."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) * F.lit(2.0**-53)


def turn_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds `weight`: the given weights in turn over the rows ordered by `source`, null last."""
    ranked = numbered(sources, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    return ranked.withColumn("weight", weight).drop("number")


def source_targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds `target` to rows (source, source_size, weight): each source's share of all words by weight.

    No target is above `most_repeats` times the source's size; what is cut off there goes to the other
    sources by weight until none is above. Targets add up to all words.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    totals = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    level, full = (totals["words"] or 0) / (totals["weight"] or 1), -1
    while True:
        above = most <= F.col("weight") * F.lit(float(level))
        found = sources.agg(
            F.count_if(above).alias("full"),
            F.coalesce(F.sum(F.when(above, most)), F.lit(0.0)).alias("fixed"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"),
        ).first()
        if found["full"] == full or not found["weight"]:
            break
        level, full = (totals["words"] - found["fixed"]) / found["weight"], found["full"]
    return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(float(level))))


def _planned(docs: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Rows (row, size, source_size, target, copies), one for each row of `docs`, which `row` holds whole."""
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        docs["source"].cast("string").alias("source"),
        F.xxhash64(docs["doc_id"], docs["text"]).alias("key"),
        _words(docs["text"]).alias("size"),
    )
    sized = written(rows.select("source", "key", "size"), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(written(turn_weights(sources, weights), "sources"), most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = sources.select(
        F.col("source").alias("name"), "source_size", "target",
        F.floor(rate).alias("wholes"), (rate - F.floor(rate)).alias("fraction"),
    )
    of_source = F.col("source").eqNullSafe(F.col("name"))
    drawn = [
        F.sum(F.when(_draw(F.col("key"), F.lit(seed)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{seed}")
        for seed in range(SEEDS)
    ]
    missing = lambda seed: F.abs(F.col("wholes") * F.col("source_size") + F.col(f"s{seed}") - F.col("target"))
    nearest = F.array_min(F.array(*(F.struct(missing(seed).alias("missing"), F.lit(seed).alias("seed")) for seed in range(SEEDS))))
    plan = ["name", "source_size", "target", "wholes", "fraction"]
    seeded = sized.join(sources, of_source).groupBy(*plan).agg(*drawn).select(*plan, nearest["seed"].alias("seed"))
    seeded = written(seeded, "source-seeds")
    extra = F.when(_draw(F.col("key"), F.col("seed")) < F.col("fraction"), 1).otherwise(0)
    return rows.join(seeded, of_source).select(
        "row", "size", "source_size", "target", (F.col("wholes") + extra).cast("int").alias("copies")
    )


def document_repeats(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """How often a mix of the sources takes each document.

    `docs` has doc_id, text and source; other columns are ignored, whatever their names. Returns one row
    per input row: doc_id, size (words of the text), source_size and target (words of its source there
    are, and wanted), taken (words the mix takes, repeats counted) and copies.

    Null and empty texts have no words. Rows without a source form a source of their own, the last one.
    Rows equal in id and text are taken equally often. A source without words has target 0 and is not
    taken. An empty table gives an empty result.
    """
    return _planned(docs, weights, most_repeats).select(
        F.col("row.doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mix itself: every row of `docs`, with all its columns, as often as `document_repeats` says."""
    taken = _planned(docs, weights, most_repeats).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Repeats of every document in a weighted mix of the `documents` table."""
    return document_repeats(load_table(spark, tables, "documents"))
