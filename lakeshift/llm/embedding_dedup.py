"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine reaches a set height, that is, if the
vector lies in the cap around the direction. Two vectors a small angle apart share most of their
caps, and two others hardly any. The directions are products of small random codes: the space is
turned at random and cut into blocks, each with a code of its own, and every choice of one word
per block is a direction. So a vector's caps are decoded block by block, dropping beginnings that
cannot reach the height any more, without looking at all directions.

Vectors that share a label and a cap are compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import components, written
from lakeshift.session import load_table

LEAST_COSINE = 0.98
# Independent turns of the space with two blocks, and how many more each further block takes: caps
# of more blocks are spread less evenly, so two near vectors share one under fewer of the turns.
TURNS = 4
TURNS_PER_BLOCK = 6
# The mean number of caps a vector lies in under each turn.
CAPS = 24
# The number of directions grows with the data, so that a cap holds about as many vectors at any size.
DIRECTIONS_PER_VECTOR = 16
LARGEST_CODE = 1024


def code_sizes(n_vectors: int) -> tuple[int, ...]:
    """Words in the code of each block: enough blocks of one size for the directions that are needed."""
    needed = max(4096, DIRECTIONS_PER_VECTOR * n_vectors)
    blocks = 2
    while LARGEST_CODE**blocks < needed:
        blocks += 1
    return (2 ** int(np.ceil(np.log2(needed) / blocks)),) * blocks


def turns(sizes: tuple[int, ...]) -> int:
    """How many turns of the space find practically all near vectors with codes of these sizes."""
    return TURNS + TURNS_PER_BLOCK * (len(sizes) - 2)


@lru_cache(maxsize=64)
def _filters(width: int, sizes: tuple[int, ...], turn: int) -> tuple[np.ndarray, list[np.ndarray], list[slice], float]:
    """A random rotation, the code and the coordinates of each block, and the height of the caps."""
    random = np.random.default_rng([width, turn, *sizes])
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
    edges = np.linspace(0, width, len(sizes) + 1).astype(int)
    blocks = [slice(a, b) for a, b in zip(edges, edges[1:])]
    codes = []
    for size, block in zip(sizes, blocks):
        code = random.standard_normal((size, block.stop - block.start))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(len(sizes)))
    return rotation, codes, blocks, _cap_height(width, CAPS / float(np.prod([float(s) for s in sizes])))


def _cap_height(width: int, share: float) -> float:
    """The cosine with a fixed direction that the given share of random directions reaches."""
    cosine = np.linspace(1, 0, 200_001)
    above = np.cumsum((1 - cosine**2) ** ((width - 3) / 2))
    return float(cosine[np.searchsorted(above, 2 * share * above[-1])])


def caps(vectors: np.ndarray, sizes: tuple[int, ...], turn: int) -> tuple[np.ndarray, np.ndarray]:
    """All caps of unit vectors: the row of the vector and the number of the direction."""
    rotation, codes, blocks, height = _filters(vectors.shape[1], sizes, turn)
    turned = vectors @ rotation
    scores = [turned[:, block] @ code.T for code, block in zip(codes, blocks)]
    best_rest = np.cumsum([s.max(1) for s in scores[::-1]], axis=0)[::-1]
    rows, numbers, reached = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors))
    for block, score in enumerate(scores):
        rest = best_rest[block + 1] if block + 1 < len(scores) else np.zeros(len(vectors))
        total = reached[:, None] + score[rows]
        at, word = np.nonzero(total >= (height - rest[rows])[:, None])
        rows, numbers, reached = rows[at], numbers[at] * len(codes[block]) + word, total[at, word]
    return rows, numbers


def _unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector scaled to length 1 in double precision; None for null, zero and non-finite ones."""
    found = []
    for value in column:
        vector = None if value.as_py() is None else np.array(value.values.to_numpy(zero_copy_only=False), dtype=np.float64)
        if vector is None or not len(vector) or not np.isfinite(vector).all() or not vector.any():
            found.append(None)
            continue
        vector = vector / np.abs(vector).max()
        found.append(vector / np.linalg.norm(vector))
    return found


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the vector's width and a digest that equal vectors share."""
    for batch in batches:
        vectors = _unit_vectors(batch.column(2))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), batch.column(1),
                pa.array([None if v is None else v.tolist() for v in vectors], pa.list_(pa.float64())),
                pa.array([None if v is None else len(v) for v in vectors], pa.int32()),
                pa.array([None if v is None else blake2b((v + 0.0).tobytes(), digest_size=16).digest() for v in vectors], pa.binary()),
            ],
            ["id", "label", "vector", "width", "digest"],
        )


def _capped(sizes: tuple[int, ...]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(2).to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                places = np.flatnonzero(widths == width)
                for first in range(0, len(places), 256):
                    at = places[first: first + 256]
                    part = batch.take(pa.array(at))
                    vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(at), width)
                    # Short vectors get zeros as further coordinates, which change no cosine.
                    padded = np.zeros((len(at), max(width, 4 * len(sizes))))
                    padded[:, :width] = vectors
                    for turn in range(turns(sizes)):
                        rows, numbers = caps(padded, sizes, turn)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(rows)), pa.array(numbers * turns(sizes) + turn, pa.int64())], ["group", "cap"]
                        )

    return find


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose vectors have a cosine of at least the limit."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            left, right = (part.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
            starts = np.cumsum([0, *(len(x) for x in part.column(2))])[:-1]
            yield part.select(["a", "b"]).filter(pa.array(np.add.reduceat(left * right, starts) >= LEAST_COSINE))


def near_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine is 0.98 or more, and group them.

    Returns per input row: the id, n_links (other vectors linked directly), component_id (smallest
    id reachable by links, itself included) and kept (whether the id is that one). Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing, nor do rows without
    a label; vectors of different length never link. Rows without an id link with nothing, have a
    null component_id and are kept. Rows that share an id are separate vectors that stay or go together.
    Equal vectors are compared once, and their links are counted for each copy.
    """
    id_type = rows.schema[id_column].dataType.simpleString()
    label_type = rows.schema[label_column].dataType.simpleString()
    rows = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    signed = rows.mapInArrow(_signed, f"id {id_type}, label {label_type}, vector array<double>, width int, digest binary")
    signed = written(signed, "unit-vectors")
    usable = signed.where("id IS NOT NULL AND label IS NOT NULL AND digest IS NOT NULL")
    same = ["label", "digest"]
    groups = usable.groupBy(*same).agg(F.min("id").alias("group"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("width").alias("width"))
    # One id may belong to vectors of different groups, so groups are numbered by their content.
    groups = written(groups.withColumnRenamed("group", "least").withColumn("group", F.xxhash64(*same)), "vector-groups")
    members = usable.select("id", F.xxhash64(*same).alias("group"))

    found = groups.select("group", "vector", "width").mapInArrow(_capped(code_sizes(groups.count())), "group bigint, cap bigint")
    found = written(found.join(groups.select("group", "label"), "group"), "caps")
    other = found.withColumnRenamed("group", "b")
    pairs = found.withColumnRenamed("group", "a").join(other, ["label", "cap"]).where("a < b").select("a", "b").distinct()
    side = lambda name: groups.select(F.col("group").alias(name), F.col("vector").alias(f"vector_{name}"), F.col("width").alias(f"width_{name}"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").where("width_a = width_b").select("a", "b", "vector_a", "vector_b")
    links = written(compared.mapInArrow(_near, "a bigint, b bigint"), "vector-links")

    both = links.union(links.select("b", "a"))
    outside = both.join(groups.select(F.col("group").alias("b"), "copies"), "b").groupBy(F.col("a").alias("group")).agg(F.sum("copies").alias("outside"))
    counts = groups.join(outside, "group", "left").select("group", "least", (F.col("copies") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"))

    # Between ids: every group hangs on its smallest id, and linked groups join theirs.
    least = counts.select("group", "least")
    joined = links.join(least.select(F.col("group").alias("a"), F.col("least").alias("x")), "a").join(least.select(F.col("group").alias("b"), F.col("least").alias("y")), "b")
    hung = members.join(least, "group").select(F.col("least").alias("a"), F.col("id").alias("b"))
    component = components(joined.select(F.col("x").alias("a"), F.col("y").alias("b")).union(hung))

    signed = signed.withColumn("group", F.when(F.expr("id IS NOT NULL AND label IS NOT NULL AND digest IS NOT NULL"), F.xxhash64(*same)))
    reached = F.coalesce("component", "id")
    return (
        signed.select("id", "group").join(counts.select("group", "n_links"), "group", "left")
        .join(component, F.col("id") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            reached.alias("component_id"), F.coalesce(F.col("id") == reached, F.lit(True)).alias("kept"),
        )
    )


def near_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the `embeddings` table."""
    return near_vectors(load_table(spark, tables, "embeddings"))
