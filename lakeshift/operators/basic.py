"""Filters, counts, previews and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest list of lookup values shipped whole to every task; longer lists are joined by
# shuffling both sides on the value instead.
BROADCAST_MAX_VALUES = 100_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where `column` equals the literal `value`; every column kept.

    Text compares exactly (case-sensitive, no trimming or Unicode normalisation) and nulls
    never match. The column name resolves case-insensitively and an unknown name raises
    UNRESOLVED_COLUMN. Under ANSI mode, a numeric column compared with non-numeric text raises
    CAST_INVALID_INPUT rather than matching nothing. The predicate reaches the file scan as a
    pushed filter.
    """
    return df.filter(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: DataFrame | Sequence, value_column: str = "value") -> DataFrame:
    """Rows whose `column` equals any listed value, each row kept as often as it occurs.

    `values` is a Python sequence or a one-column table of values; a value listed twice does
    not duplicate rows (left semi join). The value list is broadcast only when its row count
    and byte size are measured below the broadcast limits; otherwise both sides are shuffled
    on the value, where adaptive execution splits a hot value across tasks.
    """
    spark = df.sparkSession
    if not isinstance(values, DataFrame):
        distinct = sorted({v for v in values if v is not None}, key=repr)
        values = spark.createDataFrame([(v,) for v in distinct], f"{value_column} {df.schema[column].dataType.simpleString()}")
    lookup = values.select(F.col(value_column).alias("_lookup_value")).where(F.col("_lookup_value").isNotNull()).distinct()
    size = lookup.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.col("_lookup_value").cast("string"))), F.lit(0)).alias("bytes"),
    ).first()
    if size["n"] <= BROADCAST_MAX_VALUES and size["bytes"] <= BROADCAST_MAX_BYTES:
        lookup = F.broadcast(lookup)
    return df.join(lookup, F.col(column) == F.col("_lookup_value"), "left_semi")


def count_rows(df: DataFrame, alias: str = "total_rows") -> DataFrame:
    """One row holding the number of rows (repeats and all-null rows count; empty gives 0)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first `n` rows, in the given order when one is given.

    An ordered preview plans as a top-k (each task keeps its n best rows) rather than a full
    sort. Values are not shortened; `DataFrame.show` shortens cells only when printing.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `fraction`; the same seed and files give the same rows."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def top_values(df: DataFrame, column: str, n: int, count_alias: str = "occurrences") -> DataFrame:
    """The `n` most frequent non-null values of `column` with their counts (ties by value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_alias))
    return counts.orderBy(F.col(count_alias).desc(), F.col(column).asc()).limit(n)


def most_frequent(df: DataFrame, column: str):
    """The most frequent non-null value of `column` (ties go to the smallest), or None."""
    row = top_values(df, column, 1).first()
    return None if row is None else row[0]
