"""Reductions to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the `values` of the row with the greatest `order` tuple.

    Written as a max over a struct whose leading fields are the order columns, so the
    reduction is combined map-side before the shuffle: a key holding a third of all rows
    costs one partial result per task, not one task holding all its rows. Rows equal in the
    order columns are expected to be copies; among different ones the greatest values win.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *values]]
    )
