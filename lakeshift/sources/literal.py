"""Small tables built from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: Sequence[str] | StructType | str) -> DataFrame:
    """Make a table from rows held by the driver, for seed and lookup tables only.

    `schema` is a list of column names (types inferred; Python ints become bigint) or a DDL
    string / StructType, which empty or all-null input needs.
    """
    return spark.createDataFrame(list(rows), schema)
