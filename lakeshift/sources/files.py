"""Scans of columnar datasets.

Every scan takes the schema stored in the files, so Spark's own rules apply: a missing path
raises PATH_NOT_FOUND and a folder without data files raises UNABLE_TO_INFER_SCHEMA (it is
never read as an empty table). Filters and projections applied later reach the file reader as
pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType


def read_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a Parquet dataset (a file or a folder of part files)."""
    return spark.read.options(**options).parquet(path)


def read_orc(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read an ORC dataset (a file or a folder of part files)."""
    return spark.read.options(**options).orc(path)


def read_orc_tree(spark: SparkSession, root: str, merge_schema: bool = False) -> DataFrame:
    """Read every ORC file anywhere under `root`, ignoring files of other formats.

    Nested folders are walked recursively (folder names are not turned into columns), and only
    files ending in `.orc` are opened, so Parquet or CSV files in the same tree cause no error.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.orc")
        .option("mergeSchema", str(merge_schema).lower())
        .orc(root)
    )


def read_merged(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dataset whose files carry different column sets; returns the union of columns.

    Columns missing from a file read as null for that file's rows. Without schema merging Spark
    would take the schema of one file and silently drop the others' extra columns.
    """
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def read_partitioned(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    partition_types: dict[str, str] | None = None,
) -> DataFrame:
    """Read a dataset laid out in `column=value` folders; folder values become columns.

    `partition_types` gives folder columns their SQL types (for example
    ``{"load_date": "date", "source_format": "string"}``); the reader then takes the values from
    the folder names as written, so ``007`` stays that text. Types of other folder columns are
    inferred. A filter on a folder column prunes whole folders (`PartitionFilters` in the plan)
    instead of reading them.
    """
    df = spark.read.format(fmt).load(path)
    if not partition_types:
        return df
    schema = df.schema
    for name, sql_type in partition_types.items():
        schema[name].dataType = DataType.fromDDL(sql_type)
    return spark.read.format(fmt).schema(schema).load(path)
