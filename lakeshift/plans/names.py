"""Names that an exact lookup misses because they are written in more than one way."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshift.session import load_table


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Text with accents in composed form (NFC), for which Spark has no function."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def name_lookup_misses(people: DataFrame) -> DataFrame:
    """Names written in several ways that differ in case, white space or accent encoding only.

    Per name: how many ways, the number of records, the most frequent way (on a tie the smallest
    text), and the records written otherwise, which an exact lookup of that one does not find.
    Null and blank names are left out. Records are counted per way of writing first, so a very
    frequent name is one row by the time it is normalised and grouped.
    """
    written = people.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    plain = F.trim(F.regexp_replace(F.lower(_composed("name")), r"[ \t\n\r]+", " "))
    first = F.min(F.struct((-F.col("n")).alias("rank"), "name"))
    return (
        written.select(plain.alias("lookup_name"), "name", "n").where("lookup_name <> ''")
        .groupBy("lookup_name").agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("records"), first.alias("first"))
        .where("spellings > 1")
        .select(
            "lookup_name", "spellings", "records", F.col("first.name").alias("common_name"),
            (F.col("records") + F.col("first.rank")).alias("missed_records"),
        )
    )


def name_lookup_misses_job(spark: SparkSession, root: str) -> DataFrame:
    return name_lookup_misses(load_table(spark, root, "people"))


# The same result in DuckDB's SQL.
NAME_LOOKUP_MISSES_SQL = r"""
WITH written AS (
  SELECT name, trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\r]+', ' ', 'g')) AS lookup_name, count(*) AS n
  FROM people WHERE name IS NOT NULL GROUP BY name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lookup_name ORDER BY n DESC, name) AS place FROM written WHERE lookup_name <> ''
)
SELECT lookup_name, count(*) AS spellings, sum(n)::BIGINT AS records, max(name) FILTER (WHERE place = 1) AS common_name,
       coalesce(sum(n) FILTER (WHERE place > 1), 0)::BIGINT AS missed_records
FROM ranked GROUP BY lookup_name HAVING count(*) > 1
"""
