"""What a dataset holds: a profile of every column, and how complete each day's load is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

from lakeshift.session import load_table

# Loads that make up the usual amount of a day.
USUAL_LOADS = 7


def _number(column: Column, kind) -> Column:
    """The value of a whole number or a timestamp (in microseconds) as a 64-bit number, null for text."""
    if isinstance(kind, TimestampType):
        return F.unix_micros(column)
    return column.cast("bigint") if isinstance(kind, IntegralType) else F.lit(None).cast("bigint")


def _utc_text(micros: Column) -> Column:
    """A time in UTC as 'YYYY-MM-DD HH:MM:SS.ffffff', whatever the session's time zone."""
    day = F.lit(86_400_000_000)
    rest = F.pmod(micros, day)
    clock = [(rest / unit).cast("bigint") % size for unit, size in ((3_600_000_000, 24), (60_000_000, 60), (1_000_000, 60), (1, 1_000_000))]
    date = F.date_from_unix_date(((micros - rest) / day).cast("int")).cast("string")
    return F.concat_ws(" ", date, F.format_string("%02d:%02d:%02d.%06d", *clock))


def profile_dataset(table: DataFrame) -> DataFrame:
    """One row per column of any table of text, whole numbers and timestamps.

    Returns column_name, type, total_rows, nulls, distinct_values, min_value, max_value, top_value (the most
    frequent one, on a tie the smallest) and top_rows. Values are compared as what they are and given as text.
    A column of another type is an error.

    All columns are profiled in one scan. Equal values are counted before they are shuffled, so a value that
    fills most of a column costs one row per task.
    """
    for field in table.schema:
        if not isinstance(field.dataType, (StringType, IntegralType, TimestampType)):
            raise TypeError(f"cannot profile column {field.name} of type {field.dataType.simpleString()}")
    renamed = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
    values = [
        F.struct(
            F.lit(i).alias("place"), _number(F.col(f"c{i}"), field.dataType).alias("number"),
            (F.col(f"c{i}") if isinstance(field.dataType, StringType) else F.lit(None)).cast("string").alias("text"),
        )
        for i, field in enumerate(table.schema)
    ]
    counts = renamed.select(F.inline(F.array(*values))).groupBy("place", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    is_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    value = F.when(is_value, F.struct("number", "text"))
    found = counts.groupBy("place").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(~is_value, F.col("n"))).alias("nulls"), F.count_if(is_value).alias("distinct_values"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.min(F.when(is_value, F.struct((-F.col("n")).alias("rank"), value.alias("value")))).alias("top"),
    )
    names = [(i, field.name, field.dataType.simpleString(), isinstance(field.dataType, TimestampType)) for i, field in enumerate(table.schema)]
    columns = table.sparkSession.createDataFrame(names, "place int, column_name string, type string, is_time boolean")

    def as_text(value: str) -> Column:
        number = F.col(f"{value}.number")
        return F.coalesce(f"{value}.text", F.when(F.col("is_time") & number.isNotNull(), _utc_text(number)).otherwise(number.cast("string")))

    def amount(name: str | Column) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return columns.join(found, "place", "left").select(
        "column_name", "type", amount("total_rows").alias("total_rows"), amount("nulls").alias("nulls"),
        amount("distinct_values").alias("distinct_values"), as_text("min").alias("min_value"), as_text("max").alias("max_value"),
        as_text("top.value").alias("top_value"), amount(-F.col("top.rank")).alias("top_rows"),
    )


def load_completeness(people: DataFrame) -> DataFrame:
    """Per file format and day: files, records and persons loaded, and the usual number of records.

    The day comes from the first `load_date=YYYY-MM-DD` folder of a record's path; records without one, or with
    a date that doesn't exist, are left out. Days run from the format's first load to the latest load of any
    format, and days without a load have zeros. The usual number is the median of the format's seven loads
    before that day (of fewer, if there are no more), or null.
    """
    folder = F.regexp_extract("source_path", r"^(?:[^/]*/)*?load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    dated = people.withColumn("load_date", folder.try_cast("date")).where("load_date IS NOT NULL")
    loads = dated.groupBy("source_format", "load_date").agg(
        F.count_distinct("source_path").alias("files"), F.count(F.lit(1)).alias("records"), F.count_distinct("person_id").alias("persons")
    )
    # One row a day for each format from here on. Every load also answers for the days up to the next one.
    in_order = Window.partitionBy("source_format").orderBy("load_date")
    latest = dated.agg(F.max("load_date")).scalar()
    loads = loads.select(
        "*", F.collect_list("records").over(in_order.rowsBetween(-USUAL_LOADS, -1)).alias("before"),
        F.collect_list("records").over(in_order.rowsBetween(1 - USUAL_LOADS, 0)).alias("with_this"),
        F.coalesce(F.date_sub(F.lead("load_date").over(in_order), 1), latest).alias("until"),
    )
    days = loads.withColumn("day", F.explode(F.sequence("load_date", "until")))
    loaded = F.col("day") == F.col("load_date")
    usual = F.array_sort(F.when(loaded, F.col("before")).otherwise(F.col("with_this")))
    days = days.withColumn("usual", usual)
    middle = [F.get("usual", F.floor((F.size("usual") - 1 + i) / 2).cast("int")) for i in (0, 1)]
    return days.select(
        "source_format", F.col("day").alias("load_date"),
        *(F.when(loaded, F.col(c)).otherwise(0).alias(c) for c in ("files", "records", "persons")),
        F.when(F.size("usual") > 0, (middle[0] + middle[1]) / 2).alias("usual_records"),
    )


def profile_people_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_dataset(load_table(spark, root, "people"))


def load_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return load_completeness(load_table(spark, root, "people"))


# The same results in DuckDB's SQL.
def _column_profile(name: str, sql_type: str, as_text: str) -> str:
    return f"""
SELECT '{name}' AS column_name, '{sql_type}' AS type, count(*) AS total_rows, count(*) - count({name}) AS nulls,
       count(DISTINCT {name}) AS distinct_values, {as_text.format(f"min({name})")} AS min_value, {as_text.format(f"max({name})")} AS max_value,
       (SELECT {as_text.format(name)} FROM people WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM people WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC LIMIT 1), 0) AS top_rows
FROM people"""


PROFILE_PEOPLE_SQL = " UNION ALL ".join(
    [_column_profile(name, "bigint", "{}::VARCHAR") for name in ("person_id", "age")]
    + [_column_profile(name, "string", "{}") for name in ("name", "city", "source_format", "source_path")]
    + [_column_profile("loaded_at", "timestamp", "strftime(({})::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f')")]
)

LOAD_COMPLETENESS_SQL = r"""
WITH dated AS (
  SELECT *, TRY_CAST(regexp_extract(source_path, '^(?:[^/]*/)*?load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS load_date FROM people
), loads AS (
  SELECT source_format, load_date, count(DISTINCT source_path) AS files, count(*) AS records, count(DISTINCT person_id) AS persons
  FROM dated WHERE load_date IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT source_format, min(load_date) AS first, (SELECT max(load_date) FROM loads) AS last FROM loads GROUP BY source_format
), days AS (
  SELECT source_format, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS load_date FROM spans
)
SELECT d.source_format, d.load_date, coalesce(l.files, 0) AS files, coalesce(l.records, 0) AS records, coalesce(l.persons, 0) AS persons,
       (SELECT median(records)::DOUBLE FROM (
          SELECT records FROM loads e WHERE e.source_format IS NOT DISTINCT FROM d.source_format AND e.load_date < d.load_date
          ORDER BY e.load_date DESC LIMIT 7)) AS usual_records
FROM days d LEFT JOIN loads l ON l.source_format IS NOT DISTINCT FROM d.source_format AND l.load_date = d.load_date
"""
