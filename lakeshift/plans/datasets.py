"""Jobs over datasets of person records (`people`) kept as Parquet, ORC or CSV folders.

These are the count, fetch-by-name and CSV-export jobs, with their variants: counting many
folders at once, looking up many names in one pass, previews in a fixed order, samples,
deduplication of re-delivered files, and exports that read back unchanged.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.operators.basic import (
    count_rows,
    filter_equals,
    filter_in,
    most_frequent,
    preview,
    sample_rows,
    top_values,
)
from lakeshift.operators.keyed import latest_per_key
from lakeshift.sources.csv import read_csv_lossless, write_csv, write_csv_lossless
from lakeshift.sources.files import read_orc, read_orc_tree, read_parquet
from lakeshift.sources.folders import write_folder
from lakeshift.sources.literal import from_rows
from lakeshift.sources.object_store import authenticate_from_env
from lakeshift.session import hadoop_path, load_table, table_path, work_dir

PREVIEW_ROWS = 20
PREVIEW_ORDER = ("person_id", "loaded_at", "source_path")
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
LOOKUP_NAMES = 1000
# Most records of a file in a sorted dataset, and how many records one task sorts.
RECORDS_PER_FILE = 100_000
RECORDS_PER_TASK = 300_000
_BLOB_SCHEMES = ("wasb://", "wasbs://", "abfs://", "abfss://")


def count_dataset_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row with `total_rows`: every row of every Parquet file under `path`, in nested folders too.

    Nothing is filtered or deduplicated. A missing path or a folder without data files is an
    error, not a count of 0. Spark plans this as a scan reading no columns, per-task partial
    counts and one final sum.
    """
    return count_rows(read_parquet(spark, path, recursiveFileLookup="true"))


def count_and_report(spark: SparkSession, path: str) -> DataFrame:
    """Count the Parquet dataset at `path` once, print 'Total Rows: N' to the job's log, and return the count as a table."""
    total = count_dataset_rows(spark, path).first()["total_rows"]
    print(f"Total Rows: {total}")
    return spark.createDataFrame([(total,)], "total_rows long")


def count_dataset_main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line job: count the Parquet dataset folder given as the one argument and log the total."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 1:
        raise SystemExit("usage: count_dataset PATH")
    spark = spark or SparkSession.builder.appName("count-dataset").getOrCreate()
    return count_and_report(spark, args[0]).first()["total_rows"]


def fetch_records(spark: SparkSession, root: str, value, column: str = "name") -> DataFrame:
    """Every record of the ORC files under `root` whose `column` equals `value` exactly.

    A blob-storage root is authenticated first with the account name and key from the
    environment (missing ones raise, the key is never logged). Files of other formats under
    the root are ignored. The equality reaches the ORC reader as a pushed filter.
    """
    if root.startswith(_BLOB_SCHEMES):
        authenticate_from_env(spark)
    return filter_equals(read_orc_tree(spark, root), column, value)


def fetch_and_preview(spark: SparkSession, root: str, value, column: str = "name") -> DataFrame:
    """Fetch the matching records, print up to 20 of them to the driver log, and return them all."""
    matches = fetch_records(spark, root, value, column)
    matches.show(PREVIEW_ROWS)
    return matches


def fetch_records_main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Command-line job: fetch records named VALUE under ROOT and print up to 20 of them."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        raise SystemExit("usage: fetch_records ROOT VALUE")
    spark = spark or SparkSession.builder.appName("fetch-records").getOrCreate()
    fetch_and_preview(spark, args[0], args[1])


def export_csv(df: DataFrame, target: str) -> DataFrame:
    """Write `df` as lossless CSV into `target` (replacing it) and return the rows read back.

    A target that holds any of the table's input files is refused before anything is removed.
    """
    write_csv_lossless(df, target)
    return read_csv_lossless(df.sparkSession, target, df.schema)


def export_matches_csv(spark: SparkSession, source_root: str, value, target: str, column: str = "name") -> DataFrame:
    """Export the records of an ORC tree whose `column` equals `value` as CSV; return them read back."""
    return export_csv(fetch_records(spark, source_root, value, column), target)


def export_dataset_csv(spark: SparkSession, source: str, target: str, fmt: str = "orc") -> DataFrame:
    """Convert a whole ORC or Parquet dataset, nested folders included, into a CSV folder; return it read back."""
    reader = {"orc": read_orc, "parquet": read_parquet}[fmt]
    return export_csv(reader(spark, source, recursiveFileLookup="true"), target)


def export_rows(spark: SparkSession, rows: Sequence[Sequence], schema, path: str, show: bool = False) -> DataFrame:
    """Make a small table from literal rows and export it as default CSV text into `path`.

    The target's earlier contents are replaced (comma-separated, no header, a folder of part
    files). With `show`, the table is printed to the driver log first. Returns the table.
    """
    table = from_rows(spark, rows, schema)
    if show:
        table.show()
    write_csv(table, path)
    return table


@dataclass(frozen=True)
class DatasetFolder:
    """A dataset folder to count: its label, path, file format, and for CSV the schema."""

    label: str
    path: str
    fmt: str
    schema: StructType | None = None


def count_each_dataset(spark: SparkSession, folders: Sequence[DatasetFolder]) -> DataFrame:
    """One row per folder with its row count, nested folders included; a missing folder is an error.

    All folders of one format are read in a single scan that reads no columns. Rows are counted per file,
    and each file's count goes to the listed folders above it.
    """
    kinds: dict[tuple, list[DatasetFolder]] = {}
    for folder in folders:
        kinds.setdefault((folder.fmt, folder.schema.json() if folder.schema else None), []).append(folder)
    scans = []
    for (fmt, _), alike in kinds.items():
        paths = [folder.path for folder in alike]
        if fmt == "csv":
            rows = read_csv_lossless(spark, paths, alike[0].schema)
        else:
            rows = spark.read.format(fmt).option("recursiveFileLookup", "true").load(paths)
        scans.append(rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n")))
    files = reduce(DataFrame.unionByName, scans)
    # Files and folders are compared in the encoded form in which Spark names files.
    parts = F.split(F.regexp_replace("file", "^file:/+", "file:/"), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    above = files.select("n", F.explode(above).alias("folder")).groupBy("folder").agg(F.sum("n").alias("n"))
    listed = spark.createDataFrame([(f.label, _address(spark, f.path)) for f in folders], "dataset string, folder string")
    return listed.join(above, "folder", "left").select("dataset", F.coalesce("n", F.lit(0)).cast("long").alias("total_rows"))


def _address(spark: SparkSession, folder: str) -> str:
    """The full, encoded address of a folder; local ones begin with a single slash."""
    path, files = hadoop_path(spark, folder)
    return re.sub("^file:/+", "file:/", files.makeQualified(path).toUri().toString().rstrip("/"))


def sort_dataset(spark: SparkSession, source: str, target: str, column: str = "name") -> DataFrame:
    """Copy an ORC dataset into `target` in the order of a text column, and list what range each file holds.

    Returns one row per file with records: file, records, nameless (records without a value), first_name and
    last_name. Records without a value come first. No file exceeds RECORDS_PER_FILE; a value on more records
    goes on in the next file. Ties are ordered by a hash of the record, so that one task never has to sort all
    records of a frequent value. The target's earlier contents are replaced; one that holds the source is refused.
    """
    records = read_orc(spark, source, recursiveFileLookup="true")
    order = [F.col(column).asc_nulls_first(), F.xxhash64(*records.columns)]
    tasks = max(1, count_rows(records).first()["total_rows"] // RECORDS_PER_TASK)
    ordered = records.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    write_folder(ordered, target, "orc", maxRecordsPerFile=str(RECORDS_PER_FILE))
    return spark.read.schema(records.schema).orc(target).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col(column).isNull()).alias("nameless"),
        F.min(column).alias("first_name"), F.max(column).alias("last_name"),
    )


def dedupe_people_records(people: DataFrame) -> DataFrame:
    """One record per person_id: the latest load (greatest loaded_at, then source_path)."""
    others = [c for c in people.columns if c not in ("person_id", "loaded_at", "source_path")]
    latest = latest_per_key(people, ["person_id"], ["loaded_at", "source_path"], others)
    return latest.select(*people.columns)


def approx_distinct_names(people: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null names (HyperLogLog++) and the exact row count."""
    return people.agg(
        F.approx_count_distinct("name", relative_error).cast("double").alias("distinct_names"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---- jobs over a folder of tables -------------------------------------------------------


def _people(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "people")


def count_dataset_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Count the people dataset and log the total."""
    return count_and_report(spark, table_path(root, "people"))


def scan_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "people"))


def filter_equals_job(spark: SparkSession, root: str) -> DataFrame:
    """People named like the most frequent name."""
    people = _people(spark, root)
    return filter_equals(people, "name", most_frequent(people, "name"))


def count_matching_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of people rows carrying the most frequent name."""
    people = _people(spark, root)
    matches = filter_equals(people, "name", most_frequent(people, "name"))
    return count_rows(matches, alias="matches")


def fetch_records_for_names_job(spark: SparkSession, root: str) -> DataFrame:
    """People rows whose name is one of the 1,000 most frequent names."""
    people = _people(spark, root)
    names = top_values(people, "name", LOOKUP_NAMES).select(F.col("name").alias("value"))
    return filter_in(people, "name", names)


def preview_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """First 20 people with the most frequent name, by person_id, loaded_at, source_path."""
    people = _people(spark, root)
    matches = filter_equals(people, "name", most_frequent(people, "name"))
    return preview(matches, PREVIEW_ROWS, list(PREVIEW_ORDER))


def preview_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """First 20 submitted specs by app_uid, nested values unchanged."""
    return preview(load_table(spark, root, "app_specs"), PREVIEW_ROWS, ["app_uid"])


def sample_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows(_people(spark, root), SAMPLE_FRACTION, SAMPLE_SEED)


def approx_distinct_names_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_names(_people(spark, root))


def dedupe_people_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate people and store the result as a Parquet table; return the stored table."""
    target = work_dir(spark, "people-deduplicated")
    dedupe_people_records(_people(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def write_csv_default_job(spark: SparkSession, root: str) -> DataFrame:
    """Export people as default CSV text and read it back, one row per record.

    Values may hold line breaks, so the text is parsed across lines. What the default text does not
    keep stays lost: outer spaces, fractions of milliseconds, and the difference between '' and null.
    """
    people = _people(spark, root)
    target = work_dir(spark, "people-csv-default")
    write_csv(people, target)
    return spark.read.schema(people.schema).option("multiLine", "true").csv(target)


def csv_lossless_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Export people as lossless CSV and read it back unchanged."""
    return export_csv(_people(spark, root), work_dir(spark, "people-csv"))


# ---- results stated in SQL (DuckDB, over the tables registered as views) ---------------
# Independent statements of what each job returns, used by the tests to check the jobs.

_MOST_FREQUENT_NAME = """
(SELECT name FROM people WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
"""

PEOPLE_SQL = "SELECT * FROM people"

COUNT_PEOPLE_SQL = "SELECT count(*) AS total_rows FROM people"

MOST_FREQUENT_NAME_ROWS_SQL = f"SELECT * FROM people WHERE name = {_MOST_FREQUENT_NAME}"

COUNT_MATCHING_RECORDS_SQL = f"SELECT count(*) AS matches FROM people WHERE name = {_MOST_FREQUENT_NAME}"

FETCH_RECORDS_FOR_NAMES_SQL = """
SELECT * FROM people WHERE name IN (
  SELECT name FROM people WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1000)
"""

PREVIEW_MATCHES_SQL = f"""
SELECT * FROM people WHERE name = {_MOST_FREQUENT_NAME}
ORDER BY person_id, loaded_at, source_path LIMIT 20
"""

PREVIEW_ROWS_SQL = "SELECT * FROM app_specs ORDER BY app_uid LIMIT 20"

# Rows tied on (loaded_at, source_path) are interchangeable; the job keeps the greatest of the
# remaining columns (nulls lowest), and so does this statement, to compare exactly.
DEDUPE_PEOPLE_RECORDS_SQL = """
SELECT person_id, name, age, city, source_format, source_path, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY person_id
    ORDER BY loaded_at DESC, source_path DESC,
             name DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, source_format DESC NULLS LAST) AS rn
  FROM people) WHERE rn = 1
"""
