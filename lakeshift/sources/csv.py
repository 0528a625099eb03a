"""CSV export.

Spark's default CSV text (comma-separated, no header, a folder of part files) is lossy: it
trims surrounding spaces on write, writes timestamps to the millisecond, and a default read
turns empty strings into nulls and splits values holding line breaks. The lossless option set
below keeps every value: a header line, quotes escaped by doubling, a null marker distinct from
the empty string, untrimmed text, microsecond timestamps with their offset, and multi-line
parsing on read with the schema given up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshift.sources.folders import write_folder

# Marker written for null values. U+2400 (SYMBOL FOR NULL) does not occur in ordinary text;
# a string equal to it would read back as null.
NULL_MARKER = "␀"

# Character that would escape the quote-escaping character. The parser's default for it is
# NUL, which then vanishes from quoted values (after a doubled quote or a line break);
# U+FDD0 is a Unicode noncharacter, reserved for internal use and absent from interchanged
# text, so only the pair U+FDD0 + '"' could be misread.
_QUOTE_ESCAPE_ESCAPE = "\ufdd0"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_SHARED_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": _QUOTE_ESCAPE_ESCAPE,
    "nullValue": NULL_MARKER,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text parsed across lines can't be split, so one task reads each file whole. A limit on its records keeps
# that task small, however many rows the task that wrote them had.
RECORDS_PER_FILE = 100_000

LOSSLESS_WRITE_OPTIONS = {**_SHARED_OPTIONS, "maxRecordsPerFile": str(RECORDS_PER_FILE)}
LOSSLESS_READ_OPTIONS = {**_SHARED_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Write `df` as CSV text with Spark's defaults unless options say otherwise.

    No file holds more than RECORDS_PER_FILE records; for very long rows, set `maxRecordsPerFile` lower.
    The default mode replaces the target's earlier contents once all rows are written; a target that holds
    the table's own input is refused (see `write_folder`).
    """
    write_folder(df, path, "csv", mode, **{"maxRecordsPerFile": str(RECORDS_PER_FILE), **options})


def write_csv_lossless(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """Write `df` as CSV that `read_csv_lossless` with the same schema returns unchanged."""
    write_csv(df, path, mode, **{**LOSSLESS_WRITE_OPTIONS, **options})


def read_csv_lossless(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Read CSV written by `write_csv_lossless`, with the table's schema given up front.

    Multi-line parsing reads each file in one task, so parallelism comes from the number of
    part files the export wrote, which grows with its rows.
    """
    return spark.read.schema(schema).options(**LOSSLESS_READ_OPTIONS).option("recursiveFileLookup", "true").csv(path)
