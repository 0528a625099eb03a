"""Reading and writing datasets kept in folders of Parquet, ORC or CSV files."""

from lakeshift.sources.csv import (
    LOSSLESS_READ_OPTIONS,
    LOSSLESS_WRITE_OPTIONS,
    NULL_MARKER,
    read_csv_lossless,
    write_csv,
    write_csv_lossless,
)
from lakeshift.sources.files import (
    read_merged,
    read_orc,
    read_orc_tree,
    read_parquet,
    read_partitioned,
)
from lakeshift.sources.folders import SelfOverwriteError, assert_not_input_of, write_folder
from lakeshift.sources.literal import from_rows
from lakeshift.sources.object_store import (
    MissingCredentialsError,
    account_key_property,
    authenticate_from_env,
    blob_path,
    container_uri,
)

__all__ = [
    "LOSSLESS_READ_OPTIONS",
    "LOSSLESS_WRITE_OPTIONS",
    "NULL_MARKER",
    "MissingCredentialsError",
    "SelfOverwriteError",
    "account_key_property",
    "assert_not_input_of",
    "authenticate_from_env",
    "blob_path",
    "container_uri",
    "from_rows",
    "read_csv_lossless",
    "read_merged",
    "read_orc",
    "read_orc_tree",
    "read_parquet",
    "read_partitioned",
    "write_csv",
    "write_csv_lossless",
    "write_folder",
]
