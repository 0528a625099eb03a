"""Table operators built from Spark DataFrame operations."""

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
from lakeshift.operators.ordered import prefix_aggregate

__all__ = [
    "count_rows",
    "filter_equals",
    "filter_in",
    "latest_per_key",
    "most_frequent",
    "prefix_aggregate",
    "preview",
    "sample_rows",
    "top_values",
]
