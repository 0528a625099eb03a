"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from lakeshift.functions.specs import (
    SECRET_KEY_MARKER,
    SECRET_KEY_SUFFIX,
    image_version,
    memory_mib,
    name_violation,
    storage_uri_parts,
)
from lakeshift.functions.states import (
    FAILED_STATES,
    KNOWN_STATES,
    SUCCEEDED_STATE,
    invalid_state_reason,
    verdict,
)

__all__ = [
    "FAILED_STATES",
    "KNOWN_STATES",
    "SECRET_KEY_MARKER",
    "SECRET_KEY_SUFFIX",
    "SUCCEEDED_STATE",
    "image_version",
    "invalid_state_reason",
    "memory_mib",
    "name_violation",
    "storage_uri_parts",
    "verdict",
]
