"""Application states and the verdicts drawn from them.

States compare as exact text: 'completed' or ' COMPLETED' are not 'COMPLETED'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The state that means an application finished successfully.
SUCCEEDED_STATE = "COMPLETED"

# States that mean an application will not complete.
FAILED_STATES = ("FAILED", "UNKNOWN", "SUBMISSION_FAILED")

# Every state an application can report, in lifecycle order.
KNOWN_STATES = (
    "NEW",
    "SUBMITTED",
    "RUNNING",
    "PENDING",
    "COMPLETED",
    "FAILED",
    "SUBMISSION_FAILED",
    "PENDING_RERUN",
    "INVALIDATING",
    "SUCCEEDING",
    "FAILING",
    "UNKNOWN",
)


def verdict(state: Column | str) -> Column:
    """'succeeded', 'failed' or 'pending' (null and unrecognised spellings are pending)."""
    state = F.col(state) if isinstance(state, str) else state
    return (
        F.when(state == F.lit(SUCCEEDED_STATE), F.lit("succeeded"))
        .when(state.isin(*FAILED_STATES), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )


def is_failed(state: Column | str) -> Column:
    """True for a failing final state, false otherwise (null included)."""
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce(state.isin(*FAILED_STATES), F.lit(False))


def is_succeeded(state: Column | str) -> Column:
    """True only for exactly 'COMPLETED'."""
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce(state == F.lit(SUCCEEDED_STATE), F.lit(False))


def invalid_state_reason(state: Column | str) -> Column:
    """Null for a known state, else 'missing_state' (null or empty) or 'unknown_state'."""
    state = F.col(state) if isinstance(state, str) else state
    return (
        F.when(state.isNull() | (state == F.lit("")), F.lit("missing_state"))
        .when(~state.isin(*KNOWN_STATES), F.lit("unknown_state"))
    )
