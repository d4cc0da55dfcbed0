"""Column expressions: tag parsing, per-statement measures, checked sums."""

from loadledger.functions.measures import (
    checked_sum,
    duration_us,
    gated_rows_affected,
    zero_if_null,
)
from loadledger.functions.tags import (
    comments_of,
    is_completion,
    tag_of,
    workload_of,
)

__all__ = [
    "checked_sum",
    "comments_of",
    "duration_us",
    "gated_rows_affected",
    "is_completion",
    "tag_of",
    "workload_of",
    "zero_if_null",
]
