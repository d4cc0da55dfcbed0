"""Per-statement measures and overflow-checked sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.schema import OK_STATUS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    """A counter as it adds to a total: NULL counts as 0."""
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))


def gated_rows_affected(
    rows_affected: Column | str = "rows_affected", status: Column | str = "status"
) -> Column:
    """Rows affected only count for a statement whose status is exactly OK."""
    return F.when(_col(status) == F.lit(OK_STATUS), zero_if_null(rows_affected)).otherwise(
        F.lit(0).cast("bigint")
    )


def duration_us(start: Column | str = "start_ts", end: Column | str = "end_ts") -> Column:
    """End minus start in whole microseconds; negative when the clock stepped
    back, 0 when either time is missing."""
    diff = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.coalesce(diff, F.lit(0).cast("bigint"))


def checked_sum(c: Column | str, name: str) -> Column:
    """Sum of a bigint column that fails the job instead of wrapping.

    ``try_sum`` yields NULL on overflow whatever the session's ANSI setting,
    and the inputs are never NULL, so a NULL result can only mean overflow.
    """
    return F.coalesce(
        F.try_sum(_col(c)),
        F.raise_error(F.lit(f"ARITHMETIC_OVERFLOW: {name} exceeds the bigint range")).cast(
            "bigint"
        ),
    ).alias(name)
