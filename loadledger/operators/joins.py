"""Join helpers that only broadcast a side whose size is known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped whole to every executor.
# Sides handled here are narrow (a few keys and counters), so this many rows
# stays in the tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, known_max_rows: int | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``.

    ``known_max_rows`` is an upper bound the caller can prove (a cap, say);
    when given and small enough, no count job is needed.  Otherwise the rows
    are counted, which is cheap for the small dimension tables this is used
    on.  Larger sides are left to a shuffle join, with adaptive execution
    splitting skewed keys.
    """
    if known_max_rows is not None:
        return F.broadcast(df) if known_max_rows <= max_rows else df
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on columns that both sides have, with NULL equal to NULL: a scope
    such as the day may be unknown.  Returns the columns of a join by name."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(renamed, same, how).drop(*(f"_right_{k}" for k in keys))


GLOBAL_KEY = "_global_scope"


def with_scope_key(df: DataFrame, scope: list[str]) -> tuple[DataFrame, list[str]]:
    """Give a whole-log computation a constant scope column so that its joins
    stay equi-joins; returns the frame and the scope to use."""
    if scope:
        return df, list(scope)
    return df.withColumn(GLOBAL_KEY, F.lit(0)), [GLOBAL_KEY]
