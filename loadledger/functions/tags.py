"""Reading a statement's workload tag from its comments.

Everything here is a built-in Spark expression, so tagging runs inside
whole-stage code generation next to the Parquet scan; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.schema import (
    COMMENT_PATTERN,
    COMPLETION_KIND,
    NUL,
    TAG_PATTERN,
    UNSPECIFIED,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visible_text(text: Column | str = "query_text") -> Column:
    """The part of a statement text the tag rule reads: up to the first NUL."""
    return F.substring_index(_col(text), NUL, 1)


def comments_of(text: Column | str = "query_text") -> Column:
    """Block comments of a text, left to right, as an array of strings.

    A comment starts at the leftmost ``/*`` that has a ``*/`` later on the same
    line and ends at the first such ``*/``; the scan resumes after it.  An
    opener without a closer on its line is skipped together with the rest of
    that line (no later opener on it can be closed either).  NULL text gives
    NULL.
    """
    found = F.regexp_extract_all(visible_text(text), F.lit(COMMENT_PATTERN), 1)
    return F.array_remove(found, "")


def tag_of(text: Column | str = "query_text") -> Column:
    """The workload tag of a text, or NULL when it has none.

    The first comment holding ``WORKLOAD_NAME=`` directly followed by a name
    character decides, and the name is the longest run of name characters
    after that occurrence.  Joining the comments with a space cannot create a
    match across two comments: each comment ends with ``*/`` and a name stops
    at ``*``.
    """
    joined = F.array_join(comments_of(text), " ")
    return F.nullif(F.regexp_extract(joined, TAG_PATTERN, 1), F.lit(""))


def workload_of(text: Column | str = "query_text") -> Column:
    """The workload a statement is charged to before any cap: its tag, or the
    reserved unspecified name when it has none."""
    return F.coalesce(tag_of(text), F.lit(UNSPECIFIED))


def is_completion(kind: Column | str = "event_kind") -> Column:
    """True only for events whose kind is exactly the top-level completion.

    Start events, nested statements, NULL and miscased kinds give false, never
    NULL, so the predicate can be pushed into the Parquet scan as is.
    """
    return F.coalesce(_col(kind) == F.lit(COMPLETION_KIND), F.lit(False))
