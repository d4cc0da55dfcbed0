"""Schemas and fixed values shared by every job.

The statement log is the input of all accounting jobs; the summary is what they
produce. Schemas are declared, never inferred, so that a text column full of
digits or an all-NULL counter column cannot change a job's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the two rows every summary holds besides the admitted workloads.
UNSPECIFIED = "__UNSPECIFIED__"
OVERFLOW = "__OVERFLOW__"
RESERVED = (UNSPECIFIED, OVERFLOW)

# How many distinct workload names a summary admits by default (the reserved
# rows are extra, so a summary has at most DEFAULT_CAP + 2 rows).
DEFAULT_CAP = 5000

# Width of the name column in the table the accounting component serves.
DISPLAY_WIDTH = 50

# The only event kind that is counted: a top-level statement finished.
COMPLETION_KIND = "STATUS_END"
# Every event kind the audit feed is known to deliver.
KNOWN_KINDS = ("START", "STATUS_END", "NESTED_START", "NESTED_STATUS_END")
# The only status under which rows_affected is counted.
OK_STATUS = "OK"

# Lifecycle marker actions.
LOAD = "LOAD"
UNLOAD = "UNLOAD"

# A block comment is the shortest /* ... */ on one line; an opener with no
# closer on its line swallows the rest of the line (second branch), which keeps
# the scan linear on texts with thousands of unclosed openers.  Group 1 holds
# the comment, and is empty for the second branch.
COMMENT_PATTERN = r"(/\*[^\r\n]*?\*/)|/\*[^\r\n]*"
# The tag key and the characters a workload name may hold.
TAG_PATTERN = r"WORKLOAD_NAME=([A-Za-z0-9_:./\\-]+)"
# Text after the first NUL character is never read.
NUL = "\u0000"

LOG_COLUMNS = (
    "seq",
    "instance_id",
    "event_kind",
    "query_text",
    "status",
    "rows_examined",
    "rows_sent",
    "rows_affected",
    "start_ts",
    "end_ts",
)

STATEMENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("event_kind", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_examined", T.LongType()),
        T.StructField("rows_sent", T.LongType()),
        T.StructField("rows_affected", T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
    ]
)

CURATED_LOG_SCHEMA = T.StructType(
    list(STATEMENT_LOG_SCHEMA.fields) + [T.StructField("day", T.DateType())]
)

LIFECYCLE_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("marked_at", T.TimestampNTZType()),
    ]
)

SUMMARY_READS_SCHEMA = T.StructType(
    [
        T.StructField("read_id", T.LongType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("cut_seq", T.LongType()),
        T.StructField("read_at", T.TimestampNTZType()),
    ]
)

SCRAPE_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("workload", T.StringType()),
        T.StructField("count_queries", T.LongType()),
        T.StructField("sum_rows_examined", T.LongType()),
        T.StructField("sum_rows_sent", T.LongType()),
        T.StructField("sum_rows_affected", T.LongType()),
        T.StructField("sum_duration_us", T.LongType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("workload", T.StringType()),
        T.StructField("ignore_case", T.BooleanType()),
    ]
)

# Per-statement measures, in the order the summary sums them.
MEASURES = ("rows_examined", "rows_sent", "rows_affected", "duration_us")
# Summary counters, in the fixed column order of the summary table.
COUNTERS = (
    "count_queries",
    "sum_rows_examined",
    "sum_rows_sent",
    "sum_rows_affected",
    "sum_duration_us",
)
SUMMARY_COLUMNS = ("workload",) + COUNTERS

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("workload", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)
