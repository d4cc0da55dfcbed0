"""Statements by shape: what stays of a text when its values are taken out.

A log holds the same statement many times with other values.  Its shape is what
an index or a release changes the cost of, so costs are added up by workload and
shape.  Shapes are shuffled as digests; their texts are attached to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.measures import checked_sum
from loadledger.functions.tags import is_completion
from loadledger.operators.attribution import without_comments
from loadledger.operators.statements import distinct_events, measure_columns
from loadledger.session import materialize_table

# From a quote to the next one of its kind or the end; a backslash takes the character after it along.
# Nothing is tried twice, so long and unclosed strings take time in proportion to their length.
_STRING = r"{0}[^{0}\\]*+(?:\\(?s:.)?+[^{0}\\]*+)*+(?:{0}|\z)"
_VALUES = f"(?:[0-9]++|{_STRING.format(chr(39))}|{_STRING.format(chr(34))})++"


def without_values(text: Column | str = "query_text") -> Column:
    """A text without comments, with ? for each run of digits and quoted strings."""
    return F.regexp_replace(without_comments(text), _VALUES, "?")


def statement_shape(text: Column | str = "query_text") -> Column:
    """A text without comments and values, in single spaces.  Lists of values and
    of bracketed values count as one, however long.  Null for a null text."""
    shape = F.regexp_replace(without_values(text), "[ \t\r\n]+", " ")
    for one in (r"\?", r"\(\?\)"):
        shape = F.regexp_replace(shape, f"{one}(?: *+, *+{one})++", one.replace("\\", ""))
    return F.trim(shape)


def shaped_statements(log: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """The completions that have a text, with their measures, start_ts, end_ts and
    ``digest``, that of their shape; and the shape of each digest."""
    shape = statement_shape("query_text")
    rows = log.where(is_completion() & F.col("query_text").isNotNull()).select(
        "instance_id", "seq", "start_ts", "end_ts", *measure_columns(), shape.alias("shape")
    )
    rows = materialize_table(rows.withColumn("digest", F.sha2("shape", 256)), "statement-shapes")
    narrow = rows.drop("shape")
    return narrow if deduplicated else distinct_events(narrow), rows.select("digest", "shape").distinct()


def wasted_reads(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Statements that read rows they neither return nor change: workload, shape,
    executions, unused_rows, sum_duration_us, and the completion with most unused
    rows (worst_instance_id, worst_seq; of equals the first by server and number)."""
    rows, shapes = shaped_statements(log, deduplicated)
    unused = F.greatest(F.col("rows_examined") - F.col("rows_sent") - F.col("rows_affected"), F.lit(0))
    worst = F.min(F.struct((-F.col("unused")).alias("n"), "instance_id", "seq")).alias("worst")
    totals = (
        rows.withColumn("unused", unused).groupBy("workload", "digest")
        .agg(F.count(F.lit(1)).alias("executions"), checked_sum("unused", "unused_rows"), checked_sum("duration_us", "sum_duration_us"), worst)
        .where("unused_rows > 0")
    )
    return totals.join(shapes, "digest").select(
        "workload", "shape", "executions", "unused_rows", "sum_duration_us",
        F.col("worst.instance_id").alias("worst_instance_id"), F.col("worst.seq").alias("worst_seq"),
    )


def statement_regressions(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per workload, shape and UTC day, the average cost of an execution beside
    that of all earlier days together.

    Days without an earlier one are left out, as are completions without both
    times.  A growth is null unless the earlier average is above 0.
    """
    rows, shapes = shaped_statements(log, deduplicated)
    daily = (
        rows.where("start_ts is not null and end_ts is not null")
        .groupBy("workload", "digest", F.to_date("end_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("executions"), checked_sum("duration_us", "duration_us"), checked_sum("rows_examined", "rows_examined"))
    )
    earlier = Window.partitionBy("workload", "digest").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    both = daily.select("*", *(F.sum(c).over(earlier).alias(f"earlier_{c}") for c in ("executions", "duration_us", "rows_examined")))
    averages = both.where("earlier_executions > 0").select(
        "workload", "digest", "day", "executions", "earlier_executions",
        *(
            (F.col(f"{when}{measure}") / F.col(f"{when}executions")).alias(f"{when}avg_{measure}")
            for when in ("", "earlier_") for measure in ("duration_us", "rows_examined")
        ),
    )

    def growth(measure: str) -> Column:
        before = F.col(f"earlier_avg_{measure}")
        return F.when(before > 0, F.col(f"avg_{measure}") / before)

    return averages.join(shapes, "digest").select(
        "workload", "shape", "day", "executions", "avg_duration_us", "avg_rows_examined",
        "earlier_executions", "earlier_avg_duration_us", "earlier_avg_rows_examined",
        growth("duration_us").alias("duration_growth"), growth("rows_examined").alias("rows_growth"),
    )


# A table's name: parts joined by dots, each plain or in backquotes.
_NAME = r"((?:`[^`]++`|[\w$]++)(?:\.(?:`[^`]++`|[\w$]++))*+)"
_WRITTEN = rf"(?i)\b(?:insert(?: ignore)?(?: into)?|replace into|update|delete from|truncate(?: table)?) {_NAME}"
_READ = rf"(?i)(?<!\bdelete )\b(?:from|join) {_NAME}(?! *+\()"


def table_access(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Which workloads read and write which tables: table_name, workload, access
    (read or write), statements, servers, sum_duration_us and last_seen.

    Tables are taken from the words that name them: those after FROM and JOIN are
    read, those after INSERT INTO, REPLACE INTO, UPDATE, DELETE FROM and TRUNCATE
    written.  Comments and quoted values name none.  Letter case is kept and
    backquotes are dropped; further tables of a comma list are not seen.
    """
    rows, shapes = shaped_statements(log, deduplicated)

    def named(pattern: str, access: str) -> Column:
        names = F.array_distinct(F.regexp_extract_all("shape", F.lit(pattern), F.lit(1)))
        return F.transform(names, lambda n: F.struct(F.replace(n, F.lit("`"), F.lit("")).alias("table_name"), F.lit(access).alias("access")))

    # Each shape is read once, and costs are added up by shape before its tables are attached.
    tables = shapes.select("digest", F.explode(F.array_distinct(F.concat(named(_READ, "read"), named(_WRITTEN, "write")))).alias("t"))
    by_server = rows.groupBy("workload", "digest", "instance_id").agg(
        F.count(F.lit(1)).alias("n"), checked_sum("duration_us", "duration_us"), F.max("end_ts").alias("last_seen")
    )
    return (
        by_server.join(tables, "digest").groupBy("t.table_name", "workload", "t.access", "instance_id")
        .agg(F.sum("n").alias("n"), checked_sum("duration_us", "duration_us"), F.max("last_seen").alias("last_seen"))
        .groupBy("table_name", "workload", "access")
        .agg(F.sum("n").alias("statements"), F.count(F.lit(1)).alias("servers"), checked_sum("duration_us", "sum_duration_us"), F.max("last_seen").alias("last_seen"))
    )
