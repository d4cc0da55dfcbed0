"""Whose load is it: untagged statements, generated names, and the whole fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.measures import checked_sum, duration_us
from loadledger.functions.tags import is_completion, tag_of, visible_text
from loadledger.operators.scrapes import ADDED_NAMES
from loadledger.operators.statements import distinct_events
from loadledger.operators.summary import admit_workloads, workload_totals
from loadledger.schema import COUNTERS, DEFAULT_CAP, RESERVED, UNSPECIFIED
from loadledger.session import materialize_table

# A closed comment, or an opener without a closer on its line and the rest of that line.
_COMMENT_OR_REST = r"/\*[^\r\n]*?\*/|(/\*[^\r\n]*)"


def without_comments(text: Column | str = "query_text") -> Column:
    """A text up to its first NUL, with each comment as one space.

    Comments become NULs first, which the text no longer has.  One stands before
    an unclosed opener too, where it is taken out again; so texts with thousands
    of openers are read once.
    """
    marked = F.regexp_replace(visible_text(text), _COMMENT_OR_REST, "\x00$1")
    return F.translate(F.regexp_replace(marked, "\x00(?=/\\*)", ""), "\x00", " ")


def comment_free_shape(text: Column | str = "query_text") -> Column:
    """What stays the same when a statement is run with other numbers: the text
    up to its first NUL with each comment and run of white space as one space
    and each run of digits as 0."""
    spaced = F.regexp_replace(without_comments(text), "[ \t\r\n]+", " ")
    return F.trim(F.regexp_replace(spaced, "[0-9]+", "0"))


def untagged_load(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Load by workload with the share that untagged statements add by
    inference: workload, own_queries, own_duration_us, inferred_queries,
    inferred_duration_us.

    An untagged completion is taken to belong to the tag that most tagged
    completions of its shape carry (reserved names don't vote; of equals the
    smaller name).  Without such a tag it stays unspecified.

    Completions are added up by shape and tag before tags are compared or joined,
    so a shape that makes up most of the log is a few rows by then.  Shapes are
    shuffled as digests, not as texts.
    """
    shape = F.nullif(comment_free_shape("query_text"), F.lit(""))
    rows = log.where(is_completion()).select(
        "instance_id", "seq", F.sha2(shape, 256).alias("shape"), tag_of("query_text").alias("tag"), duration_us().alias("duration_us")
    )
    by_shape = materialize_table(
        (rows if deduplicated else distinct_events(rows)).groupBy("shape", "tag")
        .agg(F.count(F.lit(1)).alias("queries"), checked_sum("duration_us", "duration")),
        "load-by-shape",
    )
    votes = by_shape.where(F.col("shape").isNotNull() & F.col("tag").isNotNull() & ~F.col("tag").isin(*RESERVED))
    winner = votes.groupBy("shape").agg(F.min(F.struct((-F.col("queries")).alias("n"), "tag"))["tag"].alias("likely"))
    untagged = by_shape.where(F.col("tag").isNull()).join(winner, "shape", "left")
    own = by_shape.where(F.col("tag").isNotNull()).select(F.col("tag").alias("workload"), "queries", "duration", F.lit(False).alias("inferred"))
    added = untagged.select(F.coalesce("likely", F.lit(UNSPECIFIED)).alias("workload"), "queries", "duration", F.col("likely").isNotNull().alias("inferred"))

    def part(column: str, inferred: bool, name: str) -> Column:
        return checked_sum(F.when(F.col("inferred") == inferred, F.col(column)).otherwise(F.lit(0).cast("bigint")), name)

    return own.unionByName(added).groupBy("workload").agg(
        part("queries", False, "own_queries"), part("duration", False, "own_duration_us"),
        part("queries", True, "inferred_queries"), part("duration", True, "inferred_duration_us"),
    )


def name_families(facts: DataFrame, scope: list[str], cap: int = DEFAULT_CAP) -> DataFrame:
    """Families of at least two names in a scope that differ only in their
    digits, with the slots they take: the scope, family, names, slots (names
    admitted under the cap), used_once, count_queries, sum_duration_us and
    overflow_queries (completions of names not admitted)."""
    totals = materialize_table(workload_totals(facts, scope).where(~F.col("workload").isin(*RESERVED)), "name-totals")
    admitted = admit_workloads(totals, cap, scope).select(*scope, "workload", F.lit(1).alias("slot"))
    slot = F.coalesce("slot", F.lit(0))
    return (
        totals.join(admitted, [*scope, "workload"], "left")
        .groupBy(*scope, F.regexp_replace("workload", "[0-9]+", "#").alias("family"))
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.sum(slot).cast("bigint").alias("slots"),
            F.count_if(F.col("count_queries") == 1).alias("used_once"),
            checked_sum("count_queries", "count_queries"),
            checked_sum("sum_duration_us", "sum_duration_us"),
            F.sum(F.when(slot == 0, F.col("count_queries")).otherwise(0)).cast("bigint").alias("overflow_queries"),
        )
        .where("names >= 2")
    )


def whole_fleet_load(facts: DataFrame, logged: DataFrame, increase: DataFrame) -> DataFrame:
    """Load by workload over servers with a log and servers only polled.

    ``facts`` are measured completions, ``logged`` the servers (instance_id) that
    have a log, whose polls are left out, and ``increase`` what polls of each
    server and name add.  Each server is reduced to one row for each name before
    the fleet is added up.
    """
    from_logs = workload_totals(facts, ["instance_id"]).select("workload", *COUNTERS, F.lit(1).alias("logged"))
    polled = increase.withColumnsRenamed({added: c for c, added in ADDED_NAMES.items()})
    from_polls = polled.join(logged.select("instance_id").distinct(), "instance_id", "left_anti").select("workload", *COUNTERS, F.lit(0).alias("logged"))
    names = ("queries", "rows_examined", "rows_sent", "rows_affected", "duration_us")
    return from_logs.unionByName(from_polls).groupBy("workload").agg(
        F.count_if(F.col("logged") == 1).alias("logged_servers"),
        F.count_if(F.col("logged") == 0).alias("polled_servers"),
        *[checked_sum(c, name) for c, name in zip(COUNTERS, names, strict=True)],
    )
