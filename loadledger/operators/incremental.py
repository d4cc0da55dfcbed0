"""Keeping a capped summary current without keeping every name.

A *snapshot* is the summary of everything absorbed so far, with each row's
``first_seq`` and ``slot``; it never holds more than cap + 2 rows per scope.
Absorbing a new slice of completions adds to admitted and reserved rows,
lets new names take the free slots (ranked by first seq within the slice,
then name) and folds all other names into overflow.  Admission is permanent,
as in the server: a slot, once taken, is never given back.

Snapshots are stored as numbered versions.  Version ``v`` is computed from
the latest complete version below ``v`` and then written in place of any
earlier attempt at ``v``, so replaying a slice or a micro-batch is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.functions.measures import checked_sum
from loadledger.operators.joins import GLOBAL_KEY, join_null_safe, with_scope_key
from loadledger.operators.summary import admit_workloads, reserved_seed_rows, workload_totals
from loadledger.schema import COUNTERS, DEFAULT_CAP, OVERFLOW, RESERVED, UNSPECIFIED
from loadledger.session import delete_own_folder, list_subfolders, path_exists

VERSION_PREFIX = "version="

TOTALS_SCHEMA = T.StructType(
    [T.StructField("workload", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField("first_seq", T.LongType())]
)
_CHANGES_SCHEMA = T.StructType([*TOTALS_SCHEMA.fields, T.StructField("batch", T.LongType())])
#: Every so many batches the totals of all names are written, not only of those that changed.
FULL_EVERY = 50


def snapshot_schema(scope_fields: Sequence[T.StructField] = ()) -> T.StructType:
    return T.StructType(
        list(scope_fields)
        + [T.StructField("workload", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in COUNTERS]
        + [T.StructField("first_seq", T.LongType()), T.StructField("slot", T.LongType())]
    )


def absorb(
    snapshot: DataFrame | None,
    facts: DataFrame,
    cap: int = DEFAULT_CAP,
    scope: Sequence[str] | None = None,
    scopes: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The snapshot after absorbing ``facts`` (measured completions with the
    scope columns).  Every scope in ``scopes`` (default: those in ``facts``)
    gets both reserved rows.  Columns: scope, workload, the five counters,
    first_seq and slot.

    The totals of ``facts`` are read more than once; a caller that has kept
    them passes them as ``totals``, so that the facts are computed once."""
    user_scope = list(scope or [])
    spark = facts.sparkSession
    if snapshot is None:
        scope_fields = [f for f in facts.schema.fields if f.name in user_scope]
        snapshot = spark.createDataFrame([], snapshot_schema(scope_fields))
    if totals is None:
        totals = workload_totals(facts, user_scope)
    if scopes is not None:
        scope_src = scopes
    else:
        scope_src = totals if user_scope else spark.range(1)
    totals, sc = with_scope_key(totals, user_scope)
    snapshot, _ = with_scope_key(snapshot, user_scope)
    scope_src, _ = with_scope_key(scope_src, user_scope)
    keys = [*sc, "workload"]
    zero = F.lit(0).cast("bigint")

    known = snapshot.select(*keys, F.col("slot").alias("_known_slot"))
    used = snapshot.groupBy(*sc).agg(F.count_if(F.col("slot") >= 2).cast("bigint").alias("_used"))
    if not user_scope:
        # One row for the whole log: broadcast, so that the join on the
        # constant scope key never gathers every name into one task.
        used = F.broadcast(used)
    t = (
        join_null_safe(join_null_safe(totals, known, keys, "left"), used, sc, "left")
        .withColumn("_used", F.coalesce("_used", zero))
    )
    name = F.col("workload")
    is_new = F.col("_known_slot").isNull() & ~name.isin(*RESERVED)
    candidates = t.where(is_new).withColumn(
        "_free", F.greatest(F.lit(cap).cast("bigint") - F.col("_used"), zero)
    )
    admitted = admit_workloads(candidates, F.col("_free"), sc).select(*keys, "admit_rank")
    labeled = join_null_safe(t, admitted, keys, "left")
    keeps_name = name.isin(*RESERVED) | F.col("_known_slot").isNotNull() | F.col("admit_rank").isNotNull()
    row = F.when(keeps_name, name).otherwise(F.lit(OVERFLOW))
    slot = (
        F.when(name == UNSPECIFIED, F.lit(0))
        .when(name == OVERFLOW, F.lit(1))
        .when(F.col("_known_slot").isNotNull(), F.col("_known_slot"))
        .when(F.col("admit_rank").isNotNull(), F.col("_used") + 1 + F.col("admit_rank"))
        .otherwise(F.lit(1))
        .cast("bigint")
    )
    added = labeled.select(
        *sc,
        row.alias("workload"),
        *COUNTERS,
        F.when(keeps_name, F.col("first_seq")).alias("first_seq"),
        slot.alias("slot"),
    )
    seeds = reserved_seed_rows(scope_src.select(*sc).distinct(), sc).withColumn(
        "first_seq", F.lit(None).cast("bigint")
    )
    parts = added.unionByName(seeds).unionByName(snapshot.select(*added.columns))
    out = parts.groupBy(*keys).agg(
        *[checked_sum(c, c) for c in COUNTERS],
        F.min("first_seq").alias("first_seq"),
        F.min("slot").alias("slot"),
    )
    return out.drop(GLOBAL_KEY) if not user_scope else out


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:020d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write finished.  They are written one after
    the other, so only the newest can lack the _SUCCESS file of a finished write."""
    names = [n for n in list_subfolders(spark, root) if n.startswith(VERSION_PREFIX)]
    if names and not path_exists(spark, f"{root.rstrip('/')}/{names[-1]}/_SUCCESS"):
        names.pop()
    return [int(n[len(VERSION_PREFIX):]) for n in names]


def read_snapshot(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None
) -> DataFrame | None:
    """The latest complete snapshot version, or the latest below ``before``."""
    versions = [v for v in complete_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(snapshot_path(root, versions[-1]))


def write_snapshot(snapshot: DataFrame, root: str, version: int) -> None:
    snapshot.write.mode("overwrite").parquet(snapshot_path(root, version))


class OwnVersions:
    """The versions that one run has written under a root, so that it can delete
    those it no longer needs.  Versions of earlier runs stay."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._written = spark, root, set()

    def wrote(self, version: int, oldest_needed: int) -> None:
        """Note a finished version and delete this run's versions below ``oldest_needed``."""
        self._written.add(version)
        for old in [v for v in self._written if v < oldest_needed]:
            delete_own_folder(self._spark, snapshot_path(self._root, old))
            self._written.discard(old)


def write_changed_totals(changed: DataFrame, root: str, version: int) -> int:
    """Write the current totals of the names that changed as ``version``.  Every
    ``FULL_EVERY``-th version holds all names instead, so that a reader needs only
    the versions since then.  Returns the oldest version that a reader needs."""
    batch = F.lit(version).cast("bigint").alias("batch")
    rows = changed.select(*TOTALS_SCHEMA.fieldNames(), batch)
    if version % FULL_EVERY == 0:
        rows = _latest_totals(changed.sparkSession, root, rows, before=version).select("*", batch)
    write_snapshot(rows, root, version)
    return version - version % FULL_EVERY


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals of every name written by :func:`write_changed_totals`."""
    return _latest_totals(spark, root, spark.createDataFrame([], _CHANGES_SCHEMA))


def _latest_totals(spark: SparkSession, root: str, newest: DataFrame, before: int | None = None) -> DataFrame:
    versions = [v for v in complete_versions(spark, root) if before is None or v < before]
    full = max((v for v in versions if v % FULL_EVERY == 0), default=0)
    paths = [snapshot_path(root, v) for v in versions if v >= full]
    rows = spark.read.schema(_CHANGES_SCHEMA).parquet(*paths).unionByName(newest) if paths else newest
    latest = rows.groupBy("workload").agg(F.max_by(F.struct(*COUNTERS, "first_seq"), "batch").alias("t"))
    return latest.select("workload", "t.*")


def absorb_version(
    facts: DataFrame,
    root: str,
    version: int,
    schema: T.StructType,
    cap: int = DEFAULT_CAP,
    scope: Sequence[str] | None = None,
    scopes: DataFrame | None = None,
) -> None:
    """Compute and write snapshot ``version`` from the latest version below
    it and ``facts``; writing the same version again gives the same result.

    The totals of the slice stay on the executors' disks until the version is
    written, so that its statement texts are read and parsed once."""
    spark = facts.sparkSession
    previous = read_snapshot(spark, root, schema, before=version)
    totals = workload_totals(facts, scope).persist(StorageLevel.DISK_ONLY)
    try:
        nxt = absorb(previous, facts, cap, scope, scopes, totals)
        write_snapshot(nxt.select(*schema.fieldNames()), root, version)
    finally:
        totals.unpersist()


def summary_of_snapshot(snapshot: DataFrame, scope: Sequence[str] | None = None) -> DataFrame:
    """The summary columns of a snapshot."""
    return snapshot.select(*(scope or []), "workload", *COUNTERS)
