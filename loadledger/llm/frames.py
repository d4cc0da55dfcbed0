"""DataFrame helpers shared by the corpus operators: bounded Arrow batches,
stored intermediates, joins that withstand hot keys, and connected components.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.session import materialize, materialize_table

_ARCHIVE = "loadledger-code.zip"
#: Text handed to a Python worker at once.
BATCH_BYTES = 8 << 20
#: A broadcast list of ids may hold this many (8 bytes each); longer lists are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Ready a session for operators that run Python in tasks.

    Arrow batches are limited by bytes, so that long documents don't fill a
    worker, and executors get this package, wherever the driver imported it
    from.  Both apply to the session from now on.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if _ARCHIVE not in context._python_includes:
        package = Path(__file__).resolve().parent.parent
        archive = Path(tempfile.mkdtemp(prefix="loadledger-code-")) / _ARCHIVE
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(package.rglob("*.py")):
                out.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))


def fold(column: str, parts: int):
    """A document's fold: crc32 of its id's decimal text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most about ``limit`` of the rows, chosen by a hash of their key, so
    that a training set has the same size and members on every run."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < int(share * (1 << 40)))


def sample_of_each(rows: DataFrame, key: str, group: str, limit: int, least: int) -> DataFrame:
    """About ``limit`` of the rows, chosen by a hash of their key, with the
    same number from every group; what small groups leave over goes to the larger ones.
    No group gives fewer than about ``least`` rows, or all it has."""
    sizes = sorted((r["n"], r[group]) for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect())
    shares, left = [], limit
    for done, (n, name) in enumerate(sizes):
        quota = max(least, left / (len(sizes) - done))
        shares.append((name, int(min(1.0, quota / n) * (1 << 40))))
        left -= min(n, quota)
    share = rows.sparkSession.createDataFrame(shares, f"{group} string, _share long")
    chosen = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < F.col("_share")
    return rows.join(F.broadcast(share), group).filter(chosen).select(*rows.columns)


def keep_ids(rows: DataFrame, ids: DataFrame, key: str, n_ids: int) -> DataFrame:
    """The rows whose key is among ``ids`` (distinct).  A short list is
    broadcast, which leaves the rows, texts included, where they are."""
    return rows.join(F.broadcast(ids) if n_ids <= BROADCAST_IDS else ids, key, "left_semi")


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join ``groups``, one row for each key with its number of rows in
    ``size``.  The keys that each hold over 1/200 of all rows, at most 200 of
    them, are joined by broadcast, so no hot key is shuffled to one task."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.filter(F.col(size) > total / 200)
    cold = groups.filter(F.col(size) <= total / 200)
    of_hot = rows.join(F.broadcast(hot), key)
    of_cold = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, "left")
    return of_hot.unionByName(of_cold)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as (a, b) pairs: one row
    (node, label) for each node of an edge, with equal labels exactly within a
    component.

    Every round maps each node to the node of least priority within two steps
    and contracts the graph; priorities are drawn anew by hashing, so chains
    shrink by a constant factor and stars in one round.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def least(column: str, turn=turn):
            return F.min(F.struct(F.xxhash64(F.lit(turn), column), F.col(column).alias("node")))["node"].alias("p")

        itself = both.select("a", F.col("a").alias("b"))
        near = both.unionByName(itself).groupBy("a").agg(least("b"))
        # What the neighbours and the node itself have found nearest.
        heard = both.join(near.withColumnRenamed("a", "b"), "b").select("a", "p").unionByName(near)
        parent = materialize(heard.groupBy("a").agg(least("p")))
        moved = parent.select(F.col("a").alias("label"), "p")
        labels = labels.join(moved, "label", "left").select("node", F.coalesce("p", "label").alias("label"))
        edges = materialize(
            edges.join(parent.withColumnRenamed("p", "x"), "a")
            .join(parent.select(F.col("a").alias("b"), F.col("p").alias("y")), "b")
            .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
        turn += 1
    return materialize(labels)


__all__ = [
    "attach", "bounded_sample", "connected_components", "fold", "keep_ids", "materialize", "materialize_table",
    "prepare_workers", "sample_of_each",
]
