"""Groups of similar items from candidate buckets, without listing the pairs of
a bucket.

Items that share a bucket may be similar.  First their sketches are compared, which
are small enough to be sent to every bucket; that leaves loose groups, and no two
similar items in different ones.  Then each item is sent whole, once, to its loose group
and compared exactly.  Both times a task looks for what connects its items and returns
only that: at most one link for each item, however many are alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import BROADCAST_IDS, connected_components, materialize_table

#: Members of a bucket, and numbers in a loose group, that one task holds against each other.
#: Larger ones are cut into blocks, and every two blocks meet in some task.
BLOCK_MEMBERS = 20_000
BLOCK_NUMBERS = 2_000_000
_FEW = 8  # members of a bucket up to which all its similar pairs are links
_MATRIX = 512  # members up to which a bucket is compared in one step

#: Tells which of the items numbered by the second array are similar to those of the first.
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]


def spanning_links(at: int, left: np.ndarray, near: Near) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect item ``at`` and those in ``left`` exactly as all similar pairs
    would.  An item that is found is not looked for again, so a thousand near copies
    take few comparisons, not half a million."""
    links, found = [], [np.array([at])]
    while len(left):
        if found:
            here = found.pop()
            at, rest = here[0], here[1:]
            if len(rest):
                found.append(rest)
        else:
            at, left = left[0], left[1:]
        hit = near(at, left)
        if hit.any():
            others = left[hit]
            links.append((np.full(len(others), at), others))
            found.append(others)
            left = left[~hit]
    return links


def bucket_links(buckets: np.ndarray, near: Near) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of each bucket as all similar pairs would.
    ``buckets`` is sorted and has the bucket of each member."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)])
    sizes = np.diff(starts, append=len(buckets))
    links = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    at = np.flatnonzero(np.repeat(sizes <= _FEW, sizes))
    for step in range(1, _FEW):
        at = at[at + step < len(buckets)]
        at = at[buckets[at] == buckets[at + step]]
        hit = near(at, at + step)
        links.append((at[hit], at[hit] + step))
    for lo, n in zip(starts[sizes > _FEW], sizes[sizes > _FEW], strict=True):
        if n > _MATRIX:
            links += spanning_links(lo, np.arange(lo + 1, lo + n), near)
            continue
        members = np.arange(lo, lo + n)
        similar = near(members[:, None], members[None])
        if np.count_nonzero(similar) > _FEW * n:
            links += [(a + lo, b + lo) for a, b in spanning_links(0, np.arange(1, n), lambda a, b, similar=similar: similar[a, b])]
        else:
            a, b = np.nonzero(np.triu(similar, 1))
            links.append((a + lo, b + lo))
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _dealt(rows: DataFrame, group: str, weight: str, most: int, least_parts: int = 48) -> DataFrame:
    """The rows (with a ``node``) with the ``cell`` in which they are compared, and the ``part`` that
    holds the cell.  A group is one cell, or one for every two of its blocks if it weighs more than ``most``."""
    sizes = rows.groupBy(group).agg(F.sum(weight).alias("weight"))
    total = rows.agg(F.sum(weight)).first()[0] or 0
    large = sizes.filter(F.col("weight") > most).select(group, F.ceil(F.col("weight") / most).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    cut = rows.join(F.broadcast(large), group, "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    parts = max(least_parts, 4 * total // most)
    return met.withColumn("cell", cell).withColumn("part", F.pmod("cell", F.lit(parts))).drop("blocks", "block", "other")


def _numbers(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and where each list starts."""
    lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(), np.cumsum(lengths) - lengths


def _links_in_parts(rows: DataFrame, columns: list[str], find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Apply ``find`` to the rows of each part, sorted by cell; it returns pairs of row numbers."""

    def links(part: pa.Table) -> pa.Table:
        part = part.take(pa.array(np.argsort(part["cell"].to_numpy(), kind="stable")))
        a, b = find(part)
        nodes = part["node"].combine_chunks()
        return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})

    kind = rows.schema["node"].dataType.simpleString()
    return rows.select("part", "cell", "node", *columns).groupBy("part").applyInArrow(links, f"a {kind}, b {kind}")


def shared_buckets(members: DataFrame) -> DataFrame:
    """Of ``members`` (key, node) the rows whose key has at least two.  Most keys have one
    member.  The others are found by key alone; a short list of them is broadcast, so that
    only members of shared buckets are ever shuffled."""
    keys = materialize_table(members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "shared-keys")
    return members.join(F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys, "key", "left_semi")


def loose_groups(members: DataFrame, near: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Groups of nodes that may be similar: (node, label), for nodes with company only.

    ``members`` has the nodes of each bucket: key, node, size and sketch, as many
    64-bit numbers for all, as an array or packed.  ``near`` takes sizes and sketches of one side, then of the other,
    and tells which can be similar; it may err only by saying yes.
    """

    def find(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sizes = part["size"].to_numpy()
        sketches = part["sketch"].combine_chunks()
        sketches = np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64) if pa.types.is_binary(sketches.type) else sketches.flatten().to_numpy().view(np.uint64)
        sketches = sketches.reshape(len(sizes), -1)
        return bucket_links(part["cell"].to_numpy(), lambda a, b: near(sizes[a], sketches[a], sizes[b], sketches[b]))

    members = materialize_table(members.withColumn("one", F.lit(1)), "bucket-members")
    cells = _dealt(members, "key", "one", BLOCK_MEMBERS)
    return connected_components(_links_in_parts(cells, ["size", "sketch"], find))


def exact_groups(items: DataFrame, compare: Callable[[np.ndarray, np.ndarray], Near]) -> DataFrame:
    """Groups of nodes as connected by all similar pairs within each loose group:
    (node, label), for linked nodes only.

    ``items`` has label, node and numbers, what the node consists of.  ``compare`` takes
    the numbers of some items in a row and where each item starts, and returns what tells
    which of them are similar.
    """

    def find(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        numbers, begins = _numbers(part["numbers"])
        cells, begins = part["cell"].to_numpy(), np.append(begins, len(numbers))
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
        links = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
        for lo, hi in zip(starts, np.append(starts[1:], len(cells)), strict=True):
            if hi - lo > 1:
                near = compare(numbers[begins[lo] : begins[hi]], begins[lo:hi] - begins[lo])
                links += [(a + lo, b + lo) for a, b in spanning_links(0, np.arange(1, hi - lo), near)]
        return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])

    items = materialize_table(items.withColumn("length", F.size("numbers")), "group-items")
    return connected_components(_links_in_parts(_dealt(items, "label", "length", BLOCK_NUMBERS), ["numbers"], find))
