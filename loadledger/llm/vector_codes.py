"""Short codes for vectors: each of 8 parts is replaced by the number of its
nearest codebook entry.

Components become integers, so sums and distances are exact and the codebooks
don't depend on how Spark deals out the rows.  Nearest entries are found in a
geometric near-neighbour access tree (GNAT) over the entries of a part: split
points know the range of their distances to every subtree, and a query's
distance to a split point rules out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import attach, materialize_table, prepare_workers

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Larger components could take squared distances beyond 64 bits.
LARGEST = 2.0**15
#: Relative error allowed for distances taken as floating-point numbers.
ROUNDING = 1e-12
_SPLITS = 4  # split points of a tree node


class Gnat:
    """Nearest of a few integer points, for many queries at once."""

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.points = points
        members = np.arange(len(points)) if members is None else members
        # Split points far from each other: each next one is the farthest from those before.
        splits = [members[0]]
        away = self._apart(members, members[0])
        while len(splits) < min(_SPLITS, len(members)):
            splits.append(members[np.argmax(np.where(np.isin(members, splits), -1, away))])
            away = np.minimum(away, self._apart(members, splits[-1]))
        self.splits = np.array(splits)
        rest = members[~np.isin(members, self.splits)]
        nearest = np.argmin([self._apart(rest, s) for s in splits], axis=0) if len(rest) else rest
        self.children = []  # (subtree, least and largest distance from each split point)
        for i in range(len(splits)):
            inside = rest[nearest == i]
            if len(inside):
                apart = np.sqrt([self._apart(inside, s).astype(float) for s in splits])
                self.children.append((Gnat(points, inside), apart.min(axis=1), apart.max(axis=1)))

    def _apart(self, members: np.ndarray, other: int) -> np.ndarray:
        return ((self.points[members] - self.points[other]) ** 2).sum(axis=1)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the number of its nearest point, the lower one of equally
        near points, and the squared distance."""
        found = np.zeros(len(queries), dtype=np.int64)
        least = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), found, least)
        return found, least

    def _search(self, queries: np.ndarray, rows: np.ndarray, found: np.ndarray, least: np.ndarray) -> None:
        apart = []
        for split in self.splits:
            squared = ((queries[rows] - self.points[split]) ** 2).sum(axis=1)
            best = least[rows]
            closer = (squared < best) | ((squared == best) & (split < found[rows]))
            found[rows[closer]], least[rows[closer]] = split, squared[closer]
            apart.append(np.sqrt(squared.astype(float)))
        for child, low, high in self.children:
            # A subtree is left out only if all its points are strictly farther than the best, rounding errors included.
            best = np.sqrt(least[rows].astype(float))
            open_ = np.ones(len(rows), dtype=bool)
            for d, lo, hi in zip(apart, low, high, strict=True):
                open_ &= d <= (hi + best) * (1 + ROUNDING)
                open_ &= lo <= (d + best) * (1 + ROUNDING)
            if open_.any():
                child._search(queries, rows[open_], found, least)


def _integers(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as integers, one row each."""
    values = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    usable = lengths == width
    table = values[np.repeat(usable, lengths)].reshape(-1, width)
    finite = np.isfinite(table).all(axis=1)
    usable[usable] = finite
    table = table[finite]
    if len(table) and np.abs(table).max() > LARGEST:
        raise OverflowError(f"a vector has a component beyond {LARGEST:.0f}; scale the vectors down")
    return usable, np.floor(table * SCALE).astype(np.int64)


def _split(table: np.ndarray) -> np.ndarray:
    return table.reshape(len(table), PARTS, -1).swapaxes(0, 1)


def _first_entries(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Width of the vectors, and those with the smallest ids cut into parts."""
    finite = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    by_id = vectors.select("vec_id", "embedding").filter(finite).orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    first = by_id.limit(ENTRIES).toArrow()["embedding"].combine_chunks()
    if not len(first):
        return 0, np.empty((PARTS, 0, 0), dtype=np.int64)
    width = len(first[0])
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    if any(len(v) != width for v in first):
        first = by_id.filter(F.size("embedding") == width).limit(ENTRIES).toArrow()["embedding"].combine_chunks()
    return width, _split(_integers(first, width)[1])


def learn_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """One array of integer entries for each part, fitted on all vectors.

    The vectors with the smallest ids are the first entries.  Each round assigns
    every part to its nearest entry and moves each entry to the mean of its parts,
    rounded down; tasks add up their rows, so a round sends only sums.
    """
    prepare_workers(vectors.sparkSession)
    width, books = _first_entries(vectors)
    if not width:
        return list(books)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in books]
        counts = np.zeros(books.shape[:2], dtype=np.int64)
        sums = np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            for p, part in enumerate(_split(_integers(batch.column(0), width)[1])):
                found, _ = trees[p].nearest(part)
                for e in range(len(books[p])):
                    mine = part[found == e]
                    counts[p, e] += len(mine)
                    sums[p, e] += mine.sum(axis=0)
        at = np.indices(sums.shape).reshape(3, -1)
        n = np.repeat(counts.ravel(), sums.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*at, n, sums.ravel())], ["part", "entry", "position", "n", "total"])

    for _ in range(ROUNDS):
        added = vectors.select("embedding").mapInArrow(totals, "part long, entry long, position long, n long, total long")
        # Decimals, as sums over very many tasks can pass 64 bits.
        moved = added.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        books = books.copy()
        for r in moved.filter("n > 0").collect():
            books[r["part"], r["entry"], r["position"]] = int(r["total"]) // r["n"]
    return list(books)


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Each vector's code: vec_id, label, code (two hex digits for each part) and
    error (squared distances to the entries, added up)."""
    width = sum(book.shape[1] for book in books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in books] if width else []
        for batch in batches:
            if not width:
                continue
            usable, table = _integers(batch.column(2), width)
            found = [tree.nearest(part) for tree, part in zip(trees, _split(table), strict=True)]
            numbers = np.stack([f for f, _ in found], axis=1).astype(np.uint8)
            text = [row.tobytes().hex() for row in numbers]
            error = np.sum([d for _, d in found], axis=0, dtype=np.int64)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(text, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    prepare_workers(vectors.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(codes, schema)


def compress(vectors: DataFrame) -> DataFrame:
    """Learn codebooks on the vectors and encode them.

    Takes vec_id, embedding (array of numbers) and label; other columns are
    ignored.  Vectors that are null, empty, or hold a null or a non-finite
    component are left out, and so are those of another length than the vector
    with the smallest id.  Repeated rows and null ids are coded like others; null
    ids rank last for the first entries.  Returns vec_id, code, error,
    label_error (error summed over equal labels, nulls being one label) and
    codebooks_sha256.  An empty table gives no rows.  Components beyond 32,768
    fail the job, as do lengths that 8 doesn't divide.
    """
    books = learn_codebooks(vectors)
    name = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = materialize_table(encode(vectors, books).withColumn("of_label", name), "vector-codes")
    by_label = coded.groupBy("of_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return attach(coded, materialize_table(by_label, "label-errors"), "of_label", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
