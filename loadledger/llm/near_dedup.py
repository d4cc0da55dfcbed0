"""Near-duplicate documents by b-bit MinHash.

Every document is reduced to 128 minima over its set of word shingles.  Bands
of whole minima give candidate buckets; of each minimum only the low 4 bits are
kept, packed into 64 bytes, and a candidate pair's similarity is estimated by
counting equal groups of bits, corrected for those that agree by chance.  Pairs
whose estimate comes near the threshold are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import attach, keep_ids, materialize_table, prepare_workers
from .linking import exact_groups, loose_groups, shared_buckets
from .words import BLANK_SEPARATED, mix, shingle_set, word_hashes

MINIMA = 128
#: Two documents of similarity 0.8 share none of 32 bands of 4 minima once in 20 million times.
BAND_ROWS = 4
LOW_BITS = 4
#: Standard errors by which an estimate may fall short before a pair is left unconfirmed.
ESTIMATE_SLACK = 5.0

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALT = np.arange(MINIMA // BAND_ROWS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a shingle set under each of 128 permutations."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (_MULTIPLIERS * shingles[i : i + 1024]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A bucket key for each band of consecutive minima."""
    keys = _BAND_SALT
    for column in least.reshape(-1, BAND_ROWS).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The low 4 bits of all minima in eight 64-bit numbers."""
    nibbles = (least & np.uint64(15)).reshape(-1, 16)
    return (nibbles << np.arange(0, 64, LOW_BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: the share of equal groups of bits,
    less those that agree by chance."""
    bits = a ^ b
    bits |= bits >> np.uint64(1)
    bits |= bits >> np.uint64(2)
    different = np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-LOW_BITS
    return (1 - different / MINIMA - chance) / (1 - chance)


def similar_sets(numbers: np.ndarray, starts: np.ndarray, percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Compares sets, given as their members in a row and where each set starts:
    whether ``percent`` of what either of two holds is in both."""
    sizes = np.diff(starts, append=len(numbers))
    ids = np.unique(numbers, return_inverse=True)[1]
    inside = np.zeros(len(numbers), dtype=bool)
    # The members of the sets that are still looked for; put together anew when half of them are gone.
    held, members, begins = np.arange(len(starts)), ids, starts

    def near(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        nonlocal held, members, begins
        if 2 * len(left) <= len(held):
            lengths = sizes[left]
            begins = np.cumsum(lengths) - lengths
            members = ids[np.repeat(starts[left] - begins, lengths) + np.arange(lengths.sum())]
            held = left
        if not len(left):
            return np.zeros(0, dtype=bool)
        own = ids[starts[at] : starts[at] + sizes[at]]
        inside[own] = True
        common = np.add.reduceat(inside[members], begins, dtype=np.int64)[np.searchsorted(held, left)]
        inside[own] = False
        return 100 * common >= percent * (sizes[at] + sizes[left] - common)

    return near


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows) if rows else np.empty(0, np.int64)))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_digest (equal for equal sets),
    signature and bands.  A document without words has a null digest."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, bands = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(word_hashes(text, BLANK_SEPARATED), words)
                least = minima(shingles)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(packed_low_bits(least))
                bands.append(band_keys(least))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(signatures), _lists(bands)],
                ["doc_id", "n_shingles", "set_digest", "signature", "bands"],
            )

    prepare_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, set_digest binary, signature array<long>, bands array<long>"
    )


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document its whole shingle set: node, numbers."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shingle_set(word_hashes(t, BLANK_SEPARATED), words).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(rows)], ["node", "numbers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"node {kind}, numbers array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar.

    Two documents are linked when the sets of their runs of ``words``
    consecutive words, A-Z read as a-z, have 100 * intersection >= percent *
    union.  A text with fewer words is one shingle; one without words, or null,
    is linked with nothing.  Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id).  doc_id should be unique; rows that repeat one
    count as one document.  A row with a null doc_id is kept.
    """
    all_sketches = materialize_table(sketches(docs, words), "sketches")
    per_set = materialize_table(
        all_sketches.filter("set_digest is not null").groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_docs")),
        "shingle-sets",
    )
    # Documents with equal sets are one node, the one with the smallest id.
    nodes = per_set.select(F.col("node").alias("doc_id")).filter("doc_id is not null").distinct()
    signed = all_sketches.filter("set_digest is not null").join(nodes, "doc_id").withColumnRenamed("doc_id", "node")
    shared = shared_buckets(signed.select(F.explode("bands").alias("key"), "node").distinct())
    signatures = signed.select("node", F.col("n_shingles").alias("size"), F.col("signature").alias("sketch"))
    threshold = percent / 100
    least_estimate = threshold - ESTIMATE_SLACK * (threshold * (1 - threshold) / MINIMA) ** 0.5

    def may_be_near(size: np.ndarray, signature: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
        return (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)) & (estimated_similarity(signature, others) >= least_estimate)

    loose = loose_groups(shared.join(signatures, "node"), may_be_near)
    sets = _full_sets(keep_ids(docs, loose.select(F.col("node").alias("doc_id")), "doc_id", loose.count()), words)
    labels = exact_groups(sets.filter("size(numbers) > 0").join(loose, "node"), lambda numbers, starts: similar_sets(numbers, starts, percent))
    first = labels.groupBy("label").agg(F.min("node").alias("first"))
    groups = materialize_table(
        per_set.join(labels.join(first, "label").select("node", "first"), "node", "left")
        .select("set_digest", "n_docs", F.coalesce("first", "node").alias("component_id")),
        "near-groups",
    )
    component = F.coalesce("component_id", "doc_id")
    return attach(all_sketches.select("doc_id", "n_shingles", "set_digest"), groups, "set_digest", "n_docs").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
