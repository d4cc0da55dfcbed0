"""Benchmark passages in training documents, found through a positional index.

The words of the test items are counted over all documents.  For every window
of an item its two rarest words are chosen, and the positions of these words in
the documents are stored as the index.  Joined with the items and shifted by each
word's place in the item, posting lists intersect where a document holds both
words of a window at the right distance.  Only there is the text itself compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import keep_ids, materialize, materialize_table, prepare_workers
from .words import ALPHANUMERIC, word_hashes

#: Item words searched for at once; a larger benchmark is taken in parts.
MAX_ITEM_WORDS = 2_000_000


def _rarest_pairs(words: np.ndarray, often: np.ndarray, window: int) -> set[tuple[int, int]]:
    """Places in the item of the two rarest words of each of its windows."""
    size = min(window, len(words))
    pairs = set()
    for first in range(len(words) - size + 1):
        order = first + np.argsort(often[first : first + size], kind="stable")[:2]
        pairs.add((int(order.min()), int(order.max())))
    return pairs


def _runs(same: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Start and stop of every run of at least ``size`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.astype(np.int8), [0]])))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a >= size]


def _compare(document: np.ndarray, item: np.ndarray, starts: range, window: int, slack: int) -> tuple[list[tuple[int, int]], bool]:
    """Stretches of the document that hold whole windows of the item when it
    begins at one of the words ``starts``; and whether for one of them some window has
    each of its words within ``slack`` words of its place."""
    size = min(window, len(item))
    first = starts.start - slack
    same = np.zeros((len(starts) + 2 * slack, len(item)), dtype=bool)
    for row, start in enumerate(range(first, starts.stop + slack)):
        low, high = max(0, -start), min(len(item), len(document) - start)
        if low < high:
            same[row, low:high] = document[start + low : start + high] == item[low:high]
    runs = [(first + row + a, first + row + b) for row in range(len(same)) for a, b in _runs(same[row], size)]
    near = slack > 0 and any(_runs(same[row : row + 2 * slack + 1].any(axis=0), size) for row in range(len(starts)))
    return runs, bool(runs) or near


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Find the passages that documents share with test items.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read
    as a-z.  A phrase match is ``window`` consecutive words of an item, or all words of
    a shorter one, in a row.  With ``slack``, items are also reported of which a
    window has each of its words within that many words of its place.  Returns one
    row per document: doc_id, n_words, n_hit (words inside phrase matches),
    phrase_items and near_items (arrays of item ids as text, each id once).  Null and empty
    texts and items have no words; a row with a null doc_id matches nothing.
    """
    prepare_workers(docs.sparkSession)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    n_words = items.agg(F.sum(F.length("text"))).first()[0] or 0  # no text has more words than characters
    parts = 1 + n_words // (2 * MAX_ITEM_WORDS)
    found = None
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        one = _find(docs, [(r["item_id"], word_hashes(r["text"], ALPHANUMERIC)) for r in chosen.collect()], window, slack)
        found = one if found is None else found.unionByName(one)
    if parts == 1:
        return found.drop("hit_words")
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit_words")))).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_list("phrase_items"))).alias("phrase_items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
    )
    return merged


def _find(docs: DataFrame, items: list[tuple[str, np.ndarray]], window: int, slack: int) -> DataFrame:
    spark = docs.sparkSession
    items = [(i, w) for i, w in items if len(w)]
    terms = np.unique(np.concatenate([w for _, w in items])) if items else np.empty(0, np.uint64)
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared_terms = spark.sparkContext.broadcast(terms)

    def places(text: str | None, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Numbers of the wanted words in a text, their positions, and the text's length in words."""
        words = word_hashes(text, ALPHANUMERIC)
        if not len(wanted):
            return np.empty(0, np.int64), np.empty(0, np.int64), len(words)
        number = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
        at = np.flatnonzero(wanted[number] == words)
        return number[at], at, len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared_terms.value
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(places(text, wanted)[0], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    often = np.zeros(len(terms), dtype=np.int64)
    if len(terms):
        for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            often[row["term"]] = row["n"]
    pairs, anchors = [], []
    for number, (_, words) in enumerate(items):
        own = np.searchsorted(terms, words)
        chosen = _rarest_pairs(words, often[own], window)
        pairs.append((number, sorted(chosen)))
        anchors += [(int(own[i]), number, i) for i in sorted({i for pair in chosen for i in pair})]
    anchor_terms = terms[np.unique([a[0] for a in anchors])] if anchors else terms[:0]
    wanted_terms = spark.sparkContext.broadcast(anchor_terms)
    number_of = {int(np.searchsorted(terms, t)): n for n, t in enumerate(anchor_terms)}

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [places(text, wanted_terms.value) for text in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *(len(r[0]) for r in rows)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[k] for r in rows]).astype(np.int32))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[2] for r in rows], pa.int64()), *lists], ["doc_id", "n_words", "terms", "positions"])

    index = materialize_table(
        docs.select("doc_id", "text").mapInArrow(post, f"doc_id {kind}, n_words long, terms array<int>, positions array<int>"),
        "positional-index",
    )
    postings = index.select("doc_id", F.explode(F.arrays_zip("terms", "positions")).alias("p"))
    postings = postings.select("doc_id", F.col("p.terms").alias("term"), F.col("p.positions").alias("position"))
    places_of = spark.createDataFrame([(number_of[t], n, i) for t, n, i in anchors], "term int, item int, place int")
    windows = spark.createDataFrame(pairs, "item int, pairs array<struct<i: int, j: int>>")
    # Two words may be off by the slack in opposite directions.  Starts that differ by no more share one of two neighbouring cells.
    width = 2 * slack + 1
    start = F.col("position") - F.col("place")
    cells = F.array_distinct(F.array(F.floor(start / width), F.floor((start + width - 1) / width)))
    shifted = postings.join(F.broadcast(places_of), "term").select("doc_id", "item", "place", F.explode(cells).alias("cell"))
    lists = shifted.groupBy("doc_id", "item", "cell").agg(F.collect_set("place").alias("places"))
    both = F.exists("pairs", lambda p: F.array_contains("places", p["i"]) & F.array_contains("places", p["j"]))
    meet = materialize(lists.join(F.broadcast(windows), "item").filter(both).select("doc_id", "item", "cell"))
    per_doc = meet.groupBy("doc_id").agg(F.collect_list(F.struct("item", "cell")).alias("meets"))
    words_of = spark.sparkContext.broadcast(items)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, meets in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                document = word_hashes(text, ALPHANUMERIC)
                hit, phrases, near = np.zeros(len(document), dtype=bool), set(), set()
                for m in meets:
                    name, item = words_of.value[m["item"]]
                    starts = range((m["cell"] - 1) * width + 1 - slack, (m["cell"] + 1) * width + slack)
                    runs, close = _compare(document, item, starts, window, slack)
                    for a, b in runs:
                        hit[a:b] = True
                    phrases |= {name} if runs else set()
                    near |= {name} if close else set()
                rows.append({"doc_id": doc_id, "hit_words": np.flatnonzero(hit).tolist(), "phrase_items": sorted(phrases), "near_items": sorted(near - phrases)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", batch.schema.field(0).type), ("hit_words", pa.list_(pa.int32())), ("phrase_items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string())),
            ]))

    ids = meet.select("doc_id").distinct()
    texts = keep_ids(docs.select("doc_id", "text"), ids, "doc_id", ids.count()).dropDuplicates(["doc_id"])
    confirmed = materialize_table(
        texts.join(per_doc, "doc_id").select("doc_id", "text", "meets")
        .mapInArrow(confirm, f"doc_id {kind}, hit_words array<int>, phrase_items array<string>, near_items array<string>"),
        "passages",
    )
    empty = F.array().cast("array<string>")
    return index.select("doc_id", "n_words").join(confirmed, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("hit_words").isNull(), 0).otherwise(F.size("hit_words")).cast("long").alias("n_hit"),
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("phrase_items", empty).alias("phrase_items"),
        F.coalesce("near_items", empty).alias("near_items"),
    )
