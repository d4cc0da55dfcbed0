"""Repeated passages, found by sorting the text around common anchors.

Equal 100-byte strings have the same anchor, the 32-byte gram with the least hash in
them, so they are sorted by anchor first.  Neighbouring strings with one anchor form a
run, a row of four numbers.  Runs whose anchor occurs once hold nothing repeated; of
equal runs all but the first are repeated as a whole.  Only different runs with a common anchor
are compared byte by byte, after cutting off what no other of them shares.

These are sorted with a difference cover.  Positions that are 1 or 2 modulo 3 are
sampled.  Triples of characters (eight bytes each) at the sampled positions are sorted
and named by rank; triples of these names are sorted and named again, so that a name
stands for 72 bytes.  For any two positions a step of 0, 1 or 2 bytes leads both to
sampled ones.  So the strings are merged in by the names after each step and the few bytes
that these leave out of 100; of neighbours that agree in all, the later one is repeated.

A task sorts many anchors at once, in arrays of bounded size.  Anchors in the midst of very many
different runs are too much for one task: their names are given by joins over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import materialize_table, prepare_workers
from .words import mix

LENGTH = 100
CROWD = 10_000  # different runs with one anchor that a task sorts by itself
_GRAM = 32
_WINDOW = LENGTH - _GRAM + 1  # grams in a string
_SLICE = 1 << 16  # strings looked at together, so that a long text needs no more memory than a short one
_SORTED = 1 << 18  # bytes sorted together, and those of one more anchor; fewer than 2**21, so that three ranks fit a number
_JUDGED = 1 << 18  # runs of a task looked through together for equal ones
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LISTED = 1_000_000  # runs of crowded anchors up to which their list is broadcast, so that no text is moved
_FACTOR = 0x9E3779B97F4A7C15


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; the last entry is the end."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _anchored(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Split the 100-byte strings of all texts into runs that share their anchor, the first
    of the 32-byte grams with the least hash in them.  Gives for each run its text, the hash
    of the anchor, one of all its bytes, and its place as a number (see _place)."""
    long = np.diff(offsets) >= LENGTH
    borders = np.concatenate([offsets[:-1][long] - 1, offsets[1:][long] - LENGTH])
    borders.sort()
    lo = 0
    while lo <= len(data) - LENGTH:
        part = data[lo : lo + _SLICE + LENGTH - 1]
        grams, width, factor = _BYTES[part], 1, _FACTOR
        while width < _GRAM:
            grams = grams[:-width] + grams[width:] * np.uint64(factor)
            width, factor = 2 * width, factor * factor % 2**64
        grams = mix(grams)
        # The place in the low bits makes the first of equal grams the least.
        bits = np.uint64((1 << 17) - 1)
        anchors = (_sliding_least(grams & ~bits | np.arange(len(grams), dtype=np.uint64), _WINDOW) & bits).astype(np.int64)
        ends = np.append(anchors[1:] != anchors[:-1], True)
        ends[borders[np.searchsorted(borders, lo) : np.searchsorted(borders, lo + len(ends))] - lo] = True
        last = np.flatnonzero(ends)
        first = np.append(0, last[:-1] + 1)
        begin, lo = lo, lo + len(ends)
        if lo <= len(data) - LENGTH:  # the last run may go on, and is left to the next slice
            lo, first, last = begin + int(first[-1]), first[:-1], last[:-1]
        text = np.searchsorted(offsets, first + begin, "right") - 1
        inside = first + begin + LENGTH <= offsets[text + 1]
        first, last, text = first[inside], last[inside], text[inside]
        at, stop = anchors[first], last + LENGTH
        # Three grams from either end cover the run.
        content = (stop - first).astype(np.uint64)
        for gram in (first, first + 32, first + 64, stop - 96, stop - 64, stop - 32):
            content = mix(content * np.uint64(_FACTOR) + grams[gram])
        yield text, grams[at].view(np.int64), content.view(np.int64), _place(first + begin - offsets[text], at - first, stop - first)


def _place(start: np.ndarray, anchor: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """Start in the text, anchor from there and length in one number, in the order of the starts."""
    return start << 16 | anchor << 8 | length


def _known_copies(ids: pa.Array, text: np.ndarray, gram: np.ndarray, content: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which runs equal one of these that starts earlier, in a document of smaller id or in the same one."""
    both = gram ^ content * np.int64(3)
    order = np.argsort(both)
    equal = both[order][1:] == both[order][:-1]
    rows = order[np.append(False, equal) | np.append(equal, False)]
    document = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)[text[rows]]
    order = np.lexsort((place[rows], document, content[rows], gram[rows]))
    rows, document = rows[order], document[order]
    new = np.append(True, (np.diff(gram[rows]) != 0) | (np.diff(content[rows]) != 0))[: len(rows)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return rows[(document != document[first]) | (place[rows] != place[rows][first])]


def _ranks(values: np.ndarray) -> np.ndarray:
    """Sort the values and number them in that order, equal ones alike."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.zeros(len(values), dtype=np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


def _later_copies(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the 100-byte strings at ``places``, in ascending order, equal an earlier one of them."""
    n = len(data)
    names = np.append(data, np.zeros(8, dtype=np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        names = names[:-width] << np.uint64(8 * width) | names[width:]
    names = _ranks(names[:n])
    sampled = np.flatnonzero(np.arange(n) % 3)
    for apart in (8, 24):
        known = np.append(names, np.zeros(2 * apart, dtype=np.int64))
        names = np.zeros(n, dtype=np.int64)
        names[sampled] = _ranks(known[sampled] << 42 | known[sampled + apart] << 21 | known[sampled + 2 * apart])
    later = np.zeros(len(places), dtype=bool)
    for step in range(3):
        rows = np.flatnonzero((places + step) % 3)
        at = places[rows]
        key = _ranks(names[at + step] << 21 | names[at + step + 24])
        for left_out in (*range(step), *range(step + 96, LENGTH)):
            key = key << 8 | data[at + left_out]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        later[rows[order[1:][ordered[1:] == ordered[:-1]]]] = True
    return later


def _reach(groups: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Bytes with which each row of ``texts`` begins like another of its group: sorted, one of its neighbours shares the most."""
    keyed = np.ascontiguousarray(np.hstack([groups.astype(">u4").view(np.uint8).reshape(-1, 4), texts]))
    order = np.argsort(keyed.view(f"S{keyed.shape[1]}").ravel())
    ordered = keyed[order]
    differs = np.hstack([ordered[1:] != ordered[:-1], np.ones((len(order) - 1, 1), dtype=bool)])
    common = np.maximum(differs.argmax(axis=1) - 4, 0)
    reach = np.zeros(len(order), dtype=np.int64)
    reach[order[1:]] = common
    reach[order[:-1]] = np.maximum(reach[order[:-1]], common)
    return reach


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _compare(runs: pa.RecordBatch) -> pa.RecordBatch:
    """What is repeated in runs that are sorted by anchor, document and place: doc_id and place of each piece."""
    same = np.append(False, (np.diff(runs.column("gram")) == 0) & (np.diff(runs.column("place")) == 0))
    same[1:] &= pc.equal(runs.column("doc_id")[1:], runs.column("doc_id")[:-1]).to_numpy(zero_copy_only=False)
    runs = runs.filter(pa.array(~same))  # rows of the same document
    data, offsets = _texts(runs.column("data"))
    place, gram = runs.column("place").to_numpy(), runs.column("gram").to_numpy()
    group = np.append(0, np.cumsum(gram[1:] != gram[:-1]))
    begin, anchor, length = offsets[:-1], place >> 8 & 255, place & 255
    after, before = np.arange(LENGTH), np.arange(_WINDOW - 1)
    limit = len(data) - 1
    right = np.where(after < (length - anchor)[:, None], data[np.minimum((begin + anchor)[:, None] + after, limit)], 0)
    left = np.where(before < anchor[:, None], data[np.maximum((begin + anchor - 1)[:, None] - before, 0)], 0)
    # Strings start at most ``most`` and at least ``least`` bytes before the anchor.
    most = np.minimum(anchor, _reach(group, left))
    least = np.maximum(anchor + LENGTH - length, LENGTH - _reach(group, right))
    rows = np.flatnonzero(most >= least)
    first, n = (anchor - most)[rows], (most - least + 1)[rows]
    stretches = n + LENGTH - 1
    strings = _spread(np.cumsum(stretches) - stretches, n)
    found = np.flatnonzero(_later_copies(data[_spread(begin[rows] + first, stretches)], strings))
    # Strings one byte apart make one piece.
    new = np.append(True, np.diff(strings[found]) != 1)[: len(found)]
    heads = np.flatnonzero(new)
    size = np.diff(np.append(heads, len(found))) + LENGTH - 1
    row, start = np.repeat(rows, n)[found[heads]], _spread((place[rows] >> 16) + first, n)[found[heads]]
    return pa.RecordBatch.from_arrays([runs.column("doc_id").take(pa.array(row)), pa.array(_place(start, 0, size))], ["doc_id", "place"])


def _compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted runs, always all that have the same anchor together."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        if held.num_rows:
            anchors = np.append(0, np.flatnonzero(np.diff(held.column("gram"))) + 1)
            part = _texts(held.column("data"))[1][anchors] // _SORTED
            cuts = anchors[np.append(True, part[1:] != part[:-1])]
            # More runs with the last anchor may follow.
            cuts = np.union1d(cuts, anchors[-1:]).tolist()
            for a, b in pairwise(cuts):
                yield _compare(held.slice(a, b - a))
            held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield _compare(held)


def _name(triples: DataFrame, purpose: str) -> DataFrame:
    """Sort the triples that occur more than once and number them in that order.  The
    others need no name: nothing that holds them is repeated.  Returns the names of each
    stretch: doc_id, start and names, with their places in it."""
    parts = ["a", "b", "c"]
    order = triples.groupBy(*parts).agg(F.count("*").alias("n")).filter("n > 1").select(*parts)
    order = order.repartitionByRange(*parts).sortWithinPartitions(*parts)
    names = materialize_table(order.withColumn("name", F.monotonically_increasing_id()), f"{purpose}-names")
    named = triples.join(names, parts).groupBy("doc_id", "start").agg(F.collect_list(F.struct("at", "name")).alias("names"))
    return materialize_table(named, purpose)


def _by_place(names: pa.Array, size: int) -> np.ndarray:
    """A stretch's names in an array by place; -1 where there is none."""
    placed = np.full(size, -1, dtype=np.int64)
    placed[names.field("at").to_numpy()] = names.field("name").to_numpy()
    return placed


def _for_each(columns: str, rows: Callable[..., list[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn every stretch into rows of numbers: doc_id, start and ``columns``.  Takes
    batches of doc_id, start and what ``rows`` is called with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start = batch.column(1)[i].as_py()
                found = rows(start, *(column[i] for column in batch.columns[2:]))
                ids = batch.column(0).take(pa.array(np.full(len(found[0]), i)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.full(len(found[0]), start)), *map(pa.array, found)], ["doc_id", "start", *columns.split()])

    return run


def _characters(start: int, data: pa.Scalar) -> list[np.ndarray]:
    """The sampled places of a stretch, and the eight bytes at, 8 and 16 bytes after each."""
    part = np.frombuffer(data.as_buffer(), dtype=np.uint8).astype(np.uint64)
    words = sum(part[i : len(part) - 7 + i] << np.uint64(56 - 8 * i) for i in range(8))
    at = np.arange(len(words) - 16)
    at = at[(at + start) % 3 != 0]
    return [at, *(words[at + shift].view(np.int64) for shift in (0, 8, 16))]


def _neighbours(start: int, names: pa.Scalar) -> list[np.ndarray]:
    """The named places of a stretch whose next two names, 24 bytes apart, exist too."""
    at = names.values.field("at").to_numpy()
    placed = _by_place(names.values, int(at.max()) + 49)
    at = at[(placed[at + 24] >= 0) & (placed[at + 48] >= 0)]
    return [at, *(placed[at + shift] for shift in (0, 24, 48))]


def _strings(start: int, data: pa.Scalar, names: pa.Scalar) -> list[np.ndarray]:
    """The 100-byte strings of a stretch, each as two names and the bytes left out.

    Two places both reach sampled ones after ``step`` bytes when neither is (3 - step)
    modulo 3, so every string is given for both steps that lead it to one."""
    part = np.frombuffer(data.as_buffer(), dtype=np.uint8).astype(np.int64)
    placed, places, found = _by_place(names.values, len(part)), np.arange(len(part) - LENGTH + 1), []
    for step, second, left_out in ((0, 27, [99]), (1, 27, [0]), (2, 24, [0, 1, 98, 99])):
        x, y = placed[places + step], placed[places + step + second]
        at = places[(x >= 0) & (y >= 0)]
        rest = sum(part[at + place] << (8 * i + 2) for i, place in enumerate(left_out)) + step
        found.append((at + start, x[at], y[at], rest))
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def _repeated_starts(stretches: DataFrame, kind: str) -> DataFrame:
    """The positions (doc_id, at) whose 100 bytes also start earlier in the stretches."""
    triples = f"doc_id {kind}, start long, at long, a long, b long, c long"
    first = _name(stretches.mapInArrow(_for_each("at a b c", _characters), triples), "first-sort")
    second = _name(first.mapInArrow(_for_each("at a b c", _neighbours), triples), "second-sort")
    both = stretches.join(second, ["doc_id", "start"]).select("doc_id", "start", "data", "names")
    named = both.mapInArrow(_for_each("at x y rest", _strings), f"doc_id {kind}, start long, at long, x long, y long, rest long").drop("start")
    named = materialize_table(named, "named-strings")
    earliest = named.groupBy("x", "y", "rest").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return named.join(earliest, ["x", "y", "rest"]).filter(F.struct("doc_id", "at") > F.col("first")).select("doc_id", "at").distinct()


def _repeated_places(docs: DataFrame, kind: str) -> DataFrame:
    """The pieces of each document, as places, whose 100-byte strings all start earlier
    too: doc_id and repeated.  ``docs`` holds doc_id and the text as bytes."""

    def rows(ids: pa.Array, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        text, gram, content, place = map(np.concatenate, zip(*parts, strict=True))
        known = np.zeros(len(text), dtype=bool)
        known[_known_copies(ids, text, gram, content, place)] = True
        # Nothing is left to find out about these, so they needn't all go where their anchor goes.
        gram[known] = mix((gram[known] + place[known] + text[known]).view(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(gram), pa.array(content, mask=known), pa.array(place)], ["doc_id", "gram", "content", "place"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in _anchored(*_texts(batch.column(1))):
                parts.append(part)
                if sum(len(text) for text, *_ in parts) >= _JUDGED:
                    yield rows(batch.column(0), parts)
                    parts = []
            if parts:
                yield rows(batch.column(0), parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0), *batch.columns[1:], strict=True):
                if not runs.is_valid:
                    continue
                data, places = text.as_buffer(), runs.values.field("place")
                parts = [data[p >> 16 : (p >> 16) + (p & 255)].to_pybytes() for p in places.to_pylist()]
                ids = pa.array([doc_id.as_py()] * len(parts), batch.schema.field(0).type)
                yield pa.RecordBatch.from_arrays([ids, runs.values.field("gram"), places, pa.array(parts, pa.binary())], ["doc_id", "gram", "place", "data"])

    runs = docs.filter("doc_id is not null").mapInArrow(split, f"doc_id {kind}, gram long, content long, place long").repartition("gram")
    equal, anchor = Window.partitionBy("gram", "content"), Window.partitionBy("gram")
    at = F.struct("doc_id", "place")
    judged = runs.withColumn("again", F.col("content").isNull() | (at > F.min(at).over(equal))).withColumn("variants", F.sum(F.when(~F.col("again"), 1)).over(anchor))
    run = F.struct("gram", "place")
    per_doc = judged.filter("again or variants > 1").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("again"), F.col("place"))).alias("whole"),
        F.collect_list(F.when(~F.col("again") & (F.col("variants") <= CROWD), run)).alias("few"),
        F.collect_list(F.when(~F.col("again") & (F.col("variants") > CROWD), run)).alias("many"),
    )
    per_doc = materialize_table(per_doc, "repeated-runs")

    schema = f"doc_id {kind}, gram long, place long, data binary"
    # All texts are joined, as for the removal, so that they are shuffled once for both.
    few = docs.join(per_doc.select("doc_id", "few"), "doc_id", "left").mapInArrow(cut, schema)
    parts = few.repartition("gram").sortWithinPartitions("gram", "doc_id", "place").mapInArrow(_compare_all, f"doc_id {kind}, place long")
    if n_many := per_doc.agg(F.sum(F.size("many"))).first()[0]:
        many = per_doc.filter(F.size("many") > 0).select("doc_id", "many")
        many = docs.join(F.broadcast(many) if n_many <= _LISTED else many, "doc_id").mapInArrow(cut, schema)
        crowded = many.select("doc_id", F.shiftright("place", 16).alias("start"), "data").dropDuplicates(["doc_id", "start"])
        starts = _repeated_starts(materialize_table(crowded, "stretches"), kind)
        parts = parts.unionByName(starts.select("doc_id", (F.shiftleft("at", 16) + LENGTH).alias("place")))
    parts = parts.groupBy("doc_id").agg(F.collect_list("place").alias("parts"))
    none = F.array().cast("array<long>")
    return per_doc.select("doc_id", "whole").join(parts, "doc_id", "left").select("doc_id", F.concat("whole", F.coalesce("parts", none)).alias("repeated"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a 100-byte string that also starts earlier: in a
    document of smaller doc_id, or further up in the same one.

    Texts are taken as UTF-8 bytes, strings never cross documents and are judged
    on the input, not on what is left.  Returns one row per document: doc_id,
    n_bytes, spans (start and stop of each removed run) and kept (the remaining bytes).
    A null or short text loses nothing; doc_id should be unique, and a row without one stays whole.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, edges, kept = [], [np.empty(0, dtype=np.int64)], []
            for text, repeated in zip(*batch.columns[1:], strict=True):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if repeated.is_valid:
                    places = repeated.values.to_numpy()
                    np.add.at(change, places >> 16, 1)
                    np.add.at(change, (places >> 16) + (places & 255), -1)
                gone = np.cumsum(change) > 0
                n_bytes.append(len(data))
                edges.append(np.flatnonzero(np.diff(gone, prepend=False)))
                kept.append(data[~gone[:-1]].tobytes())
            offsets = pa.array(np.cumsum([len(e) // 2 for e in edges]), pa.int32())
            start, stop = np.concatenate(edges).reshape(-1, 2).T
            spans = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "stop"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(_repeated_places(docs, kind), "doc_id", "left").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    )
