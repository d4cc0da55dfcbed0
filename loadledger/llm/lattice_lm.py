"""Likelihood of texts under a language model that sums over all subword
segmentations of a word.

The pieces and their first weights come from an existing vocabulary.  A word's
pieces form a lattice, and a forward recursion in log space adds up the
probability of every path through it.  A word that the training texts hold is a
path of its own, weighted by its count, so that frequent words cost little and
unseen ones still get the probability of their pieces.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_words import BLANK_SEPARATED, runs, split_words, sums
from .frames import materialize_table, prepare_workers

#: Rounds in which the piece weights are fitted to the training words.
FIT_ROUNDS = 2
#: Words making up at least this share of the training tokens are scored in each
#: task from a broadcast table, which thus has at most 500,000 rows.  Only the others are shuffled.
FREQUENT_SHARE = 2e-6
_LATTICE_WORDS = 5_000  # words whose lattices are built at once
_WIDE = 16  # arcs at one depth from which arrays pay
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_FLAG_BITS = 21


def vocabulary_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a vocabulary file, a blank standing for the start of a word,
    and their log weights.  The file scores pieces by rank, so their weights
    follow Zipf's law.  Single bytes, which make every text segmentable, rank last."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(vocabulary.get_piece_size()):
        if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i):
            continue
        piece = vocabulary.id_to_piece(i).replace("▁", " ").encode()
        if b" " not in piece[1:]:
            scores[piece] = max(vocabulary.get_score(i), scores.get(piece, -np.inf))
    pieces = sorted(scores, key=lambda p: -scores[p])
    pieces += [b for b in (bytes([i]) for i in range(256)) if b not in scores]
    weights = -np.log(np.arange(len(pieces)) + 30.0)
    return pieces, weights - np.log(np.exp(weights).sum())


class Lattice:
    """Sums over the segmentations of words into weighted pieces."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.weights = weights
        self.lengths = sorted(set(map(len, pieces)))
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        hashes = self._hashes(np.frombuffer(b"".join(pieces), np.uint8))
        keys = hashes[ends] - hashes[ends - sizes] * self._powers()[sizes]
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        # Most stretches of a word are no piece; a table of flags says so without a search.
        self._flags = np.zeros(1 << _FLAG_BITS, dtype=bool)
        self._flags[self._keys >> np.uint64(64 - _FLAG_BITS)] = True

    def _powers(self) -> np.ndarray:
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.lengths[-1], _BASE)]), dtype=np.uint64)

    @staticmethod
    def _hashes(data: np.ndarray) -> np.ndarray:
        """A hash of each beginning of the data, from which that of any stretch follows."""
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _BASE)]), dtype=np.uint64)
        # Odd multipliers have inverses, so the sum can be brought to the power of its last byte.
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), inverse)]), dtype=np.uint64)
        return np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * back[:-1], dtype=np.uint64)]) * powers

    def _arcs(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """All pieces within the words as arcs between nodes, ordered by how far
        into its word an arc ends; first and last node of each word."""
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spelled = pc.binary_join_element_wise(blank, words.cast(pa.large_string()), nothing)
        offsets = np.frombuffer(spelled.buffers()[1], np.int64)[: len(spelled) + 1]
        data = np.frombuffer(spelled.buffers()[2], np.uint8)[: offsets[-1]]
        word = np.repeat(np.arange(len(spelled)), np.diff(offsets))
        left = offsets[1:][word] - np.arange(len(data))  # bytes to the end of the word
        hashes = self._hashes(data)
        powers = self._powers()
        starts, ends, pieces = [], [], []
        begin = np.arange(len(data))
        for n in self.lengths:
            begin = begin[left[begin] >= n]
            keys = hashes[begin + n] - hashes[begin] * powers[n]
            maybe = np.flatnonzero(self._flags[keys >> np.uint64(64 - _FLAG_BITS)])
            keys = keys[maybe]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            hit = self._keys[at] == keys
            start = begin[maybe[hit]]
            starts.append(start + word[start])
            ends.append(start + n + word[start])
            pieces.append(self._order[at[hit]])
        start, end, piece = map(np.concatenate, (starts, ends, pieces))
        first = offsets[:-1] + np.arange(len(spelled))
        depth = end - np.repeat(first, np.diff(offsets) + 1)[end]
        order = np.argsort(depth * (len(data) + len(spelled)) + end)
        return start[order], end[order], piece[order], depth[order], first, first + np.diff(offsets)

    def _add_paths(self, total: np.ndarray, source: np.ndarray, target: np.ndarray, piece: np.ndarray, depth: np.ndarray) -> None:
        """Carry the log totals of nodes over their arcs, one depth after the other:
        each target gets the log of the added probabilities of all its arcs."""
        logs = self.weights[piece]
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(depth)) + 1, [len(depth)]])
        wide = np.flatnonzero(np.diff(bounds) >= _WIDE)
        first, last = (wide[0], wide[-1] + 1) if len(wide) else (len(bounds) - 1,) * 2
        # Where only a few long words are left, plain numbers are faster than arrays.
        self._add_single(total, *(x[: bounds[first]] for x in (source, target, logs)))
        for lo, hi in zip(bounds[first:last], bounds[first + 1 : last + 1], strict=True):
            nodes, values = target[lo:hi], total[source[lo:hi]] + logs[lo:hi]
            change = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
            most = np.maximum.reduceat(values, change)
            rest = np.exp(values - np.repeat(most, np.diff(np.append(change, len(nodes)))))
            total[nodes[change]] = most + np.log(np.add.reduceat(rest, change))
        self._add_single(total, *(x[bounds[last] :] for x in (source, target, logs)))

    @staticmethod
    def _add_single(total: np.ndarray, source: np.ndarray, target: np.ndarray, logs: np.ndarray) -> None:
        if not len(source):
            return
        known = total.tolist()
        for s, t, log in zip(source.tolist(), target.tolist(), logs.tolist(), strict=True):
            value, so_far = known[s] + log, known[t]
            known[t] = max(value, so_far) + math.log1p(math.exp(-abs(value - so_far))) if so_far > -math.inf else value
        total[:] = known

    def _forward(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        start, end, piece, depth, first, last = arcs = self._arcs(words)
        total = np.full(last[-1] + 1, -np.inf)
        total[first] = 0.0
        self._add_paths(total, start, end, piece, depth)
        return total, *arcs

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        out = [np.empty(0)]
        for i in range(0, len(words), _LATTICE_WORDS):
            total, *_, last = self._forward(words.slice(i, _LATTICE_WORDS))
            out.append(total[last])
        return np.concatenate(out)

    def expected_pieces(self, words: pa.Array) -> np.ndarray:
        """How often each piece is expected in the segmentations of the words."""
        counts = np.zeros(len(self.weights))
        for i in range(0, len(words), _LATTICE_WORDS):
            total, start, end, piece, _, first, last = self._forward(words.slice(i, _LATTICE_WORDS))
            whole = np.repeat(total[last], last - first + 1)
            after = np.full(len(total), -np.inf)
            after[last] = 0.0
            # Backwards: all arcs that leave nodes at one depth, deepest first.
            depth = start - np.repeat(first, last - first + 1)[start]
            order = np.argsort(start - depth * len(total))
            start, end, piece = start[order], end[order], piece[order]
            self._add_paths(after, end, start, piece, depth[order])
            counts += sums(piece, np.exp(total[start] + self.weights[piece] + after[end] - whole[start]), len(counts))
        return counts


@dataclass
class Model:
    """Word counts of the training texts (word, n) and what follows from them."""

    words: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int
    discount: float
    pieces: list[bytes]
    weights: np.ndarray

    @property
    def tokens(self) -> int:
        """Words and text ends."""
        return self.n_words + self.n_texts

    def values(self) -> Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function of words and their counts that tasks can use: log10 of each
        word's smoothed share of all tokens, and of its probability under the model."""
        distinct = self.n_distinct + (self.n_texts > 0)
        return partial(
            _word_values, (self.pieces, self.weights), self.n_words, self.n_distinct, self.discount,
            self.tokens + distinct + 1, (self.n_words + 1) / (self.tokens + 2),
        )

    def end_values(self) -> tuple[float, float]:
        """The same for the end of a text."""
        distinct = self.n_distinct + (self.n_texts > 0)
        return float(np.log10((self.n_texts + 1) / (self.tokens + distinct + 1))), float(np.log10((self.n_texts + 1) / (self.tokens + 2)))


def _word_values(vocabulary, n_words, n_distinct, discount, smoothed, go_on, words, counts):
    pieces = np.exp(_lattice(*vocabulary).log_probability(words))
    # Each known word gives up a part of its count, which is shared out by the pieces.
    share = (np.maximum(counts - discount, 0) + discount * n_distinct * pieces) / n_words if n_words else pieces
    return np.log10((counts + 1) / smoothed), np.log10(go_on * np.maximum(share, 1e-300))


_built: dict = {}


def _lattice(pieces: list[bytes], weights: np.ndarray) -> Lattice:
    """The worker's lattice for these weights; only the latest is kept."""
    key = weights.tobytes()
    if _built.get("key") != key:
        _built.update(key=key, lattice=Lattice(pieces, weights))
    return _built["lattice"]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, _ = split_words(batch.column(0), BLANK_SEPARATED)
        counted = words.value_counts()
        yield pa.RecordBatch.from_arrays([counted.field("values").cast(pa.string()), counted.field("counts")], ["word", "n"])


def train(docs: DataFrame, vocabulary: str) -> Model:
    """Count the words of all texts and fit the weights of the vocabulary's
    pieces to the distinct ones by expectation maximisation.

    Words are runs of anything but blanks and ASCII control white space, A-Z read
    as a-z.  Null texts count as empty ones.  Without any text the vocabulary's
    own weights decide.
    """
    prepare_workers(docs.sparkSession)
    words = materialize_table(
        docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_words, n_distinct, once, twice = words.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    pieces, weights = vocabulary_pieces(vocabulary)
    for _ in range(FIT_ROUNDS if n_distinct else 0):

        def expected(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            lattice = _lattice(pieces, weights)
            total = np.zeros(len(pieces))
            for batch in batches:
                total += lattice.expected_pieces(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pieces))), pa.array(total)], ["piece", "n"])

        found = words.select("word").mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(len(pieces), 0.01)  # no piece dies out
        counts[found["piece"].to_numpy()] += found["n"].to_numpy()
        weights = np.log(counts / counts.sum())
    return Model(words, docs.count(), n_words or 0, n_distinct, once / (once + 2 * twice) if once else 0.5, pieces, weights)


def _with_values(rows: DataFrame, model: Model) -> DataFrame:
    """Add ``base`` and ``score`` to rows of (row, word, times, n)."""
    values = model.values()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows come sorted by word, so each distinct word is worked out once.
            word = batch.column(1).dictionary_encode()
            at = word.indices.to_numpy()
            counts = np.zeros(len(word.dictionary))
            counts[at] = batch.column(3).to_numpy()
            base, score = values(word.dictionary, counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base[at]), pa.array(score[at])], [*batch.schema.names, "base", "score"])

    return rows.select("row", "word", "times", "n").mapInArrow(add, "row long, word string, times long, n long, base double, score double")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, n_tokens (its words and its end), n_known
    (tokens that the training texts hold), base_score (log10 probability under
    the words' smoothed counts alone) and score (log10 probability under the model).

    One row for each row of ``docs``, repeated and null ids included; other
    columns are ignored.  A null text is an empty one, which has only its end.
    """
    prepare_workers(docs.sparkSession)
    often = model.words.filter(F.col("n") >= FREQUENT_SHARE * model.n_words)
    often = _with_values(often.select(F.lit(0).cast("long").alias("row"), "word", F.lit(1).cast("long").alias("times"), "n"), model).toArrow()
    known_words = often["word"].combine_chunks()
    known_values = np.stack([np.append(often[c].to_numpy(), 0.0) for c in ("base", "score")])
    end = model.end_values()
    end_known = int(model.n_texts > 0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            words, rows = split_words(batch.column(2), BLANK_SEPARATED)
            words = words.dictionary_encode()
            at = pc.fill_null(pc.index_in(words.dictionary.cast(known_words.type), known_words), len(known_words)).to_numpy()
            token = words.indices.to_numpy()
            place = at[token]
            frequent = place < len(known_words)
            base, score = (sums(rows, v[place], n) + e for v, e in zip(known_values, end, strict=True))
            # The other words are looked up by a join, once for each text.
            rows_left, token_left = rows[~frequent], token[~frequent]
            order, first = runs(token_left, rows_left)
            times = np.diff(np.append(first, len(order)))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(rows_left[order[first]], minlength=n))]).astype(np.int32)
            left = words.dictionary.take(pa.array(token_left[order[first]])).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(np.bincount(rows, minlength=n) + 1),
                    pa.array(np.bincount(rows[frequent], minlength=n) + end_known), pa.array(base), pa.array(score),
                    pa.ListArray.from_arrays(offsets, left), pa.ListArray.from_arrays(offsets, pa.array(times)),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "base", "score", "words", "times"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = materialize_table(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            look_up, f"row long, doc_id {kind}, n_tokens long, n_known long, base double, score double, words array<string>, times array<long>"
        ),
        "frequent-word-scores",
    )
    rare = texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times")
    found = rare.withColumnRenamed("words", "word").join(model.words.hint("merge"), "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    added = _with_values(found, model).groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.col("base")).alias("more_base"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"),
    )

    def plus(column: str, more: str) -> F.Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    return texts.join(added, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score").alias("score"),
    )
