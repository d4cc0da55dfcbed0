"""Language identification with unigrams summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability.  A
word can be cut into pieces in many ways; a forward pass adds up the
probabilities of all of them, so no single segmentation decides.  The piece
probabilities are fitted by expectation maximisation on labelled text.

Words are taken in lower case with a blank before them; only letters count.
The forward pass runs over many distinct words at once, and each worker
remembers the words that it has scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .byte_bpe import load_ranks
from .frames import prepare_workers, sample_of_each

#: Documents, and distinct words of each language, used for fitting.
TRAINING_ROWS = 6000
TRAINING_WORDS = 8000
#: Documents taken of every language, however many there are.
LEAST_ROWS = 50
#: Longer pieces are not used, and longer words are scored in stretches, so that no probability underflows.
PIECE_BYTES = 8
STRETCH_BYTES = 24
#: Scored tokens that a Python worker remembers before it starts afresh.
CACHE_ENTRIES = 400_000

_letters = regex.compile(r"\p{L}+").findall
_MULTIPLIER = 0x9E3779B97F4A7C15
_SLOT_BITS = 18
_BLOCK = 4096  # words scored at once


def stretches(token: str) -> list[bytes]:
    """The letters of a token as the byte strings that are scored."""
    out = []
    for word in _letters(token.lower()):
        data = f" {word}".encode("utf-8", "surrogatepass")
        out += [data[i : i + STRETCH_BYTES] for i in range(0, len(data), STRETCH_BYTES)]
    return out


class Pieces:
    """Numbers of the vocabulary's pieces, looked up for many byte strings at once.

    A piece of up to eight bytes is its own 64-bit key.  Keys lie in a hash table with
    one slot each; those that collide go to the next of a few tables.
    """

    def __init__(self, tokens: Iterable[bytes]) -> None:
        single = {bytes([b]) for b in range(256)}
        self.tokens = sorted(single | {t for t in tokens if 0 < len(t) <= PIECE_BYTES and b"\0" not in t})
        keys = np.array([int.from_bytes(t, "little") for t in self.tokens], dtype=np.uint64)
        self.tables: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        numbers = np.arange(len(keys))
        while len(numbers):
            factor = np.uint64((_MULTIPLIER * (2 * len(self.tables) + 1)) % 2**64)
            slots = (keys[numbers] * factor) >> np.uint64(64 - _SLOT_BITS)
            _, first = np.unique(slots, return_index=True)
            key_at, number_at = np.zeros(1 << _SLOT_BITS, dtype=np.uint64), np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
            key_at[slots[first]], number_at[slots[first]] = keys[numbers[first]], numbers[first]
            self.tables.append((factor, key_at, number_at))
            numbers = np.delete(numbers, first)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's piece, or the number of pieces if there is none."""
        found = np.full(len(keys), len(self.tokens), dtype=np.int32)
        for factor, key_at, number_at in self.tables:
            slots = (keys * factor) >> np.uint64(64 - _SLOT_BITS)
            hit = (key_at[slots] == keys) & (number_at[slots] >= 0)
            found[hit] = number_at[slots[hit]]
        return found

    def lattice(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """lattice[i, n, w]: the piece of n + 1 bytes at byte i of word w; and the words' lengths."""
        lengths = np.array([len(w) for w in words])
        longest = int(lengths.max())
        data = np.frombuffer(b"".join(w.ljust(longest + PIECE_BYTES, b"\0") for w in words), dtype=np.uint8)
        data = data.reshape(len(words), -1).T.astype(np.uint64)
        out = np.full((longest, PIECE_BYTES, len(words)), len(self.tokens), dtype=np.int32)
        for i in range(longest):
            key = np.zeros(len(words), dtype=np.uint64)
            for n in range(min(PIECE_BYTES, longest - i)):
                key = key | data[i + n] << np.uint64(8 * n)
                inside = np.flatnonzero(i + n < lengths)
                out[i, n, inside] = self.find(key[inside])
        return out, lengths


def _forward(lattice: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """sums[i, w]: probability of the first i bytes of word w over all
    segmentations, for each language in the last axis."""
    longest, widest, n = lattice.shape
    sums = np.zeros((longest + 1, n, probabilities.shape[1]))
    sums[0] = 1
    for i in range(longest):
        for k in range(min(widest, longest - i)):
            sums[i + k + 1] += sums[i] * probabilities[lattice[i, k]]
    return sums


class LanguageModel:
    """Languages and the probability of every piece in each of them."""

    def __init__(self, languages: list[str], pieces: Pieces, probabilities: np.ndarray) -> None:
        self.languages, self.pieces, self.probabilities = languages, pieces, probabilities
        self._known: dict[str, int] = {}
        self._values = np.empty((0, len(languages) + 1))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_values": self._values[:0]}

    def word_logs(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each byte string in each language."""
        out = np.empty((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for lo in range(0, len(words), _BLOCK):
            part = order[lo : lo + _BLOCK]
            lattice, lengths = self.pieces.lattice([words[i] for i in part])
            out[part] = np.log(_forward(lattice, self.probabilities)[lengths, np.arange(len(part))])
        return out

    def _learn(self, tokens: list[str]) -> None:
        """Score tokens not met before and remember them."""
        parts = [stretches(t) for t in tokens]
        counts = np.array([len(p) for p in parts])
        values = np.zeros((len(tokens), len(self.languages) + 1))
        values[:, -1] = counts
        if counts.sum():
            logs = self.word_logs([w for p in parts for w in p])
            np.add.at(values[:, :-1], np.repeat(np.arange(len(tokens)), counts), logs)
        self._known.update(zip(tokens, range(len(self._values), len(self._values) + len(tokens)), strict=True))
        self._values = np.concatenate([self._values, values])

    def classify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the total
        probability; ``und`` and 0 for a text without letters, or if the model knows no language."""
        split = [(text or "").split() for text in texts]
        met = set().union(*split)
        new = [t for t in met if t not in self._known]
        if len(self._known) + len(new) > CACHE_ENTRIES:
            self._known, self._values, new = {}, self._values[:0], list(met)
        self._learn(sorted(new))
        names, scores = [], []
        for tokens in split:
            rows = np.fromiter(map(self._known.__getitem__, tokens), dtype=np.int64, count=len(tokens))
            total = self._values[rows].sum(axis=0)
            if not total[-1] or not self.languages:
                names.append("und")
                scores.append(0.0)
                continue
            logs = total[:-1]
            best = int(logs.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(np.maximum(logs - logs[best], -700)).sum()))
        return names, scores


def fit(counts: dict[str, Counter[bytes]], vocabulary: Iterable[bytes], rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities to each language's counted words."""
    pieces = Pieces(vocabulary)
    n = len(pieces.tokens)
    languages = sorted(counts)
    all_probabilities = np.zeros((n + 1, len(languages)))
    for column, language in enumerate(languages):
        words = sorted(counts[language], key=len)
        often = np.array([counts[language][w] for w in words], dtype=float)
        # Start with long pieces likelier than the product of their parts.
        p = np.append(np.array([200.0 ** -(1 + len(t) / PIECE_BYTES) for t in pieces.tokens]), 0)[:, None]
        lattices = [(lo, *pieces.lattice(words[lo : lo + _BLOCK])) for lo in range(0, len(words), _BLOCK)]
        for _ in range(rounds):
            expected = np.zeros(n + 1)
            for lo, lattice, lengths in lattices:
                forward, across = _forward(lattice, p)[:, :, 0], np.arange(len(lengths))
                longest = lattice.shape[0]
                backward = np.zeros((longest + 1, len(lengths)))
                backward[lengths, across] = often[lo : lo + _BLOCK] / forward[lengths, across]
                for i in range(longest - 1, -1, -1):
                    for k in range(min(PIECE_BYTES, longest - i)):
                        through = p[lattice[i, k], 0] * backward[i + k + 1]
                        backward[i] += through
                        expected += np.bincount(lattice[i, k], weights=forward[i] * through, minlength=n + 1)
            p = (expected[:, None] + 0.01) / (expected[:n].sum() + 0.01 * n)
            p[n] = 0
        all_probabilities[:, column] = p[:, 0]
    return LanguageModel(languages, pieces, all_probabilities)


def train(docs: DataFrame, vocabulary_path: str, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``max_rows`` documents with a text and a language in
    ``lang``, as many of each language as there are, taking its commonest words.
    Rare languages are learned from all their documents.  Without any such document
    the model knows no language."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bytes]] = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen.update((lang, w) for t in text.split() for w in stretches(t))
        rows = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary()), pa.array([seen[r] for r in rows], pa.int64())],
            ["lang", "word", "n"],
        )

    known = docs.select("doc_id", "text", "lang").dropna()
    sample = sample_of_each(known, "doc_id", "lang", max_rows, LEAST_ROWS).select("text", "lang")
    counted = sample.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    counts: dict[str, Counter[bytes]] = {}
    for row in counted.withColumn("rank", rank).filter(F.col("rank") <= TRAINING_WORDS).collect():
        counts.setdefault(row["lang"], Counter())[bytes(row["word"])] = row["n"]
    return fit(counts, load_ranks(vocabulary_path))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, 0 to 1, for every whole text.  A
    null text or one without letters is ``und`` with score 0.  Other columns
    stay; those named lang_pred or score are replaced."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identified(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = shared.value.classify(batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "_identified")]
    found = docs.select(*rest, identified("text").alias("_identified"))
    return found.select(*rest, "_identified.lang_pred", "_identified.score")
