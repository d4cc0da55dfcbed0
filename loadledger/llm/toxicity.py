"""Toxicity by a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones,
accents and digits written for letters are replaced, invisible characters
dropped.  All lexicon entries, whole words and word beginnings, are then found in one
pass with an Aho-Corasick automaton.  Matches inside an exception phrase don't
count.  The matched weight is set against what clean text of the same length
carries, so long documents are not toxic by length alone.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import bounded_sample, prepare_workers

#: Labelled documents from which the lexicon is learned.
TRAINING_ROWS = 12_000
#: Lengths of word beginnings that may become entries, besides whole words.
_STEMS = (4, 5, 6, 7, 8)
_MAX_WORD = 40

# Cyrillic and Greek letters, and the Latin letters they are mistaken for.
_LOOKALIKES = dict(zip("аеорсхуіѕјкмтвнԁӏαοεικνρτυχ", "aeopcxyisjkmtbhdlaoeikvptux", strict=True))
# Digits, and the letters they are written for.
_DIGITS = dict(zip("013457", "oieast", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_leading_sign = re.compile(r"[$@](?=[^\W\d_])")


class _Folding(dict):
    """Character replacements by rule, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        letter = chr(code).lower()
        base = "".join(c for c in unicodedata.normalize("NFKD", letter) if not unicodedata.combining(c))
        folded = "".join(_LOOKALIKES.get(c, _DIGITS.get(c, c)) for c in base)
        self[code] = "" if letter in _INVISIBLE else folded if folded.isalnum() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Lower-case letters and blanks only, with a blank at both ends."""
    text = text or ""
    if "$" in text or "@" in text:
        text = _leading_sign.sub(lambda m: "s" if m[0] == "$" else "a", text)
    return f" {text.translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Weighted entries and exception phrases, all in folded form.  An entry
    " word " matches the whole word and " wor" every word that starts so."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    #: Weight per word in clean text, and the calibration from relative weight to a probability.
    clean_rate: float = 1e-3
    slope: float = 2.0
    offset: float = -2.0

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float]]]:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), math.nan))
            self._automaton.make_automaton()
        return self._automaton.iter(text) if len(self._automaton) else iter(())

    def weight(self, folded: str) -> float:
        """Weight of all entries found outside exception phrases."""
        found = [(end - size + 1, end, weight) for end, (size, weight) in self._matches(folded)]
        excused = [(a, b) for a, b, weight in found if math.isnan(weight)]
        if not excused:
            return sum(weight for _, _, weight in found)
        covered = np.zeros(len(folded), dtype=bool)
        for a, b in excused:
            covered[a : b + 1] = True
        return sum(w for a, b, w in found if not math.isnan(w) and not covered[a + 1 : b].all())

    def relative_weight(self, text: str | None) -> float:
        """Log of the matched weight against that of clean text as long."""
        folded = fold(text)
        return math.log((1 + self.weight(folded)) / (1 + self.clean_rate * folded.count(" ")))

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return 0.5 * (1 + math.tanh((self.offset + self.slope * self.relative_weight(text)) / 2))


def _entries(folded: str) -> set[str]:
    """Everything in a text that could be a lexicon entry."""
    words = {w for w in folded.split() if 2 < len(w) <= _MAX_WORD}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in _STEMS if len(w) >= n}


def _phrases(lexicon: Lexicon, folded: str) -> set[str]:
    """Each word that holds a match, with the word before or after it."""
    words = folded.split()
    hits = [i for i, w in enumerate(words) if lexicon.weight(f" {w} ")]
    pairs = [words[i : i + 2] for i in hits] + [words[i - 1 : i + 1] for i in hits if i]
    return {f" {' '.join(p)} " for p in pairs if len(p) == 2}


def _counted(sample: DataFrame, candidates) -> DataFrame:
    """Toxic and clean documents by candidate entry, added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(candidates(fold(text)))
        entries = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(entries, pa.string()), *(pa.array([s[e] for e in entries], pa.int64()) for s in seen)]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "clean", "toxic"])

    counted = sample.select("text", "toxic").mapInArrow(count, "entry string, clean long, toxic long")
    return counted.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _chance(toxic: int, clean: int, share: float) -> float:
    """Chance that at least so many of an entry's documents are toxic when it means nothing."""
    n = toxic + clean

    def log_chance(k: int) -> float:  # the factors of frequent entries are beyond any float
        ways = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        return ways + k * math.log(share) + (n - k) * math.log1p(-share)

    return math.fsum(math.exp(log_chance(k)) for k in range(toxic, n + 1))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_entries: int = 5000) -> Lexicon:
    """Learn a lexicon from about ``max_rows`` documents labelled 0 or 1 in
    ``toxic``.

    An entry is kept when toxic documents hold it so much oftener than others
    that among all entries as frequent less than one would do so by chance.  A
    longer entry is dropped when a shorter one covers it.
    """
    prepare_workers(docs.sparkSession)
    known = labels.select("doc_id", F.col("toxic").cast("int")).filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", max_rows)), "doc_id").persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = (n_toxic + 1) / (n_clean + n_toxic + 2)
    counted = _counted(sample, _entries).filter(f"toxic > 2 and toxic > {2 * share} * (toxic + clean)").persist()
    frequency = counted.groupBy((F.col("toxic") + F.col("clean")).alias("n")).count().collect()
    likely = counted.orderBy(F.desc(F.col("toxic") - share * (F.col("toxic") + F.col("clean"))), "entry").limit(20 * max_entries)
    weights: dict[str, float] = {}
    for row in sorted(likely.collect(), key=lambda r: (len(r["entry"].rstrip()), r["entry"])):
        entry, toxic, clean = row["entry"], row["toxic"], row["clean"]
        as_frequent = sum(r["count"] for r in frequency if r["n"] >= toxic + clean)
        if as_frequent * _chance(toxic, clean, share) > 1:
            continue
        weight = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        shorter = [weights[entry[:n]] for n in range(2, len(entry)) if entry[:n] in weights]
        if weight > 1 and not (shorter and weight < max(shorter) + 1):
            weights[entry] = weight
    weights = dict(sorted(weights.items(), key=lambda x: -x[1])[:max_entries])
    lexicon = Lexicon(weights)
    if weights:
        harmless = _counted(sample, lambda folded: _phrases(lexicon, folded)).filter("clean > 2 and toxic = 0")
        lexicon.exceptions = [r["entry"] for r in harmless.orderBy(F.desc("clean"), "entry").limit(max_entries).collect()]
    _calibrate(lexicon, sample)
    counted.unpersist()
    sample.unpersist()
    return lexicon


def _calibrate(lexicon: Lexicon, sample: DataFrame) -> None:
    """Set the clean rate and the map from relative weight to probability."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [fold(t) for t in batch.column(0).to_pylist()]
            columns = [pa.array([lexicon.weight(f) for f in folded], pa.float64()), pa.array([f.count(" ") for f in folded], pa.float64())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["weight", "words", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(weigh, "weight double, words double, toxic int").collect()
    weight, words, toxic = (np.array([r[i] for r in rows], dtype=float) for i in range(3))
    clean = toxic == 0
    lexicon.clean_rate = float(max(1e-4, weight[clean].sum() / max(1.0, words[clean].sum())))
    x = np.stack([np.ones(len(rows)), np.log((1 + weight) / (1 + lexicon.clean_rate * words))])
    theta = np.array([lexicon.offset, lexicon.slope])
    prior, spread = theta.copy(), np.diag([0.01, 0.1])
    for _ in range(50):  # Newton steps of a logistic regression held near the starting values
        p = 0.5 * (1 + np.tanh(theta @ x / 2))
        theta = theta - np.linalg.solve((x * (p * (1 - p))) @ x.T + spread, x @ (p - toxic) + spread @ (theta - prior))
    lexicon.offset, lexicon.slope = map(float, theta)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, the probability that each whole text is toxic.  A null
    text counts as empty.  Other columns stay; one named score is replaced."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(map(lexicon.score, batch.to_pylist()), pa.float64())

    return docs.withColumn("score", scored("text"))
