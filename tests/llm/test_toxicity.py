"""Toxicity scores: chances against exact fractions, held-out accuracy, odd rows.

The insults are invented syllables.
"""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from loadledger.llm import toxicity

from .corpus import documents, frame, prose


@pytest.mark.parametrize(("toxic", "clean", "share"), [(3, 4, 0.25), (1, 0, 0.5), (40, 60, 0.125), (700, 1700, 0.125)])
def test_chance_of_a_meaningless_entry(toxic, clean, share):
    n, p = toxic + clean, Fraction(share)
    exact = sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(toxic, n + 1))
    assert toxicity._chance(toxic, clean, share) == pytest.approx(float(exact), rel=1e-6)


def test_disguised_insults_are_found_in_new_texts(spark):
    rng = random.Random(9)
    rows = []
    for n in range(600):
        words = prose(rng, 40).split()
        if n % 3 == 0:
            words[rng.randrange(40)] = rng.choice(["grunzvark", "blorfwit"] if n < 500 else ["gr0nzv4rk".replace("0", "u"), "BLORFWIT"])
        rows.append((n, " ".join(words)))
    docs, labels = frame(spark, rows), spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(500)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert sum((scores[n] >= 0.5) == (n % 3 == 0) for n in range(500, 600)) >= 97


def test_nothing_to_learn_from(spark):
    docs = frame(spark, documents())
    lexicon = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score(docs, lexicon).collect())
    assert toxicity.score(frame(spark, []), lexicon).collect() == []
