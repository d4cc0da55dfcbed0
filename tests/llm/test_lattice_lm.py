"""The subword language model against listing all segmentations, and its counts against plain ones."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm import lattice_lm

from .corpus import documents, frame

PIECES = {b" a": 0.2, b" ": 0.1, b"a": 0.15, b"b": 0.15, b"ab": 0.1, b"ba": 0.1, b"aba": 0.1, b" ab": 0.1}


def segmentations(text):
    if not text:
        yield []
    for piece in PIECES:
        if text.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(text[len(piece) :]))


def chance(path):
    return math.prod(PIECES[p] for p in path)


def test_all_segmentations_are_summed():
    words = ["a", "ab", "aba", "abab", "b", "bb", "aabba", "abaabab"]
    lattice = lattice_lm.Lattice(list(PIECES), np.log(list(PIECES.values())))
    paths = [list(segmentations(f" {w}".encode())) for w in words]
    totals = [sum(map(chance, p)) for p in paths]
    assert np.allclose(np.exp(lattice.log_probability(pa.array(words))), totals)
    expected = Counter()
    for found, total in zip(paths, totals, strict=True):
        for path in found:
            for piece in path:
                expected[piece] += chance(path) / total
    assert np.allclose(lattice.expected_pieces(pa.array(words)), [expected[p] for p in PIECES])


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("frequent", [lattice_lm.FREQUENT_SHARE, 0.02, 2.0])
def test_counts_and_base_score(spark, vocabulary, monkeypatch, frequent):
    """Equal results whether words are looked up in tasks, by a join, or in part by each."""
    monkeypatch.setattr(lattice_lm, "FREQUENT_SHARE", frequent)
    rows = documents()
    train = [r for r in rows if r[0] % 3]
    model = lattice_lm.train(frame(spark, train), vocabulary)
    got = {r["doc_id"]: r for r in lattice_lm.score(frame(spark, rows), model).collect()}
    counts = Counter(w for _, text in train for w in words(text))
    tokens, distinct = counts.total() + len(train), len(counts) + 1
    assert model.tokens == tokens and len(got) == len(rows)
    for doc_id, text in rows:
        found, row = words(text), got[doc_id]
        base = sum(math.log10((c + 1) / (tokens + distinct + 1)) for c in [*(counts[w] for w in found), len(train)])
        assert (row["n_tokens"], row["n_known"]) == (len(found) + 1, sum(counts[w] > 0 for w in found) + 1)
        assert row["base_score"] == pytest.approx(base)
        assert -math.inf < row["score"] < 0


def test_likely_words_score_higher(spark, vocabulary):
    rng = random.Random(2)
    text = " ".join(rng.choices(["the", "house", "stands", "near", "water"], k=400))
    model = lattice_lm.train(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary)
    tests = [(1, "the house stands"), (2, "the horse stands"), (3, "the hxqzj stands"), (4, None), (4, None)]
    got = sorted((r["doc_id"], r["score"]) for r in lattice_lm.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect())
    known, near, odd, empty, again = (s for _, s in got)
    assert empty == again > known > near > odd


def test_empty_tables(spark, vocabulary):
    none = frame(spark, [])
    model = lattice_lm.train(none, vocabulary)
    assert lattice_lm.score(none, model).collect() == []
    (row,) = lattice_lm.score(frame(spark, [(None, "a b")]), model).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0) and row["score"] < 0
