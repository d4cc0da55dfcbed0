"""Benchmark passages and repeated lines against brute-force searches."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from loadledger.llm.decontaminate import find_passages
from loadledger.llm.words import BLANK_SEPARATED, word_hashes

from .corpus import documents, frame, prose


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, window):
    out = set()
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            size = min(window, len(item))
            for i in range(len(item) - size + 1) if item else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[i : i + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item_id))
        out.add((doc_id, len(words), len(hit), tuple(sorted(found))))
    return out


def test_passages_match_a_scan(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, n)) for i, n in enumerate((40, 12, 10, 9, 3, 1, 25))] + [(7, None), (8, ""), (9, "..."), (10, "the the the the the the the the the the the")]
    docs = documents()
    for n, (_, item) in enumerate(items[:7]):
        words = item.split()
        docs += [
            (2000 + n, f"{prose(rng, 20)}, {item.upper()}! {prose(rng, 5)} {item}"),
            (3000 + n, f"{prose(rng, 8)} {' '.join(words[: len(words) // 2])} {prose(rng, 1)} {' '.join(words[len(words) // 2 :])}"),
        ]
    docs.append((4000, "The " * 30))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = find_passages(frame(spark, docs), table).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.phrase_items))) for r in got} == _expected(docs, items, 10)


def test_near_matches_allow_inserted_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [(1, f"so {item} end"), (2, item.replace("zeta", "zeta oh my")), (3, "alpha beta gamma delta and then nothing else of it at all")]
    got = find_passages(frame(spark, docs), spark.createDataFrame([("x", item)], "item_id string, text string"), slack=2).collect()
    assert {(r.doc_id, *r.phrase_items, *(f"near {i}" for i in r.near_items)) for r in got} == {(1, "x"), (2, "near x"), (3,)}


@pytest.mark.parametrize("slack", [1, 2])
def test_near_matches_with_swapped_words_match_a_scan(spark, slack):
    rng = random.Random(12)
    items = [(str(n), prose(rng, size).split()) for n, size in enumerate((10, 10, 14, 6))]
    docs = []
    for _, item in items:
        for before in range(8):
            for at in range(0, len(item) - 2, 2):
                words = list(item)
                words[at], words[at + 1 + before % 2] = words[at + 1 + before % 2], words[at]
                docs.append((len(docs), [*prose(rng, before).split(), *words, "end"]))

    def near(words, item):
        size = min(10, len(item))
        placed = [[item[j] in words[max(0, s + j - slack) : max(0, s + j + slack + 1)] for j in range(len(item))] for s in range(-len(item), len(words))]
        return any(all(p[i : i + size]) for p in placed for i in range(len(item) - size + 1))

    table = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id string, text string")
    got = find_passages(frame(spark, [(i, " ".join(words)) for i, words in docs]), table, slack=slack).collect()
    expected = {(i, name) for i, words in docs for name, item in items if near(words, item)}
    assert {(r.doc_id, name) for r in got for name in r.near_items + r.phrase_items} == expected
    assert len(expected) >= len(docs) / 2


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_hit) for r in find_passages(frame(spark, [(1, "a b"), (2, None)]), none).collect()} == {(1, 2, 0), (2, 0, 0)}
    assert find_passages(frame(spark, []), none).count() == 0


def _changed(rng, words, edits):
    """Words replaced, inserted and deleted at even distances, so that no long run stays whole."""
    out = list(words)
    for n in reversed(range(edits)):
        at = (2 * n + 1) * len(words) // (2 * edits)
        out[at : at + rng.randint(0, 1)] = [prose(rng, 1) + "q"] * rng.randint(0, 1)
    return out


def test_splitting_a_long_text_takes_little_memory():
    text = "some words of a text " * 200_000
    tracemalloc.start()
    assert len(word_hashes(text, BLANK_SEPARATED)) == 1_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(text)
