"""Exact and near deduplication against brute-force comparisons."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict

import pytest

from loadledger.llm.exact_dedup import deduplicate
from loadledger.llm.frames import connected_components
from loadledger.llm.near_dedup import near_duplicates

from .corpus import documents, edited, frame, prose


def test_equal_texts_keep_the_largest_id(spark):
    rows = documents()
    got = {r.doc_id: r for r in deduplicate(frame(spark, rows), f"digests_{uuid.uuid4().hex}", buckets=4).collect()}
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    assert len(got) == len(rows)
    for i, text in rows:
        same = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), digest)


def test_later_deliveries_are_held_against_the_index(spark):
    table = f"digests_{uuid.uuid4().hex}"
    deduplicate(frame(spark, [(1, "a"), (2, "b")]), table, buckets=4)
    second = frame(spark, [(3, "a"), (4, "c"), (5, "c"), (2, "b")])
    expected = {(3, 1, False), (4, 5, False), (5, 5, True), (2, 2, True)}
    for _ in range(2):  # a repeated delivery changes nothing
        got = deduplicate(second, table, buckets=4).collect()
        assert {(r.doc_id, r.keep_id, r.kept) for r in got} == expected
    assert spark.table(table).count() == 3


def _shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _expected(rows, k, percent=80):
    sets = {i: _shingles(t, k) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_all_pairs(spark, k):
    rows = documents()
    assert {tuple(r) for r in near_duplicates(frame(spark, rows), words=k).collect()} == _expected(rows, k)


def test_groups_held_together_by_a_late_original(spark):
    """Edited copies that resemble the original more than each other."""
    import random

    rng = random.Random(5)
    original = prose(rng, 120)
    rows = [(i, edited(rng, original, 6)) for i in range(60)] + [(99, original)]
    assert {tuple(r) for r in near_duplicates(frame(spark, rows), words=2).collect()} == _expected(rows, 2)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert near_duplicates(docs).count() == 0
    assert deduplicate(docs, f"digests_{uuid.uuid4().hex}", buckets=4).count() == 0


def test_null_ids_are_kept(spark):
    docs = frame(spark, [(None, "some words here"), (4, "some words here"), (None, None)])
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(None, 4), (4, 4), (None, None)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (3, 3), (1, 2), (2, 1)], "a long, b long")
    groups = defaultdict(set)
    for r in connected_components(edges).collect():
        groups[r.label].add(r.node)
    assert sorted(map(sorted, groups.values())) == sorted([[1, 2], [7, *range(200, 260)], [*range(100, 161)]])
