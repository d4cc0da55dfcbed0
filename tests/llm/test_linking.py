"""Groups of similar items without listing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from loadledger.llm import linking
from loadledger.llm.linking import bucket_links, exact_groups
from loadledger.llm.near_dedup import similar_sets


def _groups(n, pairs):
    group = list(range(n))
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("matrix", [512, 10])
def test_links_of_large_buckets_are_few_and_connect_the_same(monkeypatch, matrix):
    monkeypatch.setattr(linking, "_MATRIX", matrix)
    rng = np.random.default_rng(2)
    buckets = np.sort(np.append(rng.integers(0, 40, 150), np.full(400, 50)))
    values = rng.integers(0, 5000, len(buckets))
    values[-300:] = rng.integers(0, 900, 300)  # many that are alike

    def near(a, b):
        return np.abs(values[a] - values[b]) <= 20

    pairs = [(a, b) for b in range(len(buckets)) for a in range(b) if buckets[a] == buckets[b] and near(a, b)]
    links = list(zip(*bucket_links(buckets, near), strict=True))
    assert _groups(len(buckets), links) == _groups(len(buckets), pairs)
    assert len(links) < min(len(pairs), 9 * len(buckets))


def test_groups_cut_into_blocks_are_whole(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NUMBERS", 200)
    rows = [(1, i, list(range(i, i + 20))) for i in range(0, 120, 2)] + [(1, 500 + i, list(range(1000 * i, 1000 * i + 20))) for i in range(1, 9)]
    items = spark.createDataFrame(rows, "label long, node long, numbers array<long>")
    found = exact_groups(items, lambda numbers, starts: similar_sets(numbers, starts, 80)).collect()
    assert {r.node for r in found} == set(range(0, 120, 2)) and len({r.label for r in found}) == 1
