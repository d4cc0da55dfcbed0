"""The sorted-array search used by the epoch and read-point lookups,
checked against Python's bisect on arrays of varied sizes."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from loadledger.functions.search import entry_at_or_before, search_steps, sorted_entries


def test_entry_at_or_before_matches_bisect(spark):
    rng = random.Random(7)
    entries = []
    probes = []
    # Groups of 1 to 70 keys, with gaps; probes fall below, on, between and
    # above the keys of their group.
    for g, size in enumerate([1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70]):
        keys = sorted(rng.sample(range(0, 10 * size + 5), size))
        entries += [(g, k, f"e{g}-{k}") for k in keys]
        probes += [(g, v) for v in {keys[0] - 1, keys[-1], keys[-1] + 3, *keys, *(k + 1 for k in keys)}]
    built = (
        spark.createDataFrame(entries, "g int, key long, tag string")
        .groupBy("g")
        .agg(sorted_entries(F.struct("key", "tag")).alias("_entries"))
        .withColumn("_steps", search_steps("_entries"))
    )
    got = (
        spark.createDataFrame(probes, "g int, v long")
        .join(built, on="g")
        .select("g", "v", entry_at_or_before("_entries", "key", F.col("v"), "_steps")["tag"].alias("tag"))
        .collect()
    )
    by_group: dict[int, list[int]] = {}
    for g, k, _ in entries:
        by_group.setdefault(g, []).append(k)
    expected = set()
    for g, v in probes:
        keys = by_group[g]
        i = bisect.bisect_right(keys, v)
        expected.add((g, v, f"e{g}-{keys[i - 1]}" if i > 0 else None))
    assert {(r.g, r.v, r.tag) for r in got} == expected
    assert len(got) == len(probes)
