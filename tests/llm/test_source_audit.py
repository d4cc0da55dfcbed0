"""The audit of sources against sums over all terms, without runs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadledger.llm import source_audit

from .corpus import prose


def by_definition(rows):
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        holding[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, terms in holding.items():
        kept = [t for t, n in terms.items() if n >= 10]
        columns = {source: [c[t] for t in kept] for (of, source), c in counts.items() if of == lang}
        whole = [sum(c) for c in zip(*columns.values(), strict=True)]

        def share(column, n=len(kept)):
            return [1 + 10**9 * (c + 2) // (sum(column) + 2 * n) for c in column]

        overall = share(whole)
        for source, column in columns.items():
            mine = share(column)
            pairs = [(-sum(map(apart, mine, share(c))), other) for other, c in columns.items() if other != source]
            telling = [(-apart(p, q), t) for t, n, p, q in zip(kept, column, mine, overall, strict=True) if n and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(telling)[:10])):
                yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1))


def audited(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "'x' as term", "1 as n")
    return sorted(map(tuple, source_audit.audit(docs).select("lang", "source", "part", "item", "value", "rank").collect()))


@pytest.mark.parametrize("cells", [source_audit.BLOCK_CELLS, 40])
def test_same_as_all_terms(spark, monkeypatch, cells):
    """Also where the vocabulary is compared in many blocks."""
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
    rng = random.Random(8)
    rows = [(prose(rng, rng.randint(0, 60)), rng.choice(["aa", "bb", None]), rng.choice(["s", "s", "t", "ü", None])) for _ in range(150)]
    rows += [("Éa x1Éa", "aa", "t")] * 12 + [("only here", "aa", "lone"), (None, "cc", "s"), ("", "cc", "t"), (None, None, None)]
    assert audited(spark, rows) == sorted(by_definition(rows))


def test_no_documents(spark):
    assert audited(spark, []) == []


def test_shares_of_large_counts_stay_exact():
    counts, total, terms = [0, 7, 10**14], 3 * 10**14, 10**6
    expected = [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]
    assert source_audit.shares(np.array(counts), total, terms).tolist() == expected
