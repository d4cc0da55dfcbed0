"""Repeated passages against a scan of all 100-byte strings."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa

from loadledger.llm import repeats
from loadledger.llm.repeats import remove_repeats
from loadledger.session import checkpoint_root

from .corpus import documents, frame, prose


def _expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(part)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_repeats_match_a_scan(spark):
    rng = random.Random(9)
    shared = [prose(rng, n) for n in (14, 16, 18, 60)]
    docs = documents()
    for n in range(24):
        docs.append((5000 + n, f"{prose(rng, rng.randint(0, 9))}{'é' * (n % 3)} {shared[n % 4]}{'.' * (n % 5)} {prose(rng, rng.randint(0, 9))}"))
    docs += [(6000, "ab" * 300), (6001, shared[3][:99]), (6002, shared[3][:100]), (6003, shared[3] * 3)]
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(frame(spark, docs)).collect()}
    assert got == _expected(docs)


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).count() == 0


def _near_copies(rng, n):
    """Made-up texts that differ from each other in some words."""
    words = prose(rng, 60).split()
    return [(i, " ".join(w if rng.random() > 0.03 else f"{w}{rng.randrange(99)}" for w in words)) for i in range(n)]


def test_anchors_in_many_different_runs(spark, monkeypatch):
    rng = random.Random(3)
    docs = _near_copies(rng, 60) + [(100, "ab" * 300), (101, "xab" + "ab" * 120)]
    monkeypatch.setattr(repeats, "CROWD", 4)
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(frame(spark, docs)).collect()}
    assert got == _expected(docs)


def test_a_row_given_twice_repeats_nothing(spark):
    rng = random.Random(4)
    docs = _near_copies(rng, 12)
    got = [(r.doc_id, (r.n_bytes, len(r.spans), bytes(r.kept))) for r in remove_repeats(frame(spark, docs + docs)).collect()]
    assert sorted(got) == sorted(2 * list(_expected(docs).items()))


def test_near_copies_store_less_than_their_text(spark):
    def stored():
        return {path: path.stat().st_size for path in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet") if path.is_file()}

    docs, before = _near_copies(random.Random(5), 1500), stored()
    assert remove_repeats(frame(spark, docs)).count() == len(docs)
    assert sum(size for path, size in stored().items() if path not in before) < sum(len(text) for _, text in docs)


def test_runs_do_not_depend_on_the_texts_before():
    rng = random.Random(6)
    text, other = prose(rng, 40_000), prose(rng, 50)

    def runs(*texts):
        found = [np.concatenate(column) for column in zip(*repeats._anchored(*repeats._texts(pa.array(texts))), strict=True)]
        return [column[found[0] == len(texts) - 1].tolist() for column in found[1:]]

    assert runs(text) == runs(other, text)
