"""All stages of the corpus pipeline in turn, on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

from .corpus import edited, prose


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    texts = {n: prose(rng, 120) for n in range(30)}
    junk = {n: " ".join("".join(rng.choices("#$|01{}=", k=6)) for _ in range(90)) for n in range(100, 130)}
    passage = prose(rng, 30)
    texts |= {40: edited(rng, texts[0], 2), 41: f"{prose(rng, 60)} {passage} {prose(rng, 60)}", 42: f"{texts[1]}\n{prose(rng, 50)}", 43: None, 44: ""}
    docs = spark.createDataFrame([(n, t, "aa", "s", n * 2, "keep") for n, t in (texts | junk).items()], "doc_id long, text string, lang string, source string, score long, n_removed string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n < 100)) for n in (texts | junk)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.materialize_table(stage(spark, docs, str(tmp_path)), name)
        if name != "encode":
            assert docs.columns == before.columns
            assert all(r.score == 2 * r.doc_id and r.n_removed == "keep" for r in docs.collect())
        kept = {r.doc_id for r in docs.collect()}
        expected = set(texts) if name == "quality" else expected - {"line_dedup": {40}, "decontaminate": {41}}.get(name, set())
        assert kept - {43, 44} == expected - {43, 44}, name
        if name == "line_dedup":
            assert docs.filter("doc_id = 42").first().text == texts[42].split("\n")[1]
    rows = {r.doc_id: r for r in docs.collect()}
    assert all(r.round_trip and len(r.ids) == r.n_tokens for r in rows.values()) and rows[5].n_tokens > 100
