"""The quality classifier: held-out accuracy, odd rows, and its threshold in the pipeline."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from loadledger.llm import quality
from loadledger.llm.queries import document_quality

from .corpus import documents, frame, prose


def test_the_pipeline_keeps_what_the_classifier_calls_good(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda docs, labels: None)
    monkeypatch.setattr(quality, "score", lambda docs, model: docs.selectExpr("*", "doc_id / 100D as score"))
    docs = frame(spark, [(n, "some text") for n in range(0, 101, 5)], extra=False)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    good = {r.doc_id for r in document_quality(spark, str(tmp_path)).collect() if r.predicted}
    assert {r.doc_id for r in corpus_pipeline.good_quality(spark, docs, str(tmp_path)).collect()} == good
    assert 0 < len(good) < 21


def test_junk_is_told_from_prose(spark):
    rng = random.Random(4)
    rows = [(n, prose(rng, rng.randint(30, 300)) if n % 2 else " ".join("".join(rng.choices("#$|0123{}=<>AX", k=6)) for _ in range(99))) for n in range(240)]
    rows[0] = (0, "$$ ## || " * 40_000)  # long documents are learned from like others
    docs, labels = frame(spark, rows), spark.createDataFrame([(n, n % 2) for n in range(160)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert sum((scores[n] >= 0.5) == (n % 2 == 1) for n in range(160, 240)) >= 78


def test_without_labels_nothing_is_rejected(spark):
    docs = frame(spark, documents())
    model = quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, model).collect()} == {1.0}
    assert quality.score(frame(spark, []), model).collect() == []


def test_every_labelled_document_is_learned_from(spark):
    texts = ["#" * 40 if n % 2 else "a" * 40 for n in range(7000)]
    docs, labels = frame(spark, list(enumerate(texts)), extra=False), spark.range(7000).selectExpr("id as doc_id", "id % 2 as quality")
    model = quality.train(docs, labels)
    np.testing.assert_allclose(model.mean, quality.passage_features(texts[:2])[0].mean(axis=0), atol=1e-3)
    assert np.count_nonzero(model.mean == 0.5) == 2  # exactly half of all texts have each of the two pairs of characters
