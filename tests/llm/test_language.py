"""Language identification: rare languages, texts without letters, and nothing to learn from."""

from __future__ import annotations

import base64
import random

from loadledger.llm.language import identify, train

from .corpus import prose


def test_a_rare_language_is_learned_from_a_large_table(spark, tmp_path):
    path = tmp_path / "letters.tiktoken"
    path.write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    rng = random.Random(3)
    rows = [(n, prose(rng, 12), "common") for n in range(3000)] + [(5000 + n, "жук щука хвощ юг", "rare") for n in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs, str(path), max_rows=60)
    assert model.languages == ["common", "rare"]
    assert {r.lang_pred for r in identify(docs.filter("lang = 'rare'"), model).collect()} == {"rare"}
    odd = [(1, "½ ² ① ١٢ 7_7 !"), (2, None), (3, ""), (4, "жук")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "rare"
    empty = train(docs.limit(0), str(path))
    assert identify(docs.limit(0), empty).collect() == []
    assert {r.lang_pred for r in identify(docs.filter("lang = 'rare'"), empty).collect()} == {"und"}
