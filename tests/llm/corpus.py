"""Made-up documents for the corpus tests: repeated, edited, null, empty, odd and long texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu vas per ion the of and sel dor qui zen bra".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = prose(rng, 1) + "x"
    return " ".join(words)


def documents(seed: int = 3) -> list[tuple]:
    """(doc_id, text) rows; ids are neither dense nor in order of the copies."""
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (60, 80, 40, 200, 25)]
    texts: list[str | None] = [None, None, "", "   ", "one", "ONE", "one two", "a\x00b c\td\n\ne", "Ünï códe → 数字 ½ Ⅷ ١٢ 😀", "!!! ... ???"]
    texts += base + [base[0], base[0], base[1].upper(), base[3]]
    texts += [edited(rng, b, k) for b in base for k in (1, 2, 3, 5)]
    texts += [prose(rng, 5000), "x" * 20000, "word " * 3000, "  spaced   out \r\n text \x1c\x85\xa0 end  "]
    texts += [prose(rng, 30) for _ in range(20)]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def frame(spark: SparkSession, rows: list[tuple], extra: bool = True) -> DataFrame:
    """Rows as a table; the extra columns carry names that operators use inside."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:
        for name in ("node", "key", "label", "ids", "n_tokens", "digest"):
            docs = docs.selectExpr("*", f"'{name}' as {name}")
    return docs
