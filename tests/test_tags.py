"""The tag rule on hand-worked texts, one rule per group."""

from __future__ import annotations

import pytest

from loadledger.functions.tags import comments_of, tag_of, workload_of

# (text, expected tag, "" meaning no tag).  Texts are made up for the test.
VECTORS = [
    ("SELECT /* WORKLOAD_NAME=shop.cart */ 1", "shop.cart"),
    ("/*WORKLOAD_NAME=a*/", "a"),
    ("SELECT 1 -- WORKLOAD_NAME=a", ""),
    ("/* WORKLOAD_NAME=a", ""),
    ("/*\nWORKLOAD_NAME=a */", ""),
    ("/*\rWORKLOAD_NAME=a */", ""),
    ("/* WORKLOAD_NAME=a */", "a"),
    ("/* x\n/* WORKLOAD_NAME=a */", "a"),
    ("/* /* x */ WORKLOAD_NAME=a */", ""),
    ("SELECT '/* WORKLOAD_NAME=a */'", "a"),
    ("/*+ WORKLOAD_NAME=a */", "a"),
    ("x\u0000/* WORKLOAD_NAME=a */", ""),
    ("", ""),
    ("SELECT 1", ""),
    ("/* x */ SELECT /* WORKLOAD_NAME=b */", "b"),
    ("/* WORKLOAD_NAME=a */ /* WORKLOAD_NAME=b */", "a"),
    ("/* WORKLOAD_NAME=a WORKLOAD_NAME=b */", "a"),
    ("/* WORKLOAD_NAME= WORKLOAD_NAME=b */", "b"),
    ("/* x */ WORKLOAD_NAME=a /* y */", ""),
    ("/* WORKLOAD_NAME='a' */", ""),
    ("/* workload_name=a */", ""),
    ("/* WORKLOAD_NAME = a */", ""),
    ("/* MY_WORKLOAD_NAME=a */", "a"),
    ("/* WORKLOAD_NAME=a@b */", "a"),
    ("/* WORKLOAD_NAME=a=b;c */", "a"),
    ("/* WORKLOAD_NAME=A-b_c:d.e/f\\g */", "A-b_c:d.e/f\\g"),
    ("/* WORKLOAD_NAME=café */", "caf"),
    ("/* WORKLOAD_NAME=__OVERFLOW__ */", "__OVERFLOW__"),
    ("/*/ WORKLOAD_NAME=a */", "a"),
    ("/* a */ x /* WORKLOAD_NAME=b \n */ /* WORKLOAD_NAME=c */", "c"),
    ("/* unclosed /* WORKLOAD_NAME=a */", "a"),
]


@pytest.fixture(scope="module")
def tag_table(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(VECTORS)], "i int, t string")
    rows = df.select("i", tag_of("t").alias("tag"), workload_of("t").alias("w")).collect()
    return {r.i: (r.tag, r.w) for r in rows}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_tag_vector(tag_table, i):
    text, expected = VECTORS[i]
    tag, workload = tag_table[i]
    assert (tag or "") == expected, repr(text)
    assert workload == (expected or "__UNSPECIFIED__")


def test_null_text_has_no_tag_and_no_comments(spark):
    row = spark.createDataFrame([(None,)], "t string").select(
        tag_of("t").alias("tag"), workload_of("t").alias("w"), comments_of("t").alias("c")
    ).first()
    assert row.tag is None and row.w == "__UNSPECIFIED__" and row.c is None


def test_comments_left_to_right(spark):
    text = "/* a */ x /* b\n /* c */ /* d"
    row = spark.createDataFrame([(text,)], "t string").select(comments_of("t").alias("c")).first()
    assert row.c == ["/* a */", "/* c */"]


def test_thousands_of_unclosed_openers_are_linear(spark):
    text = "/* " * 20000 + "\n/* WORKLOAD_NAME=deep */"
    row = spark.createDataFrame([(text,)], "t string").select(tag_of("t").alias("tag")).first()
    assert row.tag == "deep"


def test_tags_match_a_sequential_model(spark):
    """Random texts against a plain scan that follows the rule step by step."""
    import random
    import re

    rng = random.Random(7)
    atoms = ["/*", "*/", " ", "\n", "\r", "x", "WORKLOAD_NAME=", "ab", "@", "\u0000", "é", "-", "'"]
    texts = ["".join(rng.choice(atoms) for _ in range(rng.randint(0, 14))) for _ in range(3000)]

    def model(text: str) -> str:
        text = text.split("\u0000", 1)[0]
        i = 0
        while True:
            j = text.find("/*", i)
            if j < 0:
                return ""
            line_end = min([p for p in (text.find("\n", j), text.find("\r", j)) if p >= 0] or [len(text)])
            k = text.find("*/", j + 2)
            if k < 0 or k >= line_end:
                i = line_end
                continue
            comment = text[j : k + 2]
            m = re.search(r"WORKLOAD_NAME=([A-Za-z0-9_:./\\-]+)", comment)
            if m:
                return m.group(1)
            i = k + 2

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.tag or "" for r in df.select("i", tag_of("t").alias("tag")).collect()}
    bad = [(texts[i], got[i], model(texts[i])) for i in range(len(texts)) if got[i] != model(texts[i])]
    assert not bad, bad[:5]
