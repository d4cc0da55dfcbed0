"""Token counts and byte-level BPE against the libraries that own the vocabularies."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from loadledger.llm.byte_bpe import PairRanks, decode, encode, encode_in_step, encode_pretokens, load_ranks
from loadledger.llm.pretokens import PATTERN, split
from loadledger.llm.token_counts import count_tokens

from .corpus import documents, frame


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_encoding_matches_the_library_and_round_trips(spark, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    rows = [*documents(), (5001, "a <|endoftext|> b"), (5002, "it's they'LL we've 'tis")]
    for r in decode(encode(frame(spark, rows), path), path).select("text", "ids", "decoded").collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_long_pretokens_merge_as_in_the_library(folder):
    ranks = load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    sizes = [1, 2, 7, 7, 8, 9, 60, 5000]
    pieces = ["".join(rng.choices(letters, k=size)) for size in sizes * 20 for letters in ("ab", "aaaab", "thesingrao")]
    together = encode_pretokens([p.encode() for p in pieces], ranks)
    assert together == [library.encode_ordinary(p) for p in pieces]
    assert encode_pretokens([pieces[-1].encode()], ranks) == together[-1:]


def test_a_merge_that_opens_a_lower_rank_is_followed_first():
    # Made-up ranks: "ab" + "a" may merge earlier than the next "ab".
    ranks = {b"a": 0, b"b": 1, b"aba": 2, b"ab": 3}
    assert encode_pretokens([b"abab", b"b", b"abb"], ranks) == [[2, 1], [1], [3, 1]]


def test_short_pretokens_in_step_get_the_tokens_of_the_queue(folder):
    ranks = load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    pair_ranks, rng = PairRanks(ranks), random.Random(5)
    for size in (1, 2, 7, 32):
        pieces = [bytes(rng.choice(b" aeinrst\xc3\xa9\n=0") for _ in range(size)) for _ in range(300)]
        expected = [np.array(ids, dtype=np.int32).tobytes() for ids in encode_pretokens(pieces, ranks)]
        found = encode_in_step(pieces, pair_ranks)
        assert all(a == b for piece, a, b in zip(pieces, found, expected) if piece not in ranks)


def test_a_lower_rank_opened_in_step_is_followed_first():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"d": 3, b"bc": 6, b"abc": 4, b"cd": 7, b"abcd": 9}
    expected = [np.array(ids, dtype=np.int32).tobytes() for ids in encode_pretokens([b"abcda", b"cdabc"], ranks)]
    assert encode_in_step([b"abcda", b"cdabc"], PairRanks(ranks)) == expected


def test_both_split_patterns_agree():
    rng = random.Random(2)
    signs = "aZé9½² \t\n\r\x0b\x1c\x1f\x85\xa0'’s'tre._-!$ɏªÿ×÷"
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 12)))
        pieces = split(text)
        assert "".join(pieces) == text
        assert [p for p in split(text + "一")][: len(pieces) - 1] == pieces[: len(pieces) - 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_the_library(spark, folder, name):
    library = Tokenizer.from_file(f"{folder}/{name}")
    library.no_truncation()
    library.no_padding()
    rows = [*documents(), (5001, "a <|endoftext|> b<|endoftext|>"), (5002, "<|endoftext|"), (5003, " <|endoftext|>  \n")]
    for r in count_tokens(frame(spark, rows), f"{folder}/{name}").select("text", "n_tokens").collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_empty_table(spark, folder):
    assert count_tokens(frame(spark, []), f"{folder}/byte_bpe_50k.json").count() == 0
    assert encode(frame(spark, []), f"{folder}/byte_bpe_50k.tiktoken").count() == 0
