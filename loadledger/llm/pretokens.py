"""Pre-tokens of byte-level BPE vocabularies: contractions, words and numbers
with the blank before them, runs of other signs, and white space."""

from __future__ import annotations

import re

import regex

# The split pattern published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_any_text = regex.compile(PATTERN).findall

# The same rule for texts below U+0250, with its character classes spelled out,
# which runs twice as fast.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBERS = "0-9²³¹¼½¾"
_SPACES = "\t-\r \x85\xa0"
_latin_text = re.compile(
    rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_NUMBERS}]+"
    rf"| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
).findall
_beyond_latin = re.compile("[^\u0000-ɏ]").search


def split(text: str) -> list[str]:
    """The pre-tokens of a text, in order; joined they give the text."""
    return _any_text(text) if _beyond_latin(text) else _latin_text(text)
