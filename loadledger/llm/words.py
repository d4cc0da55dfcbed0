"""Words of a text as 64-bit hashes, computed on its UTF-8 bytes with numpy.

Word rules whose separators are all ASCII give the same words on bytes as on
characters, so no text is decoded or split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_SLICE = 1 << 19  # bytes hashed at once, so that a long text needs no more memory than a short one


def _table(separators: list[int], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and the value each byte contributes."""
    inside = np.ones(256, dtype=bool)
    inside[separators] = False
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    return inside, values


#: Words end at blanks and ASCII control white space; A-Z count as a-z.
BLANK_SEPARATED = _table([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and any non-ASCII characters; A-Z count as a-z.
ALPHANUMERIC = _table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slices(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into slices that end between words."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(lo + _SLICE, n)
        while hi < n and inside[data[hi - 1]] and inside[data[hi]]:
            more = np.flatnonzero(~inside[data[hi : hi + _SLICE]])
            hi = hi + int(more[0]) if len(more) else min(hi + _SLICE, n)
        yield lo, hi
        lo = hi


_powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(1023, _BASE)]), dtype=np.uint64)


def word_hashes(text: str | bytes | None, rule: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One hash per word, in text order; none for a null or empty text."""
    return located_words(text, rule)[0]


def located_words(text: str | bytes | None, rule: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the byte at which it starts."""
    global _powers
    if not text:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text, dtype=np.uint8)
    inside, values = rule
    hashes, starts = [], []
    for lo, hi in _slices(data, inside):
        part = data[lo:hi]
        is_word = inside[part]
        flags = np.zeros(len(part) + 2, dtype=np.int8)
        flags[1:-1] = is_word
        edges = np.flatnonzero(np.diff(flags))
        lengths = edges[1::2] - edges[::2]
        if not len(lengths):
            continue
        first = np.cumsum(lengths) - lengths
        letters = part[is_word]
        within = np.arange(len(letters)) - np.repeat(first, lengths)
        if (longest := int(lengths.max())) > len(_powers):
            _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * longest, _BASE)]), dtype=np.uint64)
        hashes.append(mix(np.add.reduceat(values[letters] * _powers[within], first)))
        starts.append(edges[::2] + lo)
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order, by one sort; ``np.unique`` builds
    a hash table first, which takes several times as long for mostly different numbers."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.  A text of fewer
    words is one shingle, its whole sequence; one without words has none."""
    if not len(words):
        return words
    run = min(size, len(words))
    n = len(words) - run + 1
    total = np.full(n, run, dtype=np.uint64)
    for i in range(run):
        total = mix(total * _BASE + words[i : i + n])
    return sorted_distinct(total)
