"""Words of many texts at once, as Arrow arrays.

Works for word rules whose separators are all ASCII: bytes are translated in
place, then Arrow splits at blanks, so no text becomes a Python string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _translation(separators: list[int]) -> np.ndarray:
    table = _LOWER.copy()
    table[separators] = 0x20
    return table


#: Words end at blanks and ASCII control white space; A-Z count as a-z.
BLANK_SEPARATED = _translation([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and any non-ASCII characters; A-Z count as a-z.
LETTERS = _translation([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def split_words(texts: pa.Array, rule: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and for each the number of its text.
    Null and empty texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return pa.array([], pa.large_string()), np.empty(0, np.int64)
    data = pa.py_buffer(rule[np.frombuffer(data, np.uint8)])
    lists = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, data, offset=texts.offset))
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), rows.filter(filled).to_numpy()


def sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Values added up by row number."""
    return np.bincount(rows, weights=values, minlength=n)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the keys, the last one first in rank, and where each
    run of equal keys starts in that order."""
    order = np.lexsort(keys)
    change = np.zeros(len(order), dtype=bool)
    change[:1] = True
    for key in keys:
        change[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(change)
