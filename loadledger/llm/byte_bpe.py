"""Byte-level BPE encoding and decoding with a public rank file.

Pre-tokens are merged lowest rank first.  Short ones, which most are, take their merges
in step: those of equal length form the rows of an array, and each step merges
the leftmost pair of lowest rank in every row.

Long ones go through a rank queue: each merge rank
has a bucket of positions, and a two-level bitmap over the ranks finds the next
non-empty bucket by its lowest set bit.  Positions form a linked list; entries
that a neighbouring merge has made stale are skipped when they come up.  A
merge therefore costs the same in a pre-token of a million bytes as in a short
one, where rescanning all pairs would take quadratic time.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import prepare_workers
from .pretokens import split

#: Encoded pre-tokens that a Python worker remembers before it starts afresh.
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 250  # what an entry takes besides its text and ids
#: Characters of new pre-tokens that share one queue; a longer pre-token has its own.
TOGETHER_BYTES = 100_000
#: Pre-tokens up to this long are merged in step with others of their length.
SHORT_BYTES = 32
_WORD_BITS = 256  # ranks in one word of the bitmap
_NEVER = np.iinfo(np.int32).max  # rank of two tokens that don't merge


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class RankQueue:
    """Positions waiting to be merged, in one bucket for each rank."""

    def __init__(self) -> None:
        self.summary = 0
        self.words: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
            return
        self.buckets[rank] = [position]
        word, bit = divmod(rank, _WORD_BITS)
        self.words[word] = self.words.get(word, 0) | 1 << bit
        self.summary |= 1 << word

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank that has positions, and these, leftmost last."""
        if not self.summary:
            return None
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        self.words[word] = bits ^ low
        if bits == low:
            self.summary ^= 1 << word
        rank = word * _WORD_BITS + low.bit_length() - 1
        return rank, sorted(self.buckets.pop(rank), reverse=True)


def encode_pretokens(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Ids of the tokens of each pre-token.

    All share one queue: merges in one pre-token don't affect the others, so each
    still sees its own lowest rank first, and a bucket serves many at once.
    """
    data = b"".join(pieces)
    n = len(data)
    starts = list(accumulate(map(len, pieces), initial=0))
    edge = bytearray(n + 1)  # 1 where a pre-token starts or the last one ends
    for start in starts:
        edge[start] = 1
    end = list(range(1, n + 1))  # end[i]: where the token that starts at i ends
    before = list(range(-1, n))
    waiting = [-1] * n  # rank at which the token at i may merge with the next one
    queue = RankQueue()
    rank_of, push = ranks.get, queue.push
    for i in range(n - 1):
        if not edge[i + 1] and (rank := rank_of(data[i : i + 2], -1)) >= 0:
            waiting[i] = rank
            push(rank, i)
    while (entry := queue.pop()) is not None:
        rank, bucket = entry
        lowest = rank
        while bucket and lowest >= rank:
            i = bucket.pop()
            if waiting[i] != rank:
                continue
            gone = end[i]
            stop = end[i] = end[gone]
            waiting[gone] = waiting[i] = -1
            if not edge[stop]:
                before[stop] = i
                new = waiting[i] = rank_of(data[i : end[stop]], -1)
                if new >= 0:
                    push(new, i)
                    lowest = min(lowest, new)
            if not edge[i]:
                left = before[i]
                new = waiting[left] = rank_of(data[left:stop], -1)
                if new >= 0:
                    push(new, left)
                    lowest = min(lowest, new)
        for i in bucket:  # a merge has opened one of lower rank, which comes first
            push(rank, i)
    out = []
    for start, piece in zip(starts, pieces):
        if piece in ranks:
            out.append([ranks[piece]])
            continue
        ids, i, last = [], start, start + len(piece)
        while i < last:
            ids.append(ranks[data[i : end[i]]])
            i = end[i]
        out.append(ids)
    return out


class PairRanks:
    """The rank at which two neighbouring tokens merge, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.end = max(ranks.values(), default=-1) + 1
        # A byte that is no token itself may still be part of one.
        ids = {bytes([b]): self.end + b for b in range(256)} | ranks
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = {
            ids[token[:i]] << 32 | ids[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids
        }
        keys = np.fromiter(merges.keys(), dtype=np.int64, count=len(merges))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(merges.values(), dtype=np.int32, count=len(merges))[order], np.int32(_NEVER))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.ranks[place], np.int32(_NEVER))


def encode_in_step(pieces: list[bytes], pair_ranks: PairRanks) -> list[bytes]:
    """Packed ids of pre-tokens of equal length.  Every row loses one token in each
    step, so all that still merge have the same number of tokens."""
    out = [b""] * len(pieces)
    ids = pair_ranks.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)].reshape(len(pieces), -1)
    ranks, rows = pair_ranks(ids[:, :-1], ids[:, 1:]), np.arange(len(pieces))
    while len(rows):
        every = np.arange(len(rows))
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros_like(rows)
        merges = ranks[every, at] < _NEVER if ranks.shape[1] else np.zeros(len(rows), dtype=bool)
        if not merges.all():
            done = ids[~merges]
            if done.max(initial=0) >= pair_ranks.end:
                raise KeyError("a byte of the text is not in the vocabulary")
            packed, size = done.astype(np.int32).tobytes(), 4 * done.shape[1]
            for i, row in enumerate(rows[~merges].tolist()):
                out[row] = packed[i * size : (i + 1) * size]
            ids, ranks, rows, at = ids[merges], ranks[merges], rows[merges], at[merges]
            every = np.arange(len(rows))
        if not len(rows):
            break
        ids[every, at] = ranks[every, at]
        stays = np.ones(ids.shape, dtype=bool)
        stays[every, at + 1] = False
        ids = ids[stays].reshape(len(rows), -1)
        stays = np.ones(ranks.shape, dtype=bool)
        stays[every, at] = False
        ranks = ranks[stays].reshape(len(rows), -1)
        for pair in (at - 1, at):  # the new token with the one before it and the one after
            held = np.flatnonzero((pair >= 0) & (pair < ranks.shape[1]))
            place = pair[held]
            ranks[held, place] = pair_ranks(ids[held, place], ids[held, place + 1])
    return out


class _Encoded(dict):
    """Ids of pre-tokens as packed 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.pair_ranks = PairRanks(ranks)
        self.size = 0

    def _encode_short(self, pretokens: list[str]) -> list[str]:
        """Encode the short ones among new pre-tokens; returns the others."""
        alike: dict[int, tuple[list[str], list[bytes]]] = {}
        long = []
        for pretoken in pretokens:
            piece = pretoken.encode("utf-8")
            if (rank := self.ranks.get(piece)) is not None:
                self[pretoken] = rank.to_bytes(4, sys.byteorder)
            elif len(piece) > SHORT_BYTES:
                long.append(pretoken)
            else:
                names, pieces = alike.setdefault(len(piece), ([], []))
                names.append(pretoken)
                pieces.append(piece)
        for names, pieces in alike.values():
            self.update(zip(names, encode_in_step(pieces, self.pair_ranks)))
        return long

    def encode_all(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as pre-tokens; those not met before are encoded together."""
        new = list(set(chain.from_iterable(texts)) - self.keys())
        long, first = self._encode_short(new), 0
        while first < len(long):
            last, size = first, 0
            while last < len(long) and size < TOGETHER_BYTES:
                size += len(long[last])
                last += 1
            group = long[first:last]
            for pretoken, ids in zip(group, encode_pretokens([p.encode("utf-8") for p in group], self.ranks)):
                self[pretoken] = np.array(ids, dtype=np.int32).tobytes()
            first = last
        packed = [b"".join(map(self.__getitem__, pretokens)) for pretokens in texts]
        for pretoken in new:
            if len(pretoken) >= 64:
                del self[pretoken]
            else:
                self.size += _ENTRY_BYTES + len(pretoken) + len(self[pretoken])
        if self.size > CACHE_BYTES:
            self.clear()
            self.size = 0
        return packed


_workers: dict[str, tuple[_Encoded, pa.Array]] = {}


def _vocabulary(path: str) -> tuple[_Encoded, pa.Array]:
    """The worker's copy of a vocabulary, kept between tasks."""
    if path not in _workers:
        ranks = load_ranks(path)
        tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        _workers[path] = _Encoded(ranks), pa.array(tokens, pa.binary())
    return _workers[path]


def _with_column(df: DataFrame, name: str, kind: T.DataType, make: Callable[[pa.RecordBatch], Iterator[pa.Array]], inputs) -> DataFrame:
    """Add a column computed from Arrow batches of the input column."""
    prepare_workers(df.sparkSession)

    @F.arrow_udf(kind)
    def column(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make, values)

    return df.withColumn(name, column(inputs))


def _ids(ranks_path: str, texts: pa.Array) -> pa.Array:
    known, _ = _vocabulary(ranks_path)
    packed = known.encode_all([split(t) if t else [] for t in texts.to_pylist()])
    offsets = np.fromiter(accumulate((len(p) // 4 for p in packed), initial=0), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def _bytes(ranks_path: str, arrays: pa.Array) -> pa.Array:
    _, tokens = _vocabulary(ranks_path)
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(arrays), 0).to_numpy()]).astype(np.int32)
    pieces = pa.ListArray.from_arrays(pa.array(ends), tokens.take(arrays.flatten()), mask=arrays.is_null())
    return pc.binary_join(pieces, b"")


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array column ``ids``.

    No special tokens are added or recognised.  A null or empty text gives an
    empty array.  Other columns stay; one named like ``ids`` is replaced.
    """

    return _with_column(docs, ids, T.ArrayType(T.IntegerType()), partial(_ids, ranks_path), text)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for as a binary column
    ``decoded``.  A null array gives null, as does one with a null or unused id; an
    id beyond the vocabulary fails."""

    return _with_column(docs, decoded, T.BinaryType(), partial(_bytes, ranks_path), ids)


def encode_and_check(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``coded``, a struct of the text's token ``ids`` as by :func:`encode` and
    ``round_trip``, whether they decode to the text.  One Python step does both."""

    def coded(texts: pa.Array) -> pa.Array:
        ids = _ids(ranks_path, texts)
        same = pc.equal(_bytes(ranks_path, ids), pc.fill_null(texts, "").cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])

    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])
    return _with_column(docs, "coded", kind, coded, "text")
