"""Token counts of texts without encoding them whole.

A count is the sum of the lengths of a text's pre-tokens.  Lengths come from
two tiers inside the map tasks: a compact table of the corpus's frequent
pre-tokens, broadcast to all workers, and a cache in each worker for the rest,
filled by the tokenizer on a miss.  No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .frames import bounded_sample, prepare_workers
from .pretokens import split

#: Entries of the broadcast table, and of a worker's cache before it starts afresh.
FREQUENT_ENTRIES = 50_000
CACHE_ENTRIES = 400_000


class _Lengths(dict):
    """Token counts of pre-tokens, counted when first met."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, pretoken: str) -> int:
        n = len(self.tokenizer.encode(pretoken, add_special_tokens=False).ids)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
            self.update(self.frequent)
        if len(pretoken) < 64:
            self[pretoken] = n
        return n


class TokenCounter:
    """Counts tokens as the tokenizers library does for one vocabulary file."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        # Lengths add up only where texts are split by the byte-level rule and
        # nothing changes them before; other vocabularies encode whole texts.
        self.additive = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not spec.get("normalizer")
            and not any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added)
        )
        # Special strings inside a text are tokens of their own.
        self.special = re.compile("|".join(re.escape(a["content"]) for a in added)) if added else None
        self.lengths = _Lengths(self.tokenizer, frequent or {})

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.additive:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.lengths.__getitem__, split(part))) for part in parts if part)


def frequent_lengths(docs: DataFrame, tokenizer_path: str, sample_rows: int = 2000) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens, at most FREQUENT_ENTRIES, as
    seen in about ``sample_rows`` documents.  They only spare work: a pre-token
    missing here is counted by the worker that meets it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(p for p in split(text or "") if len(p) < 64)
        top = seen.most_common(FREQUENT_ENTRIES)
        yield pa.RecordBatch.from_pydict({"piece": [p for p, _ in top], "n": pa.array([n for _, n in top], pa.int64())})

    sample = bounded_sample(docs, "doc_id", sample_rows).select("text")
    counted = sample.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    top = counted.filter("n > 1").orderBy(F.desc("n"), "piece").limit(FREQUENT_ENTRIES).collect()
    counter = TokenCounter(tokenizer_path)
    return {r["piece"]: counter.count(r["piece"]) for r in top}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text without begin, end or
    other added tokens.  A null or empty text has none.  Other columns stay; one
    named n_tokens is replaced."""
    spark = docs.sparkSession
    prepare_workers(spark)
    frequent = spark.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path))
    run = uuid.uuid4().hex

    @F.arrow_udf("long")
    def n_tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer_path, run, frequent)
        for batch in texts:
            yield pa.array(map(counter.count, batch.to_pylist()), pa.int64())

    return docs.withColumn("n_tokens", n_tokens("text"))


_workers: dict[tuple[str, str], TokenCounter] = {}


def _counter(path: str, run: str, frequent: Broadcast) -> TokenCounter:
    """The worker's counter for a vocabulary, kept between the tasks of a run."""
    if (path, run) not in _workers:
        _workers.clear()
        _workers[path, run] = TokenCounter(path, frequent.value)
    return _workers[path, run]
