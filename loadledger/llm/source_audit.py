"""How far the vocabularies of a corpus's sources differ, and by which terms.

Within a language every source has a column of term counts.  Most terms are
rare, so the vocabulary is reordered to bring equal counts together and each
column becomes a few runs.  Two columns are compared run by run, where their
boundaries meet, and the difference of a run counts once for each of its terms.
All arithmetic is on integers, so results don't depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrow_words import LETTERS, runs, split_words
from .frames import materialize_table, prepare_workers

#: A term counts if at least this many documents of its language hold it.
LEAST_DOCUMENTS = 10
#: Most telling terms returned for each source.
TOP_TERMS = 10
#: Shares are expressed in parts of this.
SHARE = 10**9
#: Counts compared in one task: terms times sources.
BLOCK_CELLS = 2_000_000
_PARTIAL_ROWS = 2_000_000  # term counts that a task gathers before it passes them on


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and the documents that hold it."""
    keys, held = ["lang", "term", "source"], []

    def merged() -> pa.RecordBatch:
        table = pa.concat_tables(held).group_by(keys).aggregate([("n", "sum"), ("n_docs", "sum")])
        held.clear()
        return table.select([*keys, "n_sum", "n_docs_sum"]).rename_columns([*keys, "n", "n_docs"]).combine_chunks()

    for batch in batches:
        words, docs = split_words(batch.column(2), LETTERS)
        words = words.dictionary_encode()
        order, first = runs(docs, words.indices.to_numpy())
        at = order[first]
        held.append(pa.table({
            "lang": batch.column(0).take(pa.array(docs[at])), "term": words.take(pa.array(at)).dictionary_decode().cast(pa.string()),
            "source": batch.column(1).take(pa.array(docs[at])), "n": np.diff(np.append(first, len(order))), "n_docs": np.ones(len(at), np.int64),
        }))
        if sum(t.num_rows for t in held) > _PARTIAL_ROWS:
            table = merged()
            if table.num_rows > _PARTIAL_ROWS // 2:
                yield from table.to_batches()
            else:
                held.append(table)
    if held:
        yield from merged().to_batches()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SHARE * (count + 2) / (total + 2 * terms)), without leaving 64 bits."""
    whole, rest = np.divmod(counts + 2, total + 2 * terms)
    for _ in range(3):  # three decimal places at a time
        more, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + more
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_block(lang: str, terms: list[str], counts: np.ndarray, sources: list[str], totals: np.ndarray, n_terms: int) -> Iterator[tuple]:
    """Rows (lang, source, part, item, value) for the terms of one block:
    ``counts`` has a row for each term and a column for each source."""
    whole = shares(counts.sum(axis=1), int(totals.sum()), n_terms)
    for s, source in enumerate(sources):
        present = np.flatnonzero(counts[:, s])
        p, q = shares(counts[present, s], int(totals[s]), n_terms), whole[present]
        present, value = present[p > q], difference(p, q)[p > q]
        if len(value) > TOP_TERMS:  # equal values at the edge stay until they are ranked by name
            edge = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
            present, value = present[edge], value[edge]
        for v, term in sorted(zip((-value).tolist(), [terms[i] for i in present], strict=True))[:TOP_TERMS]:
            yield lang, source, "term", term, -v
    # Equal counts side by side: sorted by the largest source first, its column has the fewest runs.
    counts = counts[np.lexsort(counts[:, np.argsort(totals, kind="stable")].T)] if len(sources) else counts
    starts = np.ones(counts.shape, dtype=bool)
    starts[1:] = counts[1:] != counts[:-1]
    for a in range(len(sources)):
        for b in range(a + 1, len(sources)):
            at = np.flatnonzero(starts[:, a] | starts[:, b])
            lengths = np.diff(np.append(at, len(counts)))
            p, q = (shares(counts[at, s], int(totals[s]), n_terms) for s in (a, b)) if n_terms else (np.ones(0, np.int64),) * 2
            value = int((difference(p, q) * lengths).sum())
            yield lang, sources[a], "pair", sources[b], value
            yield lang, sources[b], "pair", sources[a], value


def audit(docs: DataFrame) -> DataFrame:
    """Compare the term shares of the sources of each language.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z read as a-z;
    those in at least ten documents of the language are kept.  Returns lang,
    source, part, item, value and rank, two parts for each source of a language:
    ``pair`` has every other source with the difference of the two over all kept
    terms; ``term`` has up to ten terms that the source uses more than its
    language does, the most telling first.  Ranks start at 1, equal values in the
    order of their names.

    A null text, lang or source is read as an empty one.  Repeated rows count as
    documents of their own; other columns are ignored; no documents give no rows.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_term_counts, "lang string, term string, source string, n long, n_docs long")
    # One shuffle by language and term serves both sums.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    kept = materialize_table(
        by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n_docs").alias("n_docs"))
        .filter(F.col("n_docs") >= LEAST_DOCUMENTS).select("lang", "term", "counts"),
        "kept-terms",
    )
    groups = texts.select("lang", "source").distinct()
    found = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = groups.join(found, ["lang", "source"], "left").fillna(0, ["total"])
    langs = totals.groupBy("lang").agg(F.count("*").alias("n_sources")).join(sizes, "lang", "left").fillna(0, ["n_terms"])
    blocks = F.ceil(F.col("n_terms") * F.col("n_sources") / BLOCK_CELLS).cast("int")
    langs = materialize_table(langs.withColumn("blocks", F.greatest(blocks, F.lit(1))), "language-sizes")
    # Every block of terms meets the totals of its language's sources.
    of_terms = kept.join(langs.select("lang", "blocks"), "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "counts")
    of_sources = totals.join(langs, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total", "n_terms")

    def compare(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        lists = terms["counts"].combine_chunks()
        cells = lists.flatten()
        counts = np.zeros((terms.num_rows, len(names)), dtype=np.int64)
        counts[pc.list_parent_indices(lists), pc.index_in(cells.field("source"), pa.array(names, pa.string()))] = cells.field("n")
        n_terms = sources["n_terms"][0].as_py()
        rows = list(_compare_block(key[0].as_py(), terms["term"].to_pylist(), counts, names, sources["total"].to_numpy(), n_terms))
        kinds = [pa.string()] * 4 + [pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "part", "item", "value"])

    compared = (
        of_terms.groupBy("lang", "block").cogroup(of_sources.groupBy("lang", "block"))
        .applyInArrow(compare, "lang string, source string, part string, item string, value long")
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = compared.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
