"""The corpus operators applied to the tables of a folder: documents,
benchmark, embeddings and labels.  Each job takes (spark, folder) and returns a DataFrame.
Vocabulary files are read from the folder in TOKENIZER_DIR."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language,
    lattice_lm,
    near_dedup,
    quality,
    repeats,
    source_audit,
    token_counts,
    toxicity,
    vector_codes,
)
from .frames import fold

#: Texts with more tokens than this don't fit a training sequence.
SEQUENCE_TOKENS = 1024
#: Words by which those of a benchmark passage may be off their places in a near match.
NEAR_SLACK = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 80 % of their two-word shingles in common."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts, found through a new digest index."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), f"text_digests_{uuid.uuid4().hex[:12]}")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and in tokens of the 50k byte-level vocabulary."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = vocabulary("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    both = byte_bpe.decode(byte_bpe.encode(docs, path).drop("text"), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _learning_rows(spark: SparkSession, folder: str, parts: int, held_out: int) -> tuple[DataFrame, DataFrame]:
    """Documents, and the labels of those outside the held-out fold."""
    labels = _table(spark, folder, "labels")
    return _table(spark, folder, "documents").select("doc_id", "text"), labels.filter(fold("doc_id", parts) != held_out)


def _judged(scored: DataFrame, parts: int, held_out: int, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", (fold("doc_id", parts) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned outside one fifth of the labels."""
    docs, labels = _learning_rows(spark, folder, 5, 0)
    return _judged(toxicity.score(docs, toxicity.learn(docs, labels)), 5, 0, 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier trained outside one quarter of the labels."""
    docs, labels = _learning_rows(spark, folder, 4, 2)
    return _judged(quality.score(docs, quality.train(docs, labels)), 4, 2, quality.LEAST_QUALITY)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model fitted outside one third of the documents."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.filter(fold("doc_id", 3) != 1), vocabulary("byte_bpe_multi_50k.tiktoken"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of which each document holds at least ten words in a row;
    and in ``near_items`` those of which it holds ten words near their places only."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10, slack=NEAR_SLACK)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("phrase_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("phrase_items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_sort("near_items").alias("near_items"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 100 bytes and more are kept only once."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, with what each code and each label loses."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a subword model learned outside one seventh of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = lattice_lm.train(docs.filter(~held_out), vocabulary("piece_bpe_32k.model"))
    return lattice_lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that set each apart."""
    return source_audit.audit(_table(spark, folder, "documents"))
