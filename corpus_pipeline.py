"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps; its result is
written as Parquet and read again as the next stage's documents.  ``folder``
holds the labels and the benchmark; vocabulary files are in TOKENIZER_DIR.

    python corpus_pipeline.py <folder with documents.parquet, labels.parquet, benchmark.parquet>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm import byte_bpe, decontaminate, line_dedup, near_dedup, quality
from loadledger.llm.frames import materialize_table
from loadledger.llm.queries import vocabulary
from loadledger.session import build_session


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Null and empty texts
    are scored like others."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.score(docs.select("doc_id", "text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= quality.LEAST_QUALITY).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has; drop documents of which nothing is
    left.  Null and empty texts have no lines to cut and stay."""
    cut = line_dedup.deduplicate_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    left = cut.filter((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    left = left.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def one_of_each_near_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.  Texts without words are nobody's duplicates."""
    copies = near_dedup.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts hold none."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.filter("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and check that the ids decode to them.  A null text has no ids, like an empty one."""
    encoded = byte_bpe.encode_and_check(docs.select("doc_id", "lang", "source", "text"), vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.round_trip")


STAGES = [
    ("quality", good_quality),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_near_group),
    ("decontaminate", without_benchmark_passages),
    ("encode", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).select(F.count("*"), F.sum("n_tokens")).show()
