"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text (its SHA-256 and the id of
the document that stays), bucketed and sorted by digest.  A delivery is reduced
to one row per digest, matched with the index by a sort-merge anti-join, and
what is new is appended, so texts are never shuffled or compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import attach, materialize_table


def _append(rows: DataFrame, table: str, buckets: int) -> None:
    (
        rows.repartition(buckets, "digest").write.mode("append").format("parquet")
        .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table)
    )


def deduplicate(docs: DataFrame, index_table: str, buckets: int = 16) -> DataFrame:
    """Deduplicate a delivery of documents against the index table and add its
    new texts to it.  The table is created on first use with ``buckets``
    files; choose as many as keep a file's share of all digests near 1 GB.

    Texts are equal when their bytes are; a null text counts as empty.  Among
    equal texts of one delivery the largest doc_id stays; a text that an earlier
    delivery brought stays with that delivery's document, so repeating a delivery
    changes nothing.  Returns one row per input row: doc_id, keep_id, group_size
    (rows of the delivery with that text), kept, text_sha256.  A null doc_id
    ranks below every other; other columns are ignored.
    """
    spark = docs.sparkSession
    digests = materialize_table(
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")),
        "text-digests",
    )
    groups = materialize_table(
        digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    found = groups.select("digest", "keep_id")
    if not spark.catalog.tableExists(index_table):
        spark.sql(
            f"CREATE TABLE {index_table} (digest BINARY, keep_id {docs.schema['doc_id'].dataType.simpleString()}) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
        )
    known = spark.table(index_table).select("digest")
    _append(found.join(known.hint("merge"), "digest", "left_anti"), index_table, buckets)
    stays = spark.table(index_table).select("digest", "keep_id")
    groups = groups.drop("keep_id").join(stays.hint("merge"), "digest")
    return attach(digests, groups, "digest", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
