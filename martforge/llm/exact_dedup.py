"""Exact duplicate detection by sorting on content.

Texts are compared after every run of white space is replaced by one space. Rows are range-partitioned
by sampled splitters over the leading characters and the digest of the normalised text, sorted in each
partition (Spark's external sort spills to disk), and equal neighbours, compared in full, form a group.
The smallest identifier of a group stays.

A text that a sample shows to hold more than its share of a partition is spread over all partitions by
a salt; its parts are combined afterwards from one row per part. Only identifiers and digests travel then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.sources.workspace import stage

LEADING_CHARS = 32
SAMPLE_SHARE = 0.01

# Expected result over a documents table, for comparison in tests.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """Text with each run of space, \\t, \\n, \\v, \\f and \\r as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def frequent_texts(texts: DataFrame, parts: int) -> list[int]:
    """Hashes of the texts that hold over half a partition's share of a sample: at most 2 * parts values."""
    seen = texts.sample(SAMPLE_SHARE, seed=1).select(F.xxhash64(normalised(F.col("text"))).alias("h"))
    counts = seen.groupBy("h").count().filter("count >= 5")
    rows = counts.orderBy(F.desc("count"), "h").limit(2 * parts).collect()
    if not rows:
        return []
    total = texts.count() * SAMPLE_SHARE
    return [r["h"] for r in rows if r["count"] >= total / (2 * parts)]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: (id, keep_id, group_size, kept, text_sha256).

    Null and empty texts are equal. Repeated rows count each, and one of them stays. A null identifier
    sorts last, so it stays only where a group has no other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent = frequent_texts(texts, parts)
    part = F.lit(0)
    if frequent:
        part = F.when(F.xxhash64("norm").isin(frequent), F.pmod(F.xxhash64("id"), F.lit(parts)) + 1).otherwise(0)
    keys = ["lead", "text_sha256", *["part"] * bool(frequent)]
    ordered = (
        texts.select("id", normalised(F.col("text")).alias("norm"))
        .select("id", "norm", F.substring("norm", 1, LEADING_CHARS).alias("lead"),
                F.sha2("norm", 256).alias("text_sha256"), part.cast("int").alias("part"))
        .repartitionByRange(*keys)
    )
    equal = Window.partitionBy(*keys, "norm")
    in_order = equal.orderBy(F.col("id").asc_nulls_last())
    groups = ordered.select(
        "id", "text_sha256", "part",
        F.row_number().over(in_order).alias("place"),
        F.min("id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
    )
    if frequent:
        groups = stage(groups, "exact_duplicates")
        whole = (
            groups.filter("part > 0 and place = 1")
            .groupBy("text_sha256")
            .agg(F.min("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"),
                 F.min_by("part", F.struct(F.col("id").isNull(), F.col("id"), F.col("part"))).alias("first_part"))
        )
        groups = groups.join(whole, "text_sha256", "left").select(
            "id", "text_sha256",
            F.when(F.coalesce("first_part", "part") == F.col("part"), F.col("place")).otherwise(0).alias("place"),
            F.coalesce("all_keep", "keep_id").alias("keep_id"),
            F.coalesce("all_size", "group_size").alias("group_size"),
        )
    return groups.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("place") == 1).alias("kept"), "text_sha256"
    )
