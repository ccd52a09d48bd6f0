"""Training corpus pipeline: raw documents in, a clean mixture out.

Each stage takes (spark, docs, folder), works on all documents its predecessor kept and returns what it keeps.
`run` writes every stage's result as Parquet under the shared checkpoint folder and reads it again, so a lost
executor never repeats more than one stage.

Null and empty texts are blank pages to the first stage, equal to each other in the second, and linked with nothing after
that. Texts of any length are read whole, ties go to the smallest identifier, and empty tables give empty ones.

Identifiers may repeat, with the same text or another, or be null. So the first stage gives every row a key, by which
the later ones drop exactly the rows they mean; the mixture comes without it. A column of the key's name is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import decontaminate, exact_dedup, mixing, ngram_join, quality
from martforge.sources.tables import read_table
from martforge.sources.workspace import stage

LEAST_QUALITY = 0.3
ROW_KEY = "pipeline_row"


def _with_keys(docs: DataFrame) -> DataFrame:
    """docs with a ROW_KEY; where it is missing, it is written once, so that every later read sees the same keys."""
    if ROW_KEY in docs.columns:
        return docs
    return stage(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "corpus_pipeline")


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts under their row's key instead of the document's identifier."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def _smallest_first(docs: DataFrame) -> Column:
    """Order of the rows that may stay for a group: by identifier, null last, then by key."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], docs[ROW_KEY])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs without the rows whose keys are in dropped."""
    return docs.join(dropped, ROW_KEY, "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least LEAST_QUALITY."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    docs = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    return quality.score_quality(docs, labels).filter(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts, the one with the smallest identifier."""
    docs = _with_keys(docs)
    found = exact_dedup.exact_duplicates(docs.select(_smallest_first(docs).alias("row"), "text"), id_col="row")
    return _without(docs, found.filter("not kept").select(f"row.{ROW_KEY}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group linked by shared word n-grams, the one with the smallest identifier."""
    docs = _with_keys(docs)
    found = ngram_join.near_duplicates(_by_key(docs)).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    found = stage(found, "corpus_pipeline")
    first = (
        docs.select(ROW_KEY, _smallest_first(docs).alias("row")).join(found, ROW_KEY)
        .groupBy("component_id").agg(F.min("row").alias("row")).select(f"row.{ROW_KEY}"))
    return _without(docs, found.select(ROW_KEY).join(first, ROW_KEY, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    docs = _with_keys(docs)
    leaks = decontaminate.find_leaks(_by_key(docs), read_table(spark, folder, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture at the sources' weights: a row per copy taken, with its shard, shuffled within shards. Rows that
    share an identifier are taken each on its own; rows without words are left out."""
    return mixing.mixture(_with_keys(docs), key=ROW_KEY).drop(ROW_KEY)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder), "corpus_pipeline")
    return docs
