"""Corpus jobs over the documents, pages, labels and benchmark tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (
    decontaminate, exact_dedup, html_text, language, mixing, ngram_join, quality, repeated_passages, token_alignment, toxicity,
    url_filter, warc,
)
from martforge.llm.samples import fold
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mixture of all sources at weights 5, 2, 1, repeating."""
    plan = mixing.plan_mixture(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "shards")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a five-word shingle similarity of 0.75 or more."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    return _scored(spark, folder, "toxic", toxicity.score_toxicity, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    return _scored(spark, folder, "quality", quality.score_quality, 0.3)


def _scored(spark: SparkSession, folder: str, label: str, score, least: float) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    found = score(docs.select("doc_id", "text"), labels.select("doc_id", F.col(label).alias("label")))
    return found.select(
        "row.doc_id", F.coalesce(fold(F.col("row.doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.main_text_of(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    path = f"{run_folder(spark, 'archived_pages')}/archive"
    warc.write_archive(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(warc.header_field(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    kind, payload = warc.header_field("WARC-Type"), F.col("payload")
    whole = kind == "response"
    return warc.read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(whole, F.octet_length(payload)).otherwise(warc.header_field("Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha1(payload)).otherwise(F.regexp_replace(warc.header_field("WARC-Payload-Digest"), "^sha1:", "")).alias("payload_digest"),
        kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those whose identifier's checksum is not 1 modulo 3."""
    docs = read_table(spark, folder, "documents")
    known = docs.filter(fold(F.col("doc_id"), 3) != 1).select("doc_id", "lang")
    found = language.identify_languages(docs.select("doc_id", "text"), known)
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "sure")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address by rules and host reputation.

    A page's address ends in the number of the document taken from it, so the labels of that document are the
    page's outcome: bad when it is toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").dropDuplicates(["doc_id"])
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"/(\d+)(?:\.html)?/?$", 1).try_cast("long")
    outcomes = (
        pages.select(url_filter.host_of(F.col("url")).alias("host"), number.alias("doc_id")).join(labels, "doc_id")
        .select("host", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")))
    return url_filter.judge_urls(pages, outcomes, URL_RULES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, white space aside, and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how alike the passage is."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    left = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["begin"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers meet in every document."""
    return token_alignment.align_tokens(read_table(spark, folder, "documents"))
