"""Text inputs: word counts over free-text notes, header-less price records from export lines, and
parsing raw CSV export lines under the declared sales schema with a quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import ASCII_SPACE_RUN, decimal_or_null, strict_date, whole_or_null
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

log = logging.getLogger(__name__)

SALES_HEADER = "transaction_id,customer_id,product_name,category,quantity,price,transaction_date"
SALES_FIELDS = 7
# A field and the comma after it: wholly enclosed in double quotes, or anything without a comma. No part of it
# is tried twice, so the time grows with the length of the line, whatever quotes it holds.
FIELD_AND_COMMA = '("[^"]*+"|[^,]*+),'


def word_count_of(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each word: non-empty pieces between runs of ASCII white space, case kept.
    Counting is map-side combined, so a very common word costs one row per task in the shuffle."""
    words = lines.select(F.explode(F.split(F.col(column), ASCII_SPACE_RUN)).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts over all free-text note lines."""
    return word_count_of(read_table(spark, source_dir, "text_lines"))


def price_records_of(lines: DataFrame, threshold: float = 1000) -> DataFrame:
    """Header lines dropped, each line split at every comma (no quote handling), the sixth field read as
    a plain decimal number; records priced above the threshold."""
    fields = F.split(F.col("value"), ",", -1)
    return (
        lines.filter(~F.col("value").startswith("transaction_id"))
        .select("source_file", "line_no", fields.alias("fields"))
        .withColumn("price", decimal_or_null(F.get(F.col("fields"), 5)))
        .filter(F.col("price") > threshold)
    )


def text_record_price_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines read as plain comma-split records priced above 1000."""
    return price_records_of(read_table(spark, source_dir, "csv_lines"))


def _unquote(field: Column) -> Column:
    """A field wholly enclosed in double quotes loses them; an empty field is NULL."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)
    text = F.when(field.rlike(r'(?s)^".*"\z'), inner).otherwise(field)
    return F.when(text != "", text)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Clean each line (one trailing CR and a leading byte-order mark removed), drop empty and header
    lines, split on commas outside quoted fields and keep the field count with the typed fields. A quote
    inside a field, as in 5" pipe, is text."""
    value = F.regexp_replace(F.regexp_replace(F.col("value"), "\r\\z", ""), "^﻿", "")
    cleaned = lines.select("source_file", "line_no", value.alias("line")).filter(
        (F.col("line") != "") & (F.col("line") != SALES_HEADER)
    )
    fields = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(FIELD_AND_COMMA), 1)
    split = cleaned.withColumn("f", fields).withColumn("n_fields", F.size("f"))
    f = [_unquote(F.get(F.col("f"), i)) for i in range(SALES_FIELDS)]
    return split.select(
        "source_file", "line_no", "line", "n_fields",
        f[0].alias("transaction_id"), f[1].alias("customer_id"), f[2].alias("product_name"), f[3].alias("category"),
        whole_or_null(f[4], "int").alias("quantity"), decimal_or_null(f[5]).alias("price"),
        strict_date(f[6]).alias("transaction_date"),
    )


def ingest_csv_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write well-formed rows and quarantine lines with a wrong field count (with file and line number),
    log parsed, skipped and quarantined counts, and return the parsed rows."""
    counts_in, counts_out = Observation("lines"), Observation("parsed")
    parsed = parse_csv_lines(lines.observe(counts_in, F.count(F.lit(1)).alias("n")))
    ok = F.col("n_fields") == SALES_FIELDS
    checked = parsed.withColumn("ok", ok)
    (
        checked.observe(counts_out, F.count_if(ok).alias("parsed"), F.count_if(~ok).alias("quarantined"))
        .write.mode("overwrite")
        .partitionBy("ok")
        .parquet(f"{out}/parsed")
    )
    n, got = counts_in.get["n"], counts_out.get
    log.info("csv lines: %d parsed, %d skipped, %d quarantined (quarantine: %s/parsed/ok=false)",
             got["parsed"], n - got["parsed"] - got["quarantined"], got["quarantined"], out)
    return spark.read.schema(checked.schema).parquet(f"{out}/parsed").filter("ok").select(
        "source_file", "line_no", "transaction_id", "customer_id", "product_name", "category", "quantity", "price",
        "transaction_date",
    )


def raw_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw export lines parsed under the sales schema, bad lines quarantined."""
    return ingest_csv_lines(spark, read_table(spark, source_dir, "csv_lines"), run_folder(spark, "csv_ingest"))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f\x0B]+')) AS word FROM text_lines WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

TEXT_RECORD_PRICE_FILTER_SQL = r"""
SELECT source_file, line_no, fields, price FROM (
  SELECT source_file, line_no, string_split(value, ',') AS fields,
         CASE WHEN regexp_full_match(string_split(value, ',')[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(string_split(value, ',')[6] AS DOUBLE) END AS price
  FROM csv_lines WHERE NOT starts_with(value, 'transaction_id'))
WHERE price > 1000
"""
