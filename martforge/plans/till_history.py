"""Retention of till history: files over a week old give way to daily store totals, all others keep their lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import clean_upper, embedded_timestamp, matches, minus_interval, nan_to_null, utc_day
from martforge.plans.till_sales import STALE_AS_OF
from martforge.sources.published import PublishedTables
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

log = logging.getLogger(__name__)

FILE_NAMES = "sales\\_%.csv"
KEEP_DAYS = 7
TOTALS = ["line_count", "quantity", "revenue"]


def has_expired(as_of: str, days: int = KEEP_DAYS) -> Column:
    """Whether a row's file is a shift file whose time, read from its name, lies more than `days` before as_of. Files
    without a valid time never expire."""
    old = embedded_timestamp("source_file") < minus_interval(F.lit(as_of).cast("timestamp"), days=days)
    return F.coalesce(matches("source_file", FILE_NAMES) & old, F.lit(False))


def daily_totals_of(till: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per store, day of the file and normalised category."""
    return till.groupBy("store", utc_day(embedded_timestamp("source_file")).alias("sale_day"), clean_upper("category").alias("category")).agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(nan_to_null("price") * F.col("quantity_sold")), F.lit(0.0)).alias("revenue"))


def roll_up_history(store: PublishedTables, as_of: str, new: DataFrame | None = None) -> DataFrame:
    """Take new till lines in, replace those of expired files by totals, and return all totals.

    The store holds `totals`, `removed_files` and `detail`. They are written in this order and become current
    together, so a run that stops in between has changed nothing, and running it again loses and doubles nothing.
    A run that finds no new lines and no expired file writes nothing.
    """
    detail = store.read("detail")
    detail = new if detail is None else detail if new is None else detail.unionByName(new)
    if detail is None:
        raise ValueError("the store is empty and no till lines were given")
    totals, removed = store.read("totals"), store.read("removed_files")
    expired = detail.filter(has_expired(as_of))
    if totals is not None and new is None and expired.isEmpty():
        return totals
    fresh = daily_totals_of(expired)
    if totals is not None:
        fresh = totals.unionByName(fresh).groupBy("store", "sale_day", "category").agg(*(F.sum(c).alias(c) for c in TOTALS))
    files = expired.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count")).withColumn("removed_at", F.lit(as_of).cast("timestamp"))
    store.publish({
        "totals": fresh, "removed_files": files if removed is None else removed.unionByName(files), "detail": detail.filter(~has_expired(as_of))})
    log.info("%d till files rolled up and removed so far", store.read("removed_files").count())
    return store.read("totals")


def till_history_rollup(spark: SparkSession, source_dir: str, as_of: str = STALE_AS_OF) -> DataFrame:
    """Store the till lines, roll up the files over a week old and return the totals."""
    return roll_up_history(PublishedTables(spark, run_folder(spark, "till_history")), as_of, read_table(spark, source_dir, "till_sales"))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

TILL_HISTORY_ROLLUP_SQL = r"""
WITH files AS (
  SELECT *, try_strptime(nullif(regexp_extract(source_file, '([0-9]{8}_[0-9]{6})', 1), ''), '%Y%m%d_%H%M%S') AS file_time FROM till_sales)
SELECT store, CAST(file_time AS DATE) AS sale_day, upper(trim(category, ' ')) AS category, count(*) AS line_count,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity, coalesce(sum(CASE WHEN NOT isnan(price) THEN price * quantity_sold END), 0) AS revenue
FROM files WHERE source_file LIKE 'sales\_%.csv' ESCAPE '\' AND file_time < TIMESTAMP '2024-12-24' GROUP BY ALL
"""
