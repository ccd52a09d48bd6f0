"""Store till shift files: category totals written as CSV, the store and category report, grouped
metrics, best sellers per category, revenue quantiles, stale file detection and per-file user batches."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import clean_upper, embedded_timestamp, exact_ratio, money_product, round_money
from martforge.operators.aggregates import grouped_metric as grouped_metric_of
from martforge.operators.aggregates import rollup_long
from martforge.operators.transforms import apply_per_batch, top_k_per_group, union_all
from martforge.sources.files import read_csv_typed, with_source_file, write_csv
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder, stage

log = logging.getLogger(__name__)

STALE_AS_OF = "2024-12-31 00:00:00"
# Columns of a shift file as the tills write it (the file name is the batch, the time of day stays text).
SHIFT_FILE_SCHEMA = (
    "store string, product_id bigint, product_name string, category string, price double, "
    "quantity_sold int, sale_time string"
)


def _till(spark, source_dir):
    return read_table(spark, source_dir, "till_sales")


def read_shift_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every shift CSV matching a glob as one table, with the file each row came from."""
    return with_source_file(read_csv_typed(spark, pattern, SHIFT_FILE_SCHEMA), "source_file")


def category_sales_of(till: DataFrame) -> DataFrame:
    """Per category exactly as stored (NULL one group): Σ price × quantity, NULL when no line has both."""
    return till.groupBy("category").agg(F.sum(F.col("price") * F.col("quantity_sold")).alias("category_sales"))


def shift_category_sales(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Category totals over all shift files matching a pattern, written as headered CSV (the folder is
    replaced)."""
    result = category_sales_of(read_shift_files(spark, pattern))
    write_csv(result, out)
    return result


def store_report_of(till: DataFrame) -> DataFrame:
    """Long-form report (section, metric, group_key, value): high-value line count, store totals and
    category totals. Money is summed exactly and rounded half up. The lines are read once, into one row per store and
    category, from which all parts are added up."""
    line = money_product("quantity_sold", "price")
    cells = stage(till.groupBy("store", "category").agg(
        F.count_if(line > 1000).alias("high"), F.sum(line).alias("total"), F.count(line).alias("priced"),
        F.sum("quantity_sold").alias("quantity"), F.count("product_name").alias("named")), "store_report")
    revenue = F.coalesce(F.sum("total"), F.lit(0))
    high = cells.agg(F.coalesce(F.sum("high"), F.lit(0)).cast("double").alias("value")).select(
        F.lit("high_value").alias("section"), F.lit("count").alias("metric"),
        F.lit(None).cast("string").alias("group_key"), "value",
    )
    stores = rollup_long(cells, "store", "store", {
        "sum": round_money(revenue), "count": F.sum("priced"), "mean": exact_ratio(F.sum("total"), F.sum("priced"), 2)})
    categories = rollup_long(cells, "category", "category", {
        "total_quantity": F.coalesce(F.sum("quantity"), F.lit(0)), "total_revenue": round_money(revenue), "transaction_count": F.sum("named")})
    return union_all(high, stores, categories)


def store_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the combined report, write it as JSON and log it line by line. The report is an aggregate
    (one row per store or category and metric); it reaches the log one partition at a time."""
    report = store_report_of(_till(spark, source_dir))
    out = run_folder(spark, "store_sales_report")
    report.write.mode("overwrite").json(out)
    written = spark.read.schema("section string, metric string, group_key string, value double").json(out)
    log.info("store sales report written to %s", out)
    for row in written.orderBy("section", "group_key", "metric").toLocalIterator():
        log.info("%-10s %-18s %-20s %s", row["section"], row["metric"], row["group_key"], row["value"])
    return written


def grouped_metric(spark: SparkSession, source_dir: str, group_by: str = "store", metric: str = "quantity_sold",
                   operation: str = "mean") -> DataFrame:
    """One metric by one key with a checked operation (default: mean quantity per store)."""
    return grouped_metric_of(_till(spark, source_dir), group_by, metric, operation)


def top_products_of(till: DataFrame, k: int = 5) -> DataFrame:
    """Per normalised category, the k products with the highest revenue. Lines are first summed per
    (category, product), so the window only ranks one row per product."""
    per_product = (
        till.select(clean_upper("category").alias("category"), "product_id",
                    (F.col("price") * F.col("quantity_sold")).alias("revenue"))
        .filter(F.col("category").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.sum("revenue").alias("product_revenue"))
    )
    return top_k_per_group(per_product, ["category"], "product_revenue", k, ["product_id"]).select(
        "category", "rank", "product_id", "product_revenue"
    )


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products by revenue per normalised category."""
    return top_products_of(_till(spark, source_dir))


def spend_quantiles_of(till: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per normalised category. The sketch
    is built per task and merged, so its memory does not grow with the data; rank error is n / accuracy."""
    lines = till.select(
        clean_upper("category").alias("category"), (F.col("price") * F.col("quantity_sold")).alias("revenue")
    ).filter(F.col("category").isNotNull() & F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), q.alias("q")).select(
        "category", "line_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line revenue per category."""
    return spend_quantiles_of(_till(spark, source_dir))


def stale_files_of(till: DataFrame, as_of: str = STALE_AS_OF, days: int = 7) -> DataFrame:
    """Each distinct file with the timestamp embedded in its name, stale when older than as_of - days."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    files = till.select("source_file").distinct()
    return files.select("source_file", embedded_timestamp("source_file").alias("file_time")).withColumn(
        "is_stale", F.col("file_time") < cutoff
    )


def stale_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shift files whose embedded timestamp is over a week older than the as-of time."""
    return stale_files_of(_till(spark, source_dir))


# Shift files are named sales_<shift>_<store>_<yyyyMMdd_HHmmss>.csv.
SHIFT_NAME_PATTERN = r"^sales_([a-z]+)_"


def shift_comparison_of(till: DataFrame) -> DataFrame:
    """Per store and shift (read from the file name; NULL when the name does not follow the pattern):
    shift files, lines, revenue and mean revenue per file, money exact and rounded half up."""
    shift = F.regexp_extract("source_file", SHIFT_NAME_PATTERN, 1)
    revenue = F.sum(money_product("quantity_sold", "price"))
    return (
        till.withColumn("shift", F.when(shift != "", shift))
        .groupBy("store", "shift")
        .agg(
            F.count_distinct("source_file").alias("shift_files"),
            F.count(F.lit(1)).alias("line_count"),
            round_money(F.coalesce(revenue, F.lit(0))).alias("revenue"),
            exact_ratio(F.coalesce(revenue, F.lit(0)), F.count_distinct("source_file"), 2).alias("revenue_per_file"),
        )
    )


def store_shift_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shift files, lines and revenue per store and shift."""
    return shift_comparison_of(_till(spark, source_dir))


def basket_mix_of(till: DataFrame) -> DataFrame:
    """Per store and trimmed, upper-cased category (NULL store or category one group each): lines and
    revenue, and their shares of the store's lines and revenue (4 places, half up; NULL revenue share when
    the store has no revenue). Lines are combined per (store, category) before the per-store window, so a
    hot store ships one row per category."""
    revenue = F.coalesce(F.sum(money_product("quantity_sold", "price")), F.lit(0))
    mix = till.groupBy("store", clean_upper("category").alias("category")).agg(
        F.count(F.lit(1)).alias("line_count"), revenue.alias("revenue")
    )
    per_store = Window.partitionBy("store")
    store_lines = F.sum("line_count").over(per_store)
    store_revenue = F.sum("revenue").over(per_store)
    return mix.select(
        "store", "category", "line_count", round_money("revenue").alias("revenue"),
        exact_ratio("line_count", store_lines).alias("line_share"),
        exact_ratio("revenue", store_revenue).alias("revenue_share"),
    )


def store_basket_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each category in a store's lines and revenue, to compare assortments across stores."""
    return basket_mix_of(_till(spark, source_dir))


BATCH_SUMMARY_SCHEMA = "source_file string, store string, line_count bigint, revenue double, best_product bigint"


def summarize_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Example user function over one shift file: lines, revenue and the best-selling product."""
    revenue = batch["price"] * batch["quantity_sold"]
    by_product = revenue.groupby(batch["product_id"]).sum(min_count=1).dropna()
    best = int(by_product.sort_values(ascending=False, kind="stable").index[0]) if len(by_product) else None
    return pd.DataFrame(
        {
            "source_file": [batch["source_file"].iloc[0]],
            "store": [batch["store"].iloc[0]],
            "line_count": [len(batch)],
            "revenue": [float(revenue.sum(min_count=1)) if revenue.notna().any() else None],
            "best_product": [best],
        }
    )


def per_batch_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the user function on each shift file independently; a file is a bounded batch."""
    till = _till(spark, source_dir).select("source_file", "store", "product_id", "price", "quantity_sold")
    return apply_per_batch(till, ["source_file"], summarize_batch, BATCH_SUMMARY_SCHEMA)


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

SHIFT_CATEGORY_SALES_SQL = "SELECT category, sum(price * quantity_sold) AS category_sales FROM till_sales GROUP BY category"

_TOTAL = "quantity_sold * CAST(price AS DECIMAL(30,6))"
STORE_SALES_REPORT_SQL = f"""
SELECT 'high_value' AS section, 'count' AS metric, CAST(NULL AS VARCHAR) AS group_key,
       CAST(count(*) FILTER (WHERE {_TOTAL} > 1000) AS DOUBLE) AS value FROM till_sales
UNION ALL
SELECT 'store', m.metric, store, m.value FROM (
  SELECT store, CAST(round(coalesce(sum({_TOTAL}), 0), 2) AS DOUBLE) AS s, CAST(count({_TOTAL}) AS DOUBLE) AS c,
         CASE WHEN count({_TOTAL}) > 0 THEN CAST(sign(sum(CAST(round({_TOTAL} * 1000000) AS HUGEINT)))
              * ((2 * abs(sum(CAST(round({_TOTAL} * 1000000) AS HUGEINT))) + count({_TOTAL}) * 10000)
              // (2 * count({_TOTAL}) * 10000)) AS DOUBLE) / 100 END AS mn
  FROM till_sales WHERE store IS NOT NULL GROUP BY store) t,
  LATERAL (VALUES ('sum', s), ('count', c), ('mean', mn)) m(metric, value)
UNION ALL
SELECT 'category', m.metric, category, m.value FROM (
  SELECT category, CAST(coalesce(sum(quantity_sold), 0) AS DOUBLE) AS q,
         CAST(round(coalesce(sum({_TOTAL}), 0), 2) AS DOUBLE) AS r, CAST(count(product_name) AS DOUBLE) AS n
  FROM till_sales WHERE category IS NOT NULL GROUP BY category) t,
  LATERAL (VALUES ('total_quantity', q), ('total_revenue', r), ('transaction_count', n)) m(metric, value)
"""

GROUPED_METRIC_SQL = "SELECT store, avg(quantity_sold) AS value FROM till_sales WHERE store IS NOT NULL GROUP BY store"

TOP_PRODUCTS_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_revenue FROM (
  SELECT category, product_id, product_revenue,
         row_number() OVER (PARTITION BY category ORDER BY product_revenue DESC, product_id) AS rank
  FROM (SELECT upper(trim(category, ' ')) AS category, product_id, sum(price * quantity_sold) AS product_revenue
        FROM till_sales WHERE category IS NOT NULL AND price * quantity_sold IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

STALE_EXPORT_FILES_SQL = """
SELECT source_file, file_time, file_time < TIMESTAMPTZ '2024-12-24 00:00:00+00' AS is_stale FROM (
  SELECT DISTINCT source_file,
         try_strptime(nullif(regexp_extract(source_file, '([0-9]{8}_[0-9]{6})', 1), '') || '+0000', '%Y%m%d_%H%M%S%z') AS file_time
  FROM till_sales)
"""

STORE_SHIFT_COMPARISON_SQL = f"""
SELECT store, nullif(regexp_extract(source_file, '^sales_([a-z]+)_', 1), '') AS shift,
       count(DISTINCT source_file) AS shift_files, count(*) AS line_count,
       CAST(round(coalesce(sum({_TOTAL}), 0), 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(coalesce(sum({_TOTAL}), 0) AS DECIMAL(38,10)) / count(DISTINCT source_file), 2) AS DOUBLE) AS revenue_per_file
FROM till_sales GROUP BY 1, 2
"""

# Half-up share to 4 places in exact integer arithmetic: sign · ⌊(2·|a|·10⁴ + |b|) / (2·|b|)⌋ / 10⁴.
_SHARE = ("CAST(sign({a}) * sign({b}) * ((2 * abs({a}) * 10000 + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 10000")
STORE_BASKET_MIX_SQL = f"""
SELECT store, category, line_count, CAST(round(revenue, 2) AS DOUBLE) AS revenue,
       {_SHARE.format(a="CAST(line_count AS HUGEINT)", b="sum(line_count) OVER (PARTITION BY store)")} AS line_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY store) <> 0 THEN
       {_SHARE.format(a="CAST(revenue * 1000000 AS HUGEINT)", b="CAST(sum(revenue) OVER (PARTITION BY store) * 1000000 AS HUGEINT)")}
       END AS revenue_share
FROM (SELECT store, upper(trim(category)) AS category, count(*) AS line_count, coalesce(sum({_TOTAL}), 0) AS revenue
      FROM till_sales GROUP BY 1, 2)
"""
