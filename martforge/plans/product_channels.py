"""Sales lines of all channels under one schema, and each product's revenue compared across them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import clean_upper, nan_to_null
from martforge.operators.transforms import conform_types, union_all, with_defaults
from martforge.plans.member_history import LOADED_PURCHASES_SQL
from martforge.plans.members import loaded_purchases
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

CHANNELS = ["export", "till", "member"]
LINE_SCHEMA = "channel string, product string, category string, price double, quantity bigint, place string"
#: What a line says where its channel has no such column.
DEFAULTS = {"category": "UNKNOWN", "place": "ONLINE"}


def channel_lines_of(sales: DataFrame, till: DataFrame, purchases: DataFrame) -> DataFrame:
    """All lines with a product under LINE_SCHEMA. Export lines that are repeated exactly count once."""
    lines = {
        "export": sales.dropDuplicates().withColumnRenamed("product_name", "product"),
        "till": till.withColumnsRenamed({"product_name": "product", "quantity_sold": "quantity", "store": "place"}),
        "member": purchases,
    }
    conformed = [
        conform_types(with_defaults(df, DEFAULTS).withColumns({"channel": F.lit(name), "product": clean_upper("product")}), LINE_SCHEMA)
        for name, df in lines.items()]
    return union_all(*conformed).filter(F.col("product") != "")


def channel_comparison_of(lines: DataFrame) -> DataFrame:
    """Revenue per product in each channel (0 without any), in total, and the number of channels that sell it."""
    revenue = F.col("quantity") * nan_to_null("price")
    of = {c: F.coalesce(F.sum(F.when(F.col("channel") == c, revenue)), F.lit(0.0)) for c in CHANNELS}
    return (
        lines.groupBy("product").agg(
            *(total.alias(f"{c}_revenue") for c, total in of.items()),
            sum(F.max((F.col("channel") == c).cast("int")) for c in CHANNELS).alias("channel_count"))
        .select("product", *(f"{c}_revenue" for c in CHANNELS), sum(F.col(f"{c}_revenue") for c in CHANNELS).alias("total_revenue"), "channel_count"))


def product_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines of all channels as one table and compare each product's revenue across them."""
    members = read_table(spark, source_dir, "members")
    lines = channel_lines_of(
        read_table(spark, source_dir, "shop_transactions"), read_table(spark, source_dir, "till_sales"),
        loaded_purchases(members, read_table(spark, source_dir, "member_purchases")))
    out = run_folder(spark, "channel_lines")
    lines.write.partitionBy("channel").parquet(out)
    return channel_comparison_of(spark.read.schema(LINE_SCHEMA).parquet(out))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

PRODUCT_CHANNEL_SALES_SQL = f"""
WITH lines AS (
  SELECT 'export' AS channel, product_name AS product, price, quantity FROM (SELECT DISTINCT * FROM shop_transactions)
  UNION ALL SELECT 'till', product_name, price, quantity_sold FROM till_sales
  UNION ALL SELECT 'member', product, price::DOUBLE, quantity FROM ({LOADED_PURCHASES_SQL})),
sums AS (
  SELECT upper(trim(product, ' ')) AS product, channel, coalesce(sum(CASE WHEN NOT isnan(price) THEN price * quantity END), 0) AS revenue
  FROM lines WHERE trim(product, ' ') <> '' GROUP BY ALL)
SELECT product, coalesce(sum(revenue) FILTER (WHERE channel = 'export'), 0) AS export_revenue,
       coalesce(sum(revenue) FILTER (WHERE channel = 'till'), 0) AS till_revenue,
       coalesce(sum(revenue) FILTER (WHERE channel = 'member'), 0) AS member_revenue,
       export_revenue + till_revenue + member_revenue AS total_revenue, CAST(count(*) AS INT) AS channel_count
FROM sums GROUP BY product
"""
