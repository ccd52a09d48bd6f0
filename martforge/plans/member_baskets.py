"""What members buy: products found together on one day more often than chance, and each member's purchases folded
into one JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import clean_upper, rows_to_json, utc_day
from martforge.plans.member_history import LOADED_PURCHASES_SQL
from martforge.plans.members import loaded_purchases
from martforge.sources.tables import read_table
from martforge.sources.workspace import stage

LEAST_BASKETS = 2
PRODUCTS_PER_TASK = 500  # products of one basket that a product is paired with in one place


def _tables(spark, source_dir):
    members = read_table(spark, source_dir, "members")
    return members, loaded_purchases(members, read_table(spark, source_dir, "member_purchases"))


def product_pairs_of(purchases: DataFrame, least: int = LEAST_BASKETS) -> DataFrame:
    """Pairs of products in at least `least` common baskets, with their lift over chance. A basket holds the different
    products one member bought on one UTC day.

    Products in fewer baskets can't be in a pair and go before pairing. The pairs of a basket are formed in parts of
    PRODUCTS_PER_TASK products, so a huge one is spread over tasks.
    """
    items = stage(
        purchases.filter(F.col("purchase_date").isNotNull())
        .select("customer_id", utc_day("purchase_date").alias("day"), clean_upper("product").alias("product")).distinct(), "product_pairs")
    baskets = items.agg(F.count_distinct("customer_id", "day").alias("baskets"))
    found = items.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    kept = items.join(found.select("product"), "product", "left_semi")
    sizes = kept.groupBy("customer_id", "day").agg(F.ceil(F.count(F.lit(1)) / PRODUCTS_PER_TASK).alias("parts")).filter(F.col("parts") >= 1)
    kept = kept.join(sizes, ["customer_id", "day"]).withColumn("part", F.pmod(F.xxhash64("product"), F.col("parts")))
    everywhere = kept.select("customer_id", "day", F.col("product").alias("product_a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = (
        everywhere.join(kept.withColumnRenamed("product", "product_b"), ["customer_id", "day", "part"])
        .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))
        .filter(F.col("baskets_together") >= least))
    of = lambda side: found.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
        (F.col("baskets_together") * baskets.scalar() / expected).alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that members buy on the same day, for cross-selling."""
    return product_pairs_of(_tables(spark, source_dir)[1])


def purchase_documents_of(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per member the number of purchases and a JSON array of them in order of id, `[]` if none. Prices keep two
    decimals, times are UTC text with microseconds, and missing values are written as null."""
    time = F.date_format("purchase_date", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    rows = purchases.select("customer_id", "id", "product", F.col("price").cast("decimal(38,2)").alias("price"), "quantity", time.alias("purchase_date"))
    documents = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), rows_to_json("id", "product", "price", "quantity", "purchase_date", keep_nulls=True).alias("document"))
    return members.select("id").join(documents, F.col("id") == F.col("customer_id"), "left").select(
        F.col("id").alias("customer_id"), F.coalesce("purchase_count", F.lit(0)).alias("purchase_count"), F.coalesce("document", F.lit("[]")).alias("document"))


def member_purchase_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON document of purchases per member, for applications that look members up by id."""
    return purchase_documents_of(*_tables(spark, source_dir))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
  SELECT DISTINCT customer_id, CAST(purchase_date AS DATE) AS day, upper(trim(product, ' ')) AS product
  FROM ({LOADED_PURCHASES_SQL}) WHERE purchase_date IS NOT NULL),
found AS (SELECT product, count(*) AS n FROM items GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_together, any_value(fa.n) AS baskets_a, any_value(fb.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, day)) FROM items) / (any_value(fa.n)::DOUBLE * any_value(fb.n)) AS lift
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product < b.product
JOIN found fa ON fa.product = a.product JOIN found fb ON fb.product = b.product
GROUP BY a.product, b.product HAVING count(*) >= 2
"""
