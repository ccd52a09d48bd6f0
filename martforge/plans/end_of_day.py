"""The end-of-day job over sales: revenue by category and customer engagement published together, a named headline
report per sale day, and alerts on days when a category's revenue departs from its preceding four weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import clean_upper, date_labels, money_product, nan_to_null, strict_date, utc_day
from martforge.plans.shop_reports import DAILY_CATEGORY_REVENUE_SQL, customer_engagement_of, daily_category_revenue_of
from martforge.sources.published import PublishedTables
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

REPORT_PREFIX = "sales_report_"
WINDOW_DAYS = 28
DEVIATIONS, LEAST_CHANGE = 3, 0.01


# ---- end of day -----------------------------------------------------------------------------------


def daily_reports_of(sales: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Headlines of every day with a sales line: revenue, lines, the category with the highest revenue (to the cent,
    ties to the first in text order) and the customers of the master who paid that day.

    Lines are added up per day and category first, so a busy day is no single task's work.
    """
    category = clean_upper("category")
    per_category = (
        sales.select(strict_date("transaction_date").alias("report_date"), category.alias("category"), "quantity", "price")
        .filter(F.col("report_date").isNotNull()).groupBy("report_date", "category")
        .agg(F.sum(F.col("quantity") * nan_to_null("price")).alias("revenue"), F.sum(money_product("quantity", "price")).alias("exact"),
             F.count(F.lit(1)).alias("lines")))
    rank = F.struct((-F.round("exact", 2)).alias("best_first"), "category")
    days = per_category.groupBy("report_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue"), F.sum("lines").alias("sales_lines"),
        F.min(F.when(F.col("category").isNotNull() & F.col("exact").isNotNull(), rank))["category"].alias("top_category"))
    active = (
        payments.select(utc_day("transaction_date").alias("day"), "customer_id").distinct()
        .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
        .groupBy("day").agg(F.count(F.lit(1)).alias("active_customers")))
    name = F.concat(F.lit(REPORT_PREFIX), date_labels("report_date")["ds"])
    return days.join(active, days["report_date"] == active["day"], "left").select(
        "report_date", name.alias("report_name"), "daily_revenue", "sales_lines", "top_category",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"))


def run_end_of_day(store: PublishedTables, reports: str, sales: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Publish category revenue and customer engagement together, then write one report per day, each in a folder of
    its name under reports. If either table fails, readers keep both old ones and no report is written."""
    store.publish({
        "category_revenue": daily_category_revenue_of(sales),
        "customer_engagement": customer_engagement_of(customers, payments, sales)})
    days = daily_reports_of(sales, customers, payments)
    days.repartition("report_name").write.mode("overwrite").partitionBy("report_name").parquet(reports)
    return store.spark.read.schema(days.schema).parquet(reports).select(*days.columns)


def end_of_day_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole end-of-day job and return the reports of all days."""
    out = run_folder(spark, "end_of_day")
    tables = (read_table(spark, source_dir, t) for t in ("shop_transactions", "shop_customers", "payments"))
    return run_end_of_day(PublishedTables(spark, f"{out}/tables"), f"{out}/reports", *tables)


# ---- revenue alerts --------------------------------------------------------------------------------


def revenue_alerts_of(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Days on which a category's revenue lies more than three standard deviations from the mean of the `days` calendar
    days before. Days without sales count as 0 and can raise an alert themselves. Only a day's total per category
    enters the window, however many lines a category has."""
    revenue = daily.select("sale_date", "category", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    calendar = revenue.groupBy("category").agg(F.explode(F.sequence(F.min("sale_date"), F.max("sale_date"))).alias("sale_date"))
    before = Window.partitionBy("category").orderBy("sale_date").rowsBetween(-days, -1)
    return (
        calendar.join(revenue, ["category", "sale_date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
        .select("sale_date", "category", "revenue", F.avg("revenue").over(before).alias("expected_revenue"),
                F.stddev_samp("revenue").over(before).alias("deviation"), F.count(F.lit(1)).over(before).alias("days"))
        .filter((F.col("days") == days) & (F.abs(F.col("revenue") - F.col("expected_revenue")) > DEVIATIONS * F.col("deviation") + LEAST_CHANGE))
        .drop("days"))


def category_revenue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with unusual revenue in a category of export sales."""
    return revenue_alerts_of(daily_category_revenue_of(read_table(spark, source_dir, "shop_transactions")))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

_DAY = """CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END"""
END_OF_DAY_REPORTS_SQL = f"""
WITH lines AS (
  SELECT {_DAY} AS day, upper(trim(category, ' ')) AS category, CASE WHEN NOT isnan(price) THEN quantity * price END AS revenue,
         CASE WHEN NOT isnan(price) THEN quantity * CAST(price AS DECIMAL(24,6)) END AS exact
  FROM shop_transactions),
ranked AS (
  SELECT day, category, row_number() OVER (PARTITION BY day ORDER BY round(sum(exact), 2) DESC, category) AS rn
  FROM lines WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY day, category),
active AS (
  SELECT CAST(transaction_date AS DATE) AS day, count(DISTINCT customer_id) AS n FROM payments
  WHERE customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY 1)
SELECT l.day AS report_date, 'sales_report_' || strftime(l.day, '%Y-%m-%d') AS report_name, coalesce(sum(revenue), 0) AS daily_revenue,
       count(*) AS sales_lines, any_value(r.category) AS top_category, coalesce(any_value(a.n), 0) AS active_customers
FROM lines l LEFT JOIN ranked r ON r.day = l.day AND rn = 1 LEFT JOIN active a ON a.day = l.day
WHERE l.day IS NOT NULL GROUP BY l.day
"""

CATEGORY_REVENUE_ALERTS_SQL = f"""
WITH daily AS ({DAILY_CATEGORY_REVENUE_SQL}),
days AS (SELECT category, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM daily GROUP BY category),
filled AS (SELECT category, sale_date, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN daily USING (category, sale_date)),
seen AS (
  SELECT sale_date, category, revenue, avg(revenue) OVER w AS expected_revenue, stddev_samp(revenue) OVER w AS deviation, count(*) OVER w AS n
  FROM filled WINDOW w AS (PARTITION BY category ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT sale_date, category, revenue, expected_revenue, deviation FROM seen
WHERE n = 28 AND abs(revenue - expected_revenue) > 3 * deviation + 0.01
"""
