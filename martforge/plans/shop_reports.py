"""Reports over shop sales lines, the customer master and payments: daily and category summaries with a
database load, daily catch-up with backfill, top customers, filters, de-duplication, orphan lines,
customer engagement, registration cohorts and customer identity clusters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import MONEY, clean_upper, money_product, nan_to_null, strict_date, utc_day
from martforge.operators.components import connected_components
from martforge.operators.joins import unmatched_rows
from martforge.operators.transforms import filter_above, filter_between, top_k
from martforge.plans.sales_marts import duck_rounded_mean
from martforge.sources.files import TableTarget, read_if_written, refresh_table
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder, stage

log = logging.getLogger(__name__)

CATCHUP_START = "2024-01-01"
CATCHUP_AS_OF = "2024-12-31"


def _sales(spark, source_dir):
    return read_table(spark, source_dir, "shop_transactions")


# ---- daily and category summaries -----------------------------------------------------------------


def daily_category_revenue_of(sales: DataFrame) -> DataFrame:
    """Revenue (unrounded) and lines per exact sale day and normalised category."""
    return (
        sales.select(
            strict_date("transaction_date").alias("sale_date"),
            clean_upper("category").alias("category"),
            (F.col("quantity") * nan_to_null("price")).alias("revenue"),
        )
        .filter(F.col("sale_date").isNotNull() & F.col("category").isNotNull())
        .groupBy("sale_date", "category")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    )


def price_drift_of(sales: DataFrame) -> DataFrame:
    """Per normalised category and calendar month of an exact sale day: lines with a valid unit price
    (above 0), their mean unit price (exact, rounded half up to cents), the previous month with such lines
    and its mean, and the change in percent between the unrounded means (NULL for a category's first
    month). Lines are combined per (category, month) first, so the per-category window sees one row per
    month however hot a category is."""
    monthly = (
        sales.select(
            clean_upper("category").alias("category"),
            F.trunc(strict_date("transaction_date"), "month").alias("sale_month"),
            nan_to_null("price").cast(MONEY).alias("price"),
        )
        .filter(F.col("category").isNotNull() & F.col("sale_month").isNotNull() & (F.col("price") > 0))
        .groupBy("category", "sale_month")
        .agg(F.count(F.lit(1)).alias("line_count"), F.avg("price").alias("mean_price"),
             F.sum("price").cast("double").alias("price_sum"))
    )
    prev = Window.partitionBy("category").orderBy("sale_month")
    n, total = F.col("line_count").cast("double"), F.col("price_sum")
    prev_n, prev_total = F.lag(n).over(prev), F.lag(total).over(prev)
    # Change of the means from the exact sums: (S/n - S'/n') / (S'/n') = (S·n' - S'·n) / (S'·n).
    change = F.try_divide(total * prev_n - prev_total * n, prev_total * n) * 100
    return monthly.select(
        "category", "sale_month", "line_count", F.round("mean_price", 2).cast("double").alias("avg_price"),
        F.lag("sale_month").over(prev).alias("prev_month"),
        F.round(F.lag("mean_price").over(prev), 2).cast("double").alias("prev_avg_price"),
        change.alias("price_change_pct"),
    )


def category_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month mean unit price per category, to spot repricing."""
    return price_drift_of(_sales(spark, source_dir))


def daily_sales_of(sales: DataFrame) -> DataFrame:
    """The daily summary table: revenue rounded half up and line count per exact sale day."""
    return (
        sales.select(strict_date("transaction_date").alias("sale_date"), money_product("quantity", "price").alias("m"))
        .filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.round(F.sum("m"), 2).cast("decimal(38,2)").alias("daily_revenue"),
            F.count(F.lit(1)).cast("int").alias("daily_sales"),
        )
    )


def category_summary_of(sales: DataFrame) -> DataFrame:
    """The category table: per stored category (NULL left out, it is the key), rounded revenue, line
    count and mean unit price."""
    return (
        sales.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.round(F.sum(money_product("quantity", "price")), 2).cast("decimal(38,2)").alias("total_revenue"),
            F.count(F.lit(1)).cast("int").alias("product_count"),
            F.round(F.avg(nan_to_null("price").cast(MONEY)), 2).cast("decimal(38,2)").alias("avg_price"),
        )
    )


def load_summary_tables(spark: SparkSession, sales: DataFrame, store: str | None = None, url: str | None = None,
                        properties: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Refresh the category and daily summary tables (created if absent, emptied, loaded with a load
    time) and read both back. Revenue is decimal(38,2), which cannot overflow as data grows."""
    cat = refresh_table(spark, category_summary_of(sales), TableTarget("category_summary", url, store, properties))
    day = refresh_table(spark, daily_sales_of(sales), TableTarget("daily_summary", url, store, properties))
    log.info("loaded %d categories and %d days", cat.count(), day.count())
    return cat, day


def daily_category_db_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both summary tables into the table store and return the category table as loaded."""
    cat, _ = load_summary_tables(spark, _sales(spark, source_dir), store=run_folder(spark, "summary_tables"))
    return cat.select("category", "total_revenue", "product_count", "avg_price")


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily summary table: rounded revenue and lines per exact sale day."""
    return daily_sales_of(_sales(spark, source_dir))


def daily_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded revenue and lines per sale day and normalised category."""
    return daily_category_revenue_of(_sales(spark, source_dir))


# ---- catch-up and backfill ------------------------------------------------------------------------


def days_between(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every day of [start, end] as a one-column table, generated by the executors."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("sale_date")
    )


def daily_totals_for(sales: DataFrame, days: DataFrame, start: str, end: str) -> DataFrame:
    """The daily total of each of the days, which lie in [start, end]; days without sales included (revenue 0,
    0 lines). Exact day texts sort like days, so the range also filters the stored text in the scan."""
    per_day = (
        sales.filter(F.col("transaction_date").between(start, end))
        .select(strict_date("transaction_date").alias("sale_date"), money_product("quantity", "price").alias("m"))
        .filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.sum("m").alias("m"), F.count(F.lit(1)).alias("n"))
    )
    return days.join(per_day, "sale_date", "left").select(
        "sale_date",
        F.round(F.coalesce(F.col("m"), F.lit(0)), 2).cast("decimal(38,2)").alias("daily_revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("daily_sales"),
    )


DAILY_OUTPUT_SCHEMA = "daily_revenue decimal(38,2), daily_sales bigint, sale_date date"


def missing_days(spark: SparkSession, output: str, start: str, end: str) -> DataFrame:
    """Days of the range with no output partition yet."""
    done = read_if_written(spark, output, DAILY_OUTPUT_SCHEMA).select("sale_date").distinct()
    return days_between(spark, start, end).join(done, "sale_date", "left_anti")


def backfill_daily(spark: SparkSession, sales: DataFrame, output: str, start: str, end: str,
                   days: DataFrame | None = None, writers: int = 64) -> None:
    """Recompute [start, end], or only the given days of it, and replace exactly those day partitions. Each day
    gets a row, so a day that became empty overwrites its old output; a rerun writes identical files. Days are
    spread over `writers` tasks (one file per day), so a long backfill writes its partitions in parallel."""
    days = days_between(spark, start, end) if days is None else days
    totals = daily_totals_for(sales, days, start, end).repartition(writers, "sale_date")
    totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").parquet(output)


def catch_up(spark: SparkSession, sales: DataFrame, output: str, start: str, as_of: str) -> DataFrame:
    """Fill the missing days from start to as_of in one job, leaving all others as they are, then return the
    range as stored."""
    missing = stage(missing_days(spark, output, start, as_of), "missing_days")
    first, last, n = missing.agg(F.min("sale_date"), F.max("sale_date"), F.count("sale_date")).first()
    if n:
        log.info("catching up %d days from %s to %s", n, first, last)
        backfill_daily(spark, sales, output, str(first), str(last), missing)
    return (
        spark.read.schema(DAILY_OUTPUT_SCHEMA)
        .parquet(output)
        .filter(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(as_of).cast("date")))
        .select("sale_date", "daily_revenue", "daily_sales")
    )


def daily_sales_catchup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch up the daily sales totals of 2024 into a day-partitioned output and return them."""
    out = run_folder(spark, "daily_sales")
    return catch_up(spark, _sales(spark, source_dir), out, CATCHUP_START, CATCHUP_AS_OF)


# ---- customers, filters and de-duplication --------------------------------------------------------


def top_customers_of(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the highest revenue, ties by id, ranked."""
    revenue = F.col("quantity") * nan_to_null("price")
    per_customer = (
        sales.filter(F.col("customer_id").isNotNull() & revenue.isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(revenue).alias("total_revenue"))
    )
    return top_k(per_customer, "total_revenue", k, ["customer_id"]).select("rank", "customer_id", "total_revenue")


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five customers with the highest sales revenue."""
    return top_customers_of(_sales(spark, source_dir))


def high_price_spend(spark: SparkSession, source_dir: str, threshold: float = 1000) -> DataFrame:
    """Per stored customer id (NULL one group), the sum of unit prices of lines priced above the threshold."""
    lines = filter_above(_sales(spark, source_dir), "price", threshold)
    return lines.groupBy("customer_id").agg(F.sum("price").alias("high_price_spend"))


def price_band_filter(spark: SparkSession, source_dir: str, min_value: float = 50, max_value: float = 500,
                      column: str = "price") -> DataFrame:
    """Sales lines whose unit price lies in the inclusive band."""
    return filter_between(_sales(spark, source_dir), column, min_value, max_value)


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer id (exact text) is not in the master; NULL ids included."""
    customers = read_table(spark, source_dir, "shop_customers")
    return unmatched_rows(_sales(spark, source_dir), customers, "customer_id")


def repeat_interval_of(sales: DataFrame) -> DataFrame:
    """Per customer with at least two sale days: their number and the exact median of the days between one and
    the next. Lines become distinct days before the window, so a busy customer brings a row per day at most."""
    days = (
        sales.select("customer_id", strict_date("transaction_date").alias("sale_date"))
        .filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .distinct()
    )
    before = F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    return (
        days.withColumn("interval_days", F.datediff("sale_date", before))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sale_days"), F.median("interval_days").alias("median_interval_days"))
        .filter(F.col("sale_days") >= 2)
    )


def customer_repeat_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days usually pass between a customer's sale days, to time re-engagement."""
    return repeat_interval_of(_sales(spark, source_dir))


def dedup_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, NaN equals NaN) and how often it occurs. Copies are
    merged map-side before the shuffle, so a hot group of copies ships one row per task."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-duplicated sales lines, log how many rows were removed, return the written table."""
    out = run_folder(spark, "dedup_transactions")
    rows = Observation("rows")
    (
        dedup_rows(_sales(spark, source_dir))
        .observe(rows, F.coalesce(F.sum("copies"), F.lit(0)).alias("read"), F.count(F.lit(1)).alias("kept"))
        .drop("copies").write.mode("overwrite").parquet(out)
    )
    log.info("removed %d repeated rows of %d", rows.get["read"] - rows.get["kept"], rows.get["read"])
    return spark.read.parquet(out)


# ---- engagement, cohorts, identity ----------------------------------------------------------------


def customer_engagement_of(customers: DataFrame, payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Every distinct customer id of the master with its payment activity and distinct-line purchase
    totals. Each fact is aggregated per customer before it is joined, so the joins are one row per key."""
    ids = customers.select("customer_id").distinct()
    pay = (
        payments.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("payment_id").alias("payment_count"),
            F.count_distinct(utc_day("transaction_date")).alias("active_days"),
            F.max("transaction_date").alias("last_payment_at"),
        )
    )
    lines = (
        sales.filter(F.col("customer_id").isNotNull())
        .dropDuplicates()
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum(F.col("quantity") * nan_to_null("price")).alias("transaction_revenue"),
        )
    )
    return ids.join(pay, "customer_id", "left").join(lines, "customer_id", "left").select(
        "customer_id",
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
        "last_payment_at",
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        "transaction_revenue",
    )


def customer_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment activity and purchase totals for every customer of the master."""
    return customer_engagement_of(
        read_table(spark, source_dir, "shop_customers"), read_table(spark, source_dir, "payments"), _sales(spark, source_dir)
    )


def _month_index(d) -> Column:
    return F.year(d) * 12 + F.month(d)


def cohort_retention_of(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Registration-month cohorts and the share of each cohort paying in each later month."""
    cohorts = (
        customers.select("customer_id", strict_date("registration_date").alias("reg"))
        .filter(F.col("reg").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("reg"), "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        payments.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.trunc(utc_day("transaction_date"), "month").alias("month"))
        .distinct()
    )
    return (
        active.join(cohorts, "customer_id")
        .withColumn("month_offset", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"))
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month", "month_offset", "active_customers", "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration cohorts and their monthly paying share."""
    return cohort_retention_of(read_table(spark, source_dir, "shop_customers"), read_table(spark, source_dir, "payments"))


def normalise_text(c) -> Column:
    """Trim, lower-case and collapse inner white-space runs (Unicode white space) to one space."""
    collapsed = F.regexp_replace(F.lower(F.col(c) if isinstance(c, str) else c), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def identity_clusters_of(customers: DataFrame) -> DataFrame:
    """Customer ids linked by a shared e-mail, or a shared name and city, grouped transitively."""
    norm = customers.select(
        F.col("customer_id").alias("id"),
        normalise_text("email").alias("email"),
        normalise_text("customer_name").alias("name"),
        normalise_text("city").alias("city"),
    )
    by_email = norm.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "id", F.concat(F.lit("e:"), "email").alias("key")
    )
    by_place = norm.filter(
        F.col("name").isNotNull() & (F.col("name") != "") & F.col("city").isNotNull() & (F.col("city") != "")
    ).select("id", F.concat(F.lit("n:"), "name", F.lit("\u0001"), "city").alias("key"))
    comp = connected_components(norm.select("id"), by_email.unionByName(by_place))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids grouped by shared e-mail or shared name and city."""
    return identity_clusters_of(read_table(spark, source_dir, "shop_customers"))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
_PRICE = "CASE WHEN isnan(price) THEN NULL ELSE price END"


def duck_iso_day(c: str) -> str:
    """DuckDB text that reads an exact ISO day or gives NULL."""
    return _ISO.format(c=c)


DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT sale_date, category, sum(revenue) AS revenue, count(*) AS line_count FROM (
  SELECT {duck_iso_day('transaction_date')} AS sale_date, upper(trim(category, ' ')) AS category,
         quantity * {_PRICE} AS revenue FROM shop_transactions)
WHERE sale_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

DAILY_SALES_SUMMARY_SQL = f"""
SELECT sale_date, CAST(round(sum(quantity * CAST({_PRICE} AS DECIMAL(30,6))), 2) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(count(*) AS INTEGER) AS daily_sales
FROM (SELECT *, {duck_iso_day('transaction_date')} AS sale_date FROM shop_transactions)
WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

DAILY_CATEGORY_DB_LOAD_SQL = f"""
SELECT category, CAST(round(sum(quantity * CAST({_PRICE} AS DECIMAL(30,6))), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(*) AS INTEGER) AS product_count,
       CAST(CASE WHEN count({_PRICE}) > 0 THEN sign(sum(CAST(round({_PRICE} * 1000000) AS HUGEINT)))
            * ((2 * abs(sum(CAST(round({_PRICE} * 1000000) AS HUGEINT))) + count({_PRICE}) * 10000)
            // (2 * count({_PRICE}) * 10000)) END / 100 AS DECIMAL(38,2)) AS avg_price
FROM shop_transactions WHERE category IS NOT NULL GROUP BY category
"""

DAILY_SALES_CATCHUP_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS sale_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
s AS (SELECT {duck_iso_day('transaction_date')} AS sale_date, quantity * CAST({_PRICE} AS DECIMAL(30,6)) AS m
      FROM shop_transactions)
SELECT days.sale_date, CAST(round(coalesce(sum(m), 0), 2) AS DECIMAL(38,2)) AS daily_revenue,
       count(s.sale_date) AS daily_sales
FROM days LEFT JOIN s ON s.sale_date = days.sale_date GROUP BY days.sale_date
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, total_revenue
FROM (SELECT customer_id, sum(quantity * {_PRICE}) AS total_revenue FROM shop_transactions
      WHERE customer_id IS NOT NULL AND quantity * {_PRICE} IS NOT NULL GROUP BY customer_id)
ORDER BY total_revenue DESC, customer_id LIMIT 5
"""

HIGH_PRICE_SPEND_SQL = """
SELECT customer_id, sum(price) AS high_price_spend FROM shop_transactions
WHERE price > 1000 AND NOT isnan(price) GROUP BY customer_id
"""

PRICE_BAND_FILTER_SQL = """
SELECT * FROM shop_transactions WHERE price BETWEEN 50 AND 500 AND NOT isnan(price)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM shop_transactions t
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = t.customer_id)
"""

CUSTOMER_REPEAT_INTERVAL_SQL = r"""
SELECT customer_id, count(*) AS sale_days, median(interval_days) AS median_interval_days FROM (
  SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS interval_days FROM (
    SELECT DISTINCT customer_id, TRY_CAST(transaction_date AS DATE) AS d FROM shop_transactions
    WHERE customer_id IS NOT NULL AND regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
  WHERE d IS NOT NULL)
GROUP BY customer_id HAVING count(*) >= 2
"""

DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM shop_transactions"

CUSTOMER_ENGAGEMENT_SQL = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM shop_customers),
p AS (SELECT customer_id, count(DISTINCT payment_id) AS payment_count,
             count(DISTINCT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)) AS active_days,
             max(transaction_date) AS last_payment_at
      FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT customer_id, count(*) AS transaction_count, sum(quantity * {_PRICE}) AS transaction_revenue
      FROM (SELECT DISTINCT * FROM shop_transactions) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT ids.customer_id, coalesce(payment_count, 0) AS payment_count, coalesce(active_days, 0) AS active_days,
       last_payment_at, coalesce(transaction_count, 0) AS transaction_count, transaction_revenue
FROM ids LEFT JOIN p USING (customer_id) LEFT JOIN t USING (customer_id)
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, date_trunc('month', min({duck_iso_day('registration_date')})) AS cohort_month
           FROM shop_customers WHERE {duck_iso_day('registration_date')} IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)) AS month
      FROM payments WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
j AS (SELECT c.cohort_month, CAST((year(month) * 12 + month(month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
             a.customer_id FROM a JOIN c USING (customer_id))
SELECT CAST(j.cohort_month AS DATE) AS cohort_month, month_offset, count(*) AS active_customers, cohort_size,
       count(*) / cohort_size AS retention
FROM j JOIN sizes USING (cohort_month) WHERE month_offset >= 0 GROUP BY j.cohort_month, month_offset, cohort_size
"""

CATEGORY_PRICE_DRIFT_SQL = f"""
WITH l AS (
  SELECT upper(trim(category, ' ')) AS category, CAST(date_trunc('month', {duck_iso_day('transaction_date')}) AS DATE) AS sale_month,
         CAST({_PRICE} AS DECIMAL(30,6)) AS price FROM shop_transactions),
m AS (
  SELECT category, sale_month, count(*) AS line_count, {duck_rounded_mean('price')} AS avg_price,
         sum(CAST(round(price * 1000000) AS HUGEINT)) AS units
  FROM l WHERE category IS NOT NULL AND sale_month IS NOT NULL AND price > 0 GROUP BY ALL),
w AS (
  SELECT *, lag(sale_month) OVER c AS prev_month, lag(avg_price) OVER c AS prev_avg_price,
         lag(units) OVER c AS prev_units, lag(line_count) OVER c AS prev_count
  FROM m WINDOW c AS (PARTITION BY category ORDER BY sale_month))
SELECT category, sale_month, line_count, avg_price, prev_month, prev_avg_price,
       (CAST(units AS DOUBLE) * prev_count - CAST(prev_units AS DOUBLE) * line_count)
         / (CAST(prev_units AS DOUBLE) * line_count) * 100 AS price_change_pct
FROM w
"""
