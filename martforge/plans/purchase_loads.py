"""Monthly loads of member purchases into one lasting store, with a log of what each load did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import utc_day
from martforge.operators.merges import new_rows
from martforge.plans.members import PURCHASE_ORDER, eligible_purchases
from martforge.sources.files import read_if_written
from martforge.sources.tables import SCHEMAS, read_table
from martforge.sources.workspace import run_folder

LOG_SCHEMA = "load_month date, offered long, inserted long, ignored long, rejected long, stored_total long"


def _schema() -> str:
    return f"{SCHEMAS['member_purchases']}, load_month date"


def load_month(spark: SparkSession, store: str, month: dt.date | None, batch: DataFrame, members: DataFrame) -> None:
    """Add the batch's valid purchases whose id the store lacks, and log the load.

    store: folder of the lasting table and its log, made by the first load. Stored rows are never rewritten: a load only
    appends files under its own month. A load that stopped before it was logged can be run again; what it had
    already stored is then logged with the rest.
    """
    of_load = F.col("load_month").eqNullSafe(F.lit(month).cast("date"))
    table, log = f"{store}/purchases", f"{store}/log"
    eligible = eligible_purchases(members, batch).withColumn("load_month", F.lit(month).cast("date"))
    new_rows(read_if_written(spark, table, _schema()), eligible, "id", PURCHASE_ORDER).write.mode("append").partitionBy("load_month").parquet(table)
    stored = read_if_written(spark, table, _schema()).agg(F.count(F.lit(1)).alias("all"), F.count_if(of_load).alias("own")).first()
    logged = read_if_written(spark, log, LOG_SCHEMA).filter(of_load).agg(F.sum("inserted")).first()[0] or 0
    offered, valid, inserted = batch.count(), eligible.count(), stored["own"] - logged
    row = (month, offered, inserted, valid - inserted, offered - valid, stored["all"])
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def load_all_months(spark: SparkSession, store: str, landed: str, members: DataFrame) -> DataFrame:
    """Load every month of a landed table (partitioned by load_month), oldest first and undated rows last."""
    purchases = read_if_written(spark, landed, _schema())
    months = [r[0] for r in purchases.select("load_month").distinct().orderBy(F.asc_nulls_last("load_month")).collect()]
    for month in months:
        batch = purchases.filter(F.col("load_month").eqNullSafe(F.lit(month).cast("date"))).drop("load_month")
        load_month(spark, store, month, batch, members)
    return read_if_written(spark, f"{store}/log", LOG_SCHEMA)


def member_purchase_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all purchases month by month into a new store and return its log."""
    out = run_folder(spark, "purchase_loads")
    purchases = read_table(spark, source_dir, "member_purchases")
    purchases.withColumn("load_month", F.trunc(utc_day("purchase_date"), "month")).write.partitionBy("load_month").parquet(f"{out}/landed")
    return load_all_months(spark, f"{out}/store", f"{out}/landed", read_table(spark, source_dir, "members"))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

# An id is inserted by the first load that offers a valid row of it.
MEMBER_PURCHASE_LOADS_SQL = """
WITH offered AS (
  SELECT id, CAST(date_trunc('month', purchase_date) AS DATE) AS load_month,
         coalesce(product IS NOT NULL AND price > 0 AND quantity > 0 AND customer_id IN (SELECT id FROM members), false) AS valid
  FROM member_purchases),
first_loads AS (SELECT id, min(coalesce(load_month, DATE '9999-12-01')) AS load_month FROM offered WHERE valid GROUP BY id),
inserts AS (SELECT load_month, count(*) AS n FROM first_loads GROUP BY load_month),
loads AS (
  SELECT o.load_month, count(*) AS offered, coalesce(any_value(n), 0) AS inserted, count(*) FILTER (WHERE valid) AS valid
  FROM offered o LEFT JOIN inserts i ON coalesce(o.load_month, DATE '9999-12-01') = i.load_month GROUP BY o.load_month)
SELECT load_month, offered, inserted, valid - inserted AS ignored, offered - valid AS rejected,
       CAST(sum(inserted) OVER (ORDER BY load_month NULLS LAST) AS BIGINT) AS stored_total
FROM loads
"""
