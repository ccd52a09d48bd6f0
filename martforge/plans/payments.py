"""Payment feed jobs: validation with quarantine, a monitored filter, lineage-audited cleaning,
freshness, data intervals, multi-grain totals, incremental upserts and approximate daily reach."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import MONEY, nan_to_null, round_money, utc_day
from martforge.functions.intervals import daily_at
from martforge.operators.merges import upsert_replace
from martforge.operators.quality import CheckFailed, filter_with_metrics, invalid_with_reasons
from martforge.sources.published import PublishedTables
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

log = logging.getLogger(__name__)

BOOKMARK = "2024-07-01 00:00:00"
FRESHNESS_AS_OF = "2024-12-31 23:50:00"
INTERVAL_OFFSET_HOURS = 6
RUN_ID = "run-0001"
LINEAGE_SCHEMA = (
    "run_id string, source string, source_record_count bigint, filter_input_count bigint, filter_output_count bigint, "
    "target_record_count bigint"
)
PAYMENT_COLUMNS = ["payment_id", "customer_id", "transaction_date", "amount", "status", "created_at"]


def _payments(spark, source_dir):
    return read_table(spark, source_dir, "payments")


def positive_amount() -> Column:
    """amount > 0; NULL and NaN are not positive (Spark orders NaN above every number)."""
    return F.coalesce((F.col("amount") > 0) & ~F.isnan("amount"), F.lit(False))


# ---- validation -------------------------------------------------------------------------------------

def validation_rules() -> dict:
    """Conditions that make a payment invalid. Amount 0, NULL or NaN amounts and NULL status alone pass."""
    return {
        "negative_amount": F.col("amount") < 0,
        "null_customer": F.col("customer_id").isNull(),
        "null_date": F.col("transaction_date").isNull(),
    }


def validate_payments(payments: DataFrame) -> DataFrame:
    """Every row with the sorted list of rules it breaks (empty when valid)."""
    return invalid_with_reasons(payments, validation_rules())


def payment_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid payments apart from valid ones, report whether validation passed, and return
    the quarantined rows with their reasons."""
    out = run_folder(spark, "payment_validation")
    checked = validate_payments(_payments(spark, source_dir))
    flagged = checked.withColumn("is_valid", F.size("reasons") == 0)
    flagged.write.mode("overwrite").partitionBy("is_valid").parquet(f"{out}/checked")
    quarantine = spark.read.schema(flagged.schema).parquet(f"{out}/checked").filter("not is_valid")
    passed = quarantine.isEmpty()
    log.info("payment validation %s", "passed" if passed else "found invalid rows")
    return quarantine.select(*PAYMENT_COLUMNS, "reasons")


def monitored_filter_report(spark: SparkSession, payments: DataFrame, out: str) -> DataFrame:
    """Write payments with a positive amount and report rows in, kept, rejected and the rate, counted
    while writing (observed metrics, no second scan)."""
    metrics = filter_with_metrics(payments, positive_amount(), lambda kept: kept.write.mode("overwrite").parquet(out))
    rate = metrics.input_count / metrics.seconds if metrics.seconds else float("inf")
    log.info("filtered %d rows in %.2f s (%.0f rows/s), rejected %d", metrics.input_count, metrics.seconds, rate,
             metrics.rejected_count)
    return spark.createDataFrame(
        [(metrics.input_count, metrics.kept_count, metrics.rejected_count,
          metrics.rejected_count / metrics.input_count if metrics.input_count else None)],
        "input_count bigint, kept_count bigint, rejected_count bigint, rejection_rate double",
    )


def monitored_payment_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep positive payments and report how many were rejected."""
    return monitored_filter_report(spark, _payments(spark, source_dir), run_folder(spark, "positive_payments"))


def lineage_audited_clean_of(spark: SparkSession, payments: DataFrame, out: str, run_id: str = RUN_ID) -> DataFrame:
    """Keep positive payments, write them, and save one flat lineage record as JSON next to them: the counts that
    are returned, when the run started and ended, and the columns it read."""
    started = dt.datetime.now(dt.timezone.utc)
    metrics = filter_with_metrics(payments, positive_amount(),
                                  lambda kept: kept.write.mode("overwrite").parquet(f"{out}/payments_clean"))
    target = spark.read.parquet(f"{out}/payments_clean").count()
    ended = dt.datetime.now(dt.timezone.utc)
    counts = spark.createDataFrame(
        [(run_id, "payments", metrics.input_count, metrics.input_count, metrics.kept_count, target)], LINEAGE_SCHEMA)
    columns = ", ".join(f"{name} {kind}" for name, kind in payments.dtypes)
    (
        counts.withColumns({"started_at": F.lit(started), "ended_at": F.lit(ended), "source_schema": F.lit(columns)})
        .coalesce(1).write.mode("overwrite").json(f"{out}/lineage")
    )
    return counts


def lineage_audited_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep positive payments and record the run's lineage."""
    return lineage_audited_clean_of(spark, _payments(spark, source_dir), run_folder(spark, "lineage_clean"))


# ---- freshness, intervals, grains -------------------------------------------------------------------


def freshness_of(payments: DataFrame, as_of: str = FRESHNESS_AS_OF, minutes: int = 10) -> DataFrame:
    """Rows that arrived in (as_of - minutes, as_of], the latest arrival at or before as_of, and whether
    anything arrived."""
    now = F.lit(as_of).cast("timestamp")
    start = now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    created = F.col("created_at")
    return payments.agg(
        F.count_if((created > start) & (created <= now)).alias("recent_rows"),
        F.max(F.when(created <= now, created)).alias("latest_created_at"),
    ).withColumn("passed", F.col("recent_rows") > 0)


def require_fresh(report: DataFrame) -> DataFrame:
    """The gate: stop the run when nothing arrived in the window."""
    row = report.first()
    if not row["passed"]:
        raise CheckFailed(f"no payments arrived in the freshness window; latest {row['latest_created_at']}")
    return report


def payment_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The freshness report, also when the check fails; loads that wait for fresh payments stop on it."""
    report = freshness_of(_payments(spark, source_dir))
    if not report.first()["passed"]:
        log.error("payments are stale: nothing arrived in the ten minutes before %s", FRESHNESS_AS_OF)
    return report


def assign_intervals_of(payments: DataFrame, offset_hours: int = INTERVAL_OFFSET_HOURS, schedule=None) -> DataFrame:
    """Each payment with the data interval that holds its event time: by default daily from the offset
    hour; any schedule of `functions.intervals` can be passed instead (NULL times get NULL intervals)."""
    start, end = (schedule or (lambda t: daily_at(t, offset_hours)))("transaction_date")
    return payments.select("payment_id", "transaction_date", start.alias("interval_start"), end.alias("interval_end"))


def assign_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily data intervals starting 06:00 UTC for every payment."""
    return assign_intervals_of(_payments(spark, source_dir))


def multi_grain_totals_of(payments: DataFrame) -> DataFrame:
    """Hourly totals, rolled up from the hourly table into days and Monday weeks (so the roll-up law
    holds by construction and the raw rows are scanned once)."""
    hourly = (
        payments.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.date_trunc("hour", "transaction_date").alias("period_start"))
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum(nan_to_null("amount")).alias("amount_total"))
    )

    def roll(unit: str) -> DataFrame:
        return hourly.groupBy(F.date_trunc(unit, "period_start").alias("period_start")).agg(
            F.sum("payment_count").alias("payment_count"), F.sum("amount_total").alias("amount_total")
        ).select(F.lit(unit).alias("grain"), "*")

    return hourly.select(F.lit("hour").alias("grain"), "*").unionByName(roll("day")).unionByName(roll("week"))


def multi_grain_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment totals per hour, day and Monday week."""
    return multi_grain_totals_of(_payments(spark, source_dir))


def approx_daily_customers_of(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct customers per UTC day (HyperLogLog++ sketches merged across
    tasks; memory per group is fixed by `rsd`, not by the data)."""
    return (
        payments.filter(F.col("transaction_date").isNotNull())
        .groupBy(utc_day("transaction_date").alias("payment_day"))
        .agg(F.count(F.lit(1)).alias("payment_rows"), F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact payments and approximate distinct customers per UTC day."""
    return approx_daily_customers_of(_payments(spark, source_dir))


# ---- status funnel and arrival delays ---------------------------------------------------------------

STATUSES = ["completed", "pending", "refunded", "failed"]  # payment states after normalising case and spaces


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment: re-deliveries are identical copies, removed map-side before the shuffle."""
    return payments.dropDuplicates()


def status_funnel_of(payments: DataFrame) -> DataFrame:
    """Per UTC day of event time: distinct payments by normalised status, other or missing statuses,
    and the refund and failure rates."""
    status = F.lower(F.trim("status"))
    counts = [F.count_if(status == s).alias(s) for s in STATUSES]
    return (
        distinct_payments(payments)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy(utc_day("transaction_date").alias("payment_day"))
        .agg(F.count(F.lit(1)).alias("payments"), *counts,
             F.count_if(status.isNull() | ~status.isin(*STATUSES)).alias("other_status"))
        .withColumn("refund_rate", F.col("refunded") / F.col("payments"))
        .withColumn("failure_rate", F.col("failed") / F.col("payments"))
    )


def payment_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payments per day by normalised status, with refund and failure rates."""
    return status_funnel_of(_payments(spark, source_dir))


def arrival_profile_of(payments: DataFrame) -> DataFrame:
    """Per UTC day of event time: distinct payments, mean and largest arrival delay in seconds, and the
    share arriving more than one hour, two hours and one day after their event time."""
    delay = (F.unix_micros("created_at") - F.unix_micros("transaction_date")) / 1_000_000
    return (
        distinct_payments(payments)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy(utc_day("transaction_date").alias("payment_day"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.avg(delay).alias("mean_delay_s"),
            F.max(delay).cast("double").alias("max_delay_s"),
            F.avg((delay > 3600).cast("double")).alias("share_over_1h"),
            F.avg((delay > 7200).cast("double")).alias("share_over_2h"),
            F.avg((delay > 86400).cast("double")).alias("share_over_1d"),
        )
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late payments arrive after their event time, per day."""
    return arrival_profile_of(_payments(spark, source_dir))


def customer_balance_of(payments: DataFrame) -> DataFrame:
    """Per customer (NULL customer one group): distinct payments, completed, pending, refunded and failed
    payments, completed and refunded amounts of valid payments (amount above 0, exact, rounded half up),
    net = completed - refunded, and the first and last event time. Partial sums are combined map-side, so
    the house account ships one row per task."""
    status = F.lower(F.trim("status"))
    amount = nan_to_null("amount")
    valid = F.when(amount > 0, amount.cast(MONEY))
    completed = F.coalesce(F.sum(F.when(status == "completed", valid)), F.lit(0))
    refunded = F.coalesce(F.sum(F.when(status == "refunded", valid)), F.lit(0))
    return (
        distinct_payments(payments)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            *[F.count_if(status == s).alias(s) for s in STATUSES],
            round_money(completed).alias("completed_amount"),
            round_money(refunded).alias("refunded_amount"),
            round_money(completed - refunded).alias("net_amount"),
            F.min("transaction_date").alias("first_payment"),
            F.max("transaction_date").alias("last_payment"),
        )
    )


def customer_payment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer paid, had refunded and still owes in pending payments, to follow up balances."""
    return customer_balance_of(_payments(spark, source_dir))


# ---- incremental upsert -----------------------------------------------------------------------------


def incremental_load(source: DataFrame, store: PublishedTables, ts: str = "created_at", key: str = "customer_id",
                     fresh_as_of: str | None = None) -> bool:
    """Take source rows strictly newer than the store's bookmark, replace the stored rows of their keys, and
    publish the table together with the new bookmark (the largest time taken, in microseconds). Returns False,
    writing nothing, when no row is newer. A run that fails before that leaves table and bookmark unchanged, so
    rerunning it gives the same table. With `fresh_as_of` the load waits for fresh payments: it fails before
    writing anything when none arrived up to that time."""
    if fresh_as_of is not None:
        require_fresh(freshness_of(source, fresh_as_of))
    current = store.current()
    mark = current["notes"]["bookmark"] if current else None
    batch = source.filter(F.col(ts) > F.timestamp_micros(F.lit(mark))) if mark is not None else source
    newest = batch.agg(F.unix_micros(F.max(ts))).first()[0]
    if newest is None:
        log.info("nothing newer than %s", mark)
        return False
    stored = store.read("rows")
    store.publish({"rows": batch if stored is None else upsert_replace(stored, batch, key)}, {"bookmark": newest})
    return True


def initial_load(store: PublishedTables, rows: DataFrame, bookmark: str) -> None:
    """Store the rows known at the bookmark, with that bookmark."""
    known_at = dt.datetime.fromisoformat(bookmark).replace(tzinfo=dt.timezone.utc)
    store.publish({"rows": rows}, {"bookmark": int(known_at.timestamp()) * 1_000_000})


def incremental_payment_upsert(spark: SparkSession, source_dir: str, bookmark: str = BOOKMARK) -> DataFrame:
    """Store the payments known at the bookmark, then run one incremental load of everything newer."""
    payments = _payments(spark, source_dir).select(*PAYMENT_COLUMNS)
    store = PublishedTables(spark, run_folder(spark, "payments_upsert"))
    initial_load(store, payments.filter(F.col("created_at") <= F.lit(bookmark).cast("timestamp")), bookmark)
    incremental_load(payments, store)
    return store.read("rows").select(*PAYMENT_COLUMNS)


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

PAYMENT_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, list_filter([CASE WHEN amount < 0 THEN 'negative_amount' END, CASE WHEN customer_id IS NULL THEN 'null_customer' END,
                         CASE WHEN transaction_date IS NULL THEN 'null_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM payments) WHERE len(reasons) > 0
"""

MONITORED_PAYMENT_FILTER_SQL = """
SELECT count(*) AS input_count, count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS kept_count,
       count(*) - count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS rejected_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount))) / count(*) END AS rejection_rate
FROM payments
"""

LINEAGE_AUDITED_CLEAN_SQL = """
SELECT 'run-0001' AS run_id, 'payments' AS source, count(*) AS source_record_count, count(*) AS filter_input_count,
       count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS filter_output_count,
       count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS target_record_count
FROM payments
"""

PAYMENT_FRESHNESS_SQL = """
SELECT count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-12-31 23:40:00+00' AND created_at <= TIMESTAMPTZ '2024-12-31 23:50:00+00') AS recent_rows,
       max(created_at) FILTER (WHERE created_at <= TIMESTAMPTZ '2024-12-31 23:50:00+00') AS latest_created_at,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-12-31 23:40:00+00' AND created_at <= TIMESTAMPTZ '2024-12-31 23:50:00+00') > 0 AS passed
FROM payments
"""

ASSIGN_INTERVALS_SQL = """
SELECT payment_id, transaction_date,
       date_trunc('day', transaction_date - INTERVAL 6 HOUR) + INTERVAL 6 HOUR AS interval_start,
       date_trunc('day', transaction_date - INTERVAL 6 HOUR) + INTERVAL 30 HOUR AS interval_end
FROM payments
"""

MULTI_GRAIN_TOTALS_SQL = """
WITH p AS (SELECT transaction_date AS t, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM payments WHERE transaction_date IS NOT NULL)
SELECT 'hour' AS grain, date_trunc('hour', t) AS period_start, count(*) AS payment_count, sum(a) AS amount_total FROM p GROUP BY 2
UNION ALL SELECT 'day', date_trunc('day', t), count(*), sum(a) FROM p GROUP BY 2
UNION ALL SELECT 'week', date_trunc('week', t), count(*), sum(a) FROM p GROUP BY 2
"""

INCREMENTAL_PAYMENT_UPSERT_SQL = """
WITH stored AS (SELECT * FROM payments WHERE created_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
batch AS (SELECT * FROM payments WHERE created_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT * FROM stored WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM batch WHERE customer_id IS NOT NULL)
UNION ALL SELECT * FROM batch
"""

PAYMENT_STATUS_FUNNEL_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE transaction_date IS NOT NULL),
s AS (SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS payment_day, lower(trim(status)) AS st FROM p)
SELECT payment_day, count(*) AS payments, count(*) FILTER (WHERE st = 'completed') AS completed,
       count(*) FILTER (WHERE st = 'pending') AS pending, count(*) FILTER (WHERE st = 'refunded') AS refunded,
       count(*) FILTER (WHERE st = 'failed') AS failed,
       count(*) FILTER (WHERE st IS NULL OR st NOT IN ('completed', 'pending', 'refunded', 'failed')) AS other_status,
       count(*) FILTER (WHERE st = 'refunded') / count(*) AS refund_rate,
       count(*) FILTER (WHERE st = 'failed') / count(*) AS failure_rate
FROM s GROUP BY payment_day
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE transaction_date IS NOT NULL),
d AS (SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS payment_day,
             (epoch_us(created_at) - epoch_us(transaction_date)) / 1e6 AS delay FROM p)
SELECT payment_day, count(*) AS payments, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       avg(CASE WHEN delay > 3600 THEN 1.0 ELSE 0.0 END) AS share_over_1h,
       avg(CASE WHEN delay > 7200 THEN 1.0 ELSE 0.0 END) AS share_over_2h,
       avg(CASE WHEN delay > 86400 THEN 1.0 ELSE 0.0 END) AS share_over_1d
FROM d GROUP BY payment_day
"""

CUSTOMER_PAYMENT_BALANCE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
s AS (SELECT customer_id, transaction_date, lower(trim(status)) AS st,
             CASE WHEN amount > 0 AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(30,6)) END AS v FROM p)
SELECT customer_id, count(*) AS payments, count(*) FILTER (WHERE st = 'completed') AS completed,
       count(*) FILTER (WHERE st = 'pending') AS pending, count(*) FILTER (WHERE st = 'refunded') AS refunded,
       count(*) FILTER (WHERE st = 'failed') AS failed,
       CAST(round(coalesce(sum(v) FILTER (WHERE st = 'completed'), 0), 2) AS DOUBLE) AS completed_amount,
       CAST(round(coalesce(sum(v) FILTER (WHERE st = 'refunded'), 0), 2) AS DOUBLE) AS refunded_amount,
       CAST(round(coalesce(sum(v) FILTER (WHERE st = 'completed'), 0)
                  - coalesce(sum(v) FILTER (WHERE st = 'refunded'), 0), 2) AS DOUBLE) AS net_amount,
       min(transaction_date) AS first_payment, max(transaction_date) AS last_payment
FROM s GROUP BY customer_id
"""
