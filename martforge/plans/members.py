"""Relational member and purchase jobs: load purchases under the table rules, summarise spend per member,
gate, filter, export and report; apply member change batches; delete with cascade; check constraints;
round-trip purchases through JSON."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import SPEND_TIERS, STATUS_VIP_ABOVE, tier, utc_day
from martforge.operators.joins import matched_rows
from martforge.operators.merges import cascade_delete, first_per_key, new_rows, upsert_columns
from martforge.operators.quality import enforce, row_count_gate, rule_counts
from martforge.sources.files import (
    read_if_written,
    read_json_records,
    run_concurrently,
    write_csv,
    write_json_records,
    write_parquet_tables,
)
from martforge.sources.tables import SCHEMAS, read_table
from martforge.sources.workspace import run_folder

log = logging.getLogger(__name__)

MIN_SPENT = 100
MIN_PURCHASES = 2
CASCADE_CUTOFF = "2021-01-01 00:00:00"
MEMBER_MIN_ROWS, PURCHASE_MIN_ROWS = 5, 10
PURCHASE_COLUMNS = ["id", "product", "price", "quantity", "customer_id", "purchase_date"]
# Display headers of the high-value export.
EXPORT_HEADERS = {
    "customer_id": "Customer ID", "name": "Name", "email": "Email",
    "total_purchases": "Total Purchases", "total_spent": "Total Spent",
}


def _tables(spark, source_dir):
    return read_table(spark, source_dir, "members"), read_table(spark, source_dir, "member_purchases")


# ---- loading and the per-member summary -----------------------------------------------------------


def purchase_rules(members: DataFrame | None = None) -> dict:
    """Row rules of the purchases table (conditions marking a rejected row)."""
    return {
        "not_null_product": F.col("product").isNull(),
        "not_null_price": F.col("price").isNull(),
        "not_null_quantity": F.col("quantity").isNull(),
        "not_null_customer_id": F.col("customer_id").isNull(),
        "check_price": F.col("price") <= 0,
        "check_quantity": F.col("quantity") <= 0,
    }


# Among purchases sharing an id, the one inserted first: lowest price, then the other columns.
PURCHASE_ORDER = ["price", "product", "quantity", "customer_id", "purchase_date"]


def eligible_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases that pass the table rules: required fields present, positive price and quantity, and a
    known member (a semi join, so each purchase appears at most once)."""
    ok = F.lit(True)
    for cond in purchase_rules().values():
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return matched_rows(purchases.filter(ok), members, "customer_id", "id")


def loaded_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases that the relational table accepts; of eligible rows sharing an id the one with the
    lowest price is inserted first and the rest are ignored."""
    return first_per_key(eligible_purchases(members, purchases), "id", PURCHASE_ORDER).select(*PURCHASE_COLUMNS)


def member_summary_of(members: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per member: purchases, spend (0 without purchases), mean price, last purchase time.
    Purchases are aggregated per member before the join."""
    per_member = loaded.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum(F.col("price") * F.col("quantity")).alias("total_spent"),
        F.avg(F.col("price").cast("double")).alias("avg_purchase_price"),
        F.max("purchase_date").alias("last_purchase_date"),
    )
    return (
        members.join(per_member, members["id"] == per_member["customer_id"], "left")
        .select(
            members["id"].alias("customer_id"), "name", "email",
            F.coalesce("total_purchases", F.lit(0)).alias("total_purchases"),
            F.coalesce("total_spent", F.lit(0)).cast("decimal(38,2)").alias("total_spent"),
            F.coalesce("avg_purchase_price", F.lit(0.0)).alias("avg_purchase_price"),
            "last_purchase_date",
        )
    )


def summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-member purchase summary over the loaded purchases."""
    members, purchases = _tables(spark, source_dir)
    return member_summary_of(members, loaded_purchases(members, purchases))


def high_value_of(summary_df: DataFrame, min_spent: float = MIN_SPENT, min_purchases: int = MIN_PURCHASES) -> DataFrame:
    """Members reaching the spend and purchase-count minimums, highest spend first."""
    return (
        summary_df.filter((F.col("total_spent") >= min_spent) & (F.col("total_purchases") >= min_purchases))
        .select("customer_id", "name", "email", "total_purchases", "total_spent")
        .orderBy(F.col("total_spent").desc(), "customer_id")
    )


def spend_segments_of(summary_df: DataFrame) -> DataFrame:
    """Members per spend tier (VIP, Regular, Occasional) with their mean spend."""
    return summary_df.groupBy(tier("total_spent", SPEND_TIERS, "Occasional").alias("segment")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg(F.col("total_spent").cast("double")).alias("avg_spent")
    )


def business_summary_of(members: DataFrame, loaded: DataFrame, summary_df: DataFrame) -> DataFrame:
    """One row of one-row aggregates: members, loaded purchases, revenue and the spend segments as a
    sorted list (at most three elements)."""
    segs = spend_segments_of(summary_df).agg(
        F.sort_array(F.collect_list(F.struct("segment", "customer_count", "avg_spent"))).alias("segments")
    )
    totals = loaded.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("total_revenue"),
    )
    people = members.agg(F.count(F.lit(1)).alias("total_customers"))
    return people.select(
        F.lit("summary").alias("report_type"),
        "total_customers",
        totals.select("total_purchases").scalar().alias("total_purchases"),
        totals.select("total_revenue").scalar().alias("total_revenue"),
        segs.select("segments").scalar().alias("segments"),
    )


def export_high_value(df: DataFrame, folder: str, logical_time: dt.datetime) -> str | None:
    """CSV with display headers in a folder named by logical time, highest spend in its first file; nothing
    is written for an empty result."""
    if df.isEmpty():
        return None
    path = f"{folder}/high_value_customers_{logical_time.strftime('%Y%m%d_%H%M%S')}"
    write_csv(df.withColumnsRenamed(EXPORT_HEADERS), path)
    return path


def member_purchase_job(spark: SparkSession, members: DataFrame, purchases: DataFrame, out: str,
                        logical_time: dt.datetime) -> DataFrame:
    """Load both tables, report rejected rows, gate on sizes, publish the summary view, export high-value
    members and create the business summary table once. The tables last between runs into the same folder:
    each run appends the ids not stored yet, so a rerun after a failure adds nothing twice."""
    table_members = _append_new(spark, f"{out}/tables/members", SCHEMAS["members"], members, ["id"])
    table_purchases = _append_new(spark, f"{out}/tables/purchases", SCHEMAS["member_purchases"],
                                  eligible_purchases(table_members, purchases), PURCHASE_ORDER)

    rejected = constraint_violations_of(members, purchases, table_members).filter(~F.col("passed"))
    gate = row_count_gate({"members": (table_members, MEMBER_MIN_ROWS), "member_purchases": (table_purchases, PURCHASE_MIN_ROWS)})
    checks = run_concurrently({"rejected": rejected.collect, "gate": lambda: enforce(gate, what="row count gate")})
    for row in checks["rejected"]:
        log.info("%s rows breaking %s: %d", row["table_name"], row["rule"], row["violating_rows"])

    summary_df = member_summary_of(table_members, table_purchases)
    summary_df.write.mode("overwrite").parquet(f"{out}/customer_purchase_summary")
    published = spark.read.parquet(f"{out}/customer_purchase_summary").orderBy(F.col("total_spent").desc(), "customer_id")
    published.createOrReplaceTempView("customer_purchase_summary")
    run_concurrently({
        "export": lambda: export_high_value(high_value_of(published), f"{out}/exports", logical_time),
        "business_summary": lambda: business_summary_of(table_members, table_purchases, published)
        .write.mode("ignore").parquet(f"{out}/business_summary"),
    })
    return published


def _append_new(spark: SparkSession, path: str, schema: str, rows: DataFrame, order: list[str]) -> DataFrame:
    """Append the rows whose id the table lacks (created if absent) and return the whole table."""
    new_rows(read_if_written(spark, path, schema), rows, "id", order).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def member_purchase_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the member purchase job and return the published per-member summary."""
    members, purchases = _tables(spark, source_dir)
    return member_purchase_job(spark, members, purchases, run_folder(spark, "member_purchases"),
                               dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc))


def daily_purchase_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, purchases, revenue and mean unit price per UTC purchase day."""
    members, purchases = _tables(spark, source_dir)
    return loaded_purchases(members, purchases).groupBy(utc_day("purchase_date").alias("purchase_day")).agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("daily_revenue"),
        F.avg(F.col("price").cast("double")).alias("avg_transaction_value"),
    )


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logical day [d, d + 1) UTC, members with more than one purchase that day."""
    members, purchases = _tables(spark, source_dir)
    return (
        loaded_purchases(members, purchases)
        .filter(F.col("purchase_date").isNotNull())
        .groupBy(utc_day("purchase_date").alias("purchase_day"), "customer_id")
        .agg(
            F.count(F.lit(1)).alias("daily_purchases"),
            F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("daily_spent"),
        )
        .filter(F.col("daily_purchases") > 1)
    )


def high_value_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members with at least 100 spent over at least two purchases."""
    return high_value_of(summary(spark, source_dir))


def spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend tiers of every member, purchases or not."""
    return spend_segments_of(summary(spark, source_dir))


def member_business_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row business summary with spend segments nested as a list."""
    members, purchases = _tables(spark, source_dir)
    loaded = loaded_purchases(members, purchases)
    return business_summary_of(members, loaded, member_summary_of(members, loaded))


CHURN_AS_OF = "2025-01-01 00:00:00"


def churn_risk_of(loaded: DataFrame, as_of: str = CHURN_AS_OF, factor: float = 2.0) -> DataFrame:
    """Members with at least two dated purchases whose silence exceeds `factor` times their usual gap: days
    since the last purchase and mean days between purchases ((last - first) / (n - 1), so no per-member
    ordering is needed and a very active member costs no more than others)."""
    day = 86_400_000_000
    dated = loaded.filter(F.col("purchase_date").isNotNull())
    per_member = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last_purchase_date"),
    ).filter(F.col("purchases") >= 2)
    gap = (F.unix_micros("last_purchase_date") - F.unix_micros("first")) / day / (F.col("purchases") - 1)
    since = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_purchase_date")) / day
    return per_member.select(
        "customer_id", "purchases", "last_purchase_date", gap.alias("mean_gap_days"), since.alias("days_since_last"),
    ).filter(F.col("days_since_last") > factor * F.col("mean_gap_days"))


def member_churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members whose silence since their last loaded purchase exceeds twice their usual gap."""
    members, purchases = _tables(spark, source_dir)
    return churn_risk_of(loaded_purchases(members, purchases))


# ---- member changes ---------------------------------------------------------------------------------

BUCKETS = [("A-F", "A", "F"), ("G-M", "G", "M"), ("N-S", "N", "S"), ("T-Z", "T", "Z")]  # name-initial ranges


def initial_buckets_of(members: DataFrame) -> DataFrame:
    """Members per name-initial range; the upper-cased first character must be an ASCII letter."""
    first = F.upper(F.substring("name", 1, 1))
    bucket = None
    for label, lo, hi in BUCKETS:
        cond = first.rlike(f"^[{lo}-{hi}]$")
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    counts = members.select(bucket.alias("bucket")).filter(F.col("bucket").isNotNull()).groupBy("bucket").count()
    labels = members.sparkSession.createDataFrame([(b[0],) for b in BUCKETS], "bucket string")
    return labels.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("count", F.lit(0)).cast("bigint").alias("member_count")
    )


def member_initial_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per name-initial range, for splitting work."""
    return initial_buckets_of(read_table(spark, source_dir, "members"))


def status_changes_of(members: DataFrame, summary_df: DataFrame) -> DataFrame:
    """New status from spend (VIP above 500), and whether it really differs from the stored one."""
    spend = summary_df.select(F.col("customer_id").alias("id"), "total_spent")
    new = F.when(F.col("total_spent") > STATUS_VIP_ABOVE, "VIP").otherwise("Regular")
    return members.join(spend, "id", "left").select(
        "id", F.col("status").alias("old_status"), new.alias("new_status"),
        (~F.col("status").eqNullSafe(new)).alias("changed"),
    )


def member_status_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the changes, write the members table with only changed rows touched, log the count."""
    members, purchases = _tables(spark, source_dir)
    changes = status_changes_of(members, member_summary_of(members, loaded_purchases(members, purchases)))
    changed = Observation("changed")
    updated = (
        members.join(changes.select("id", "new_status", "changed"), "id")
        .observe(changed, F.count_if(F.col("changed")).alias("n"))
        .select(*[F.when(F.col("changed"), F.col("new_status")).otherwise(F.col("status")).alias("status")
                  if c == "status" else F.col(c) for c in members.columns])
    )
    out = run_folder(spark, "member_status")
    updated.write.mode("overwrite").parquet(out)
    log.info("%s: %d members changed status", dt.datetime.now(dt.timezone.utc).isoformat(), changed.get["n"])
    return changes


def member_upsert_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates in batch order: e-mail and status from the last update, processed_at its time; unknown ids
    inserted with the name of their first update."""
    members, updates = read_table(spark, source_dir, "members"), read_table(spark, source_dir, "member_updates")
    merged = upsert_columns(
        members, updates, "id", ["batch_no", "updated_at"],
        set_columns={"email": "email", "status": "status", "processed_at": "updated_at"},
        insert_columns={"name": "name"},
    )
    return merged.select("id", "name", "email", "status", "created_at", "processed_at")


def member_versioned_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every update sets name, e-mail and status, bumps the version and stamps updated_at, even when
    nothing changes."""
    members, updates = read_table(spark, source_dir, "members"), read_table(spark, source_dir, "member_updates")
    merged = upsert_columns(
        members, updates, "id", ["batch_no", "updated_at"],
        set_columns={"name": "name", "email": "email", "status": "status", "updated_at": "updated_at"},
        insert_columns={},
    )
    version = (F.when(F.col("__stored"), F.lit(1)).otherwise(F.lit(0)) + F.coalesce("n_updates", F.lit(0))).cast("int")
    return merged.select("id", "name", "email", "status", "created_at", version.alias("version"), "updated_at")


def member_cascade_delete(spark: SparkSession, source_dir: str, cutoff: str = CASCADE_CUTOFF) -> DataFrame:
    """Delete members created before the cutoff and all their purchases; write the remaining members,
    log both deletion counts and return the remaining purchases."""
    members, purchases = _tables(spark, source_dir)
    kept_members, kept_purchases = cascade_delete(
        members, purchases, "id", "customer_id", F.col("created_at") < F.lit(cutoff).cast("timestamp")
    )
    out = run_folder(spark, "cascade_delete")
    write_parquet_tables({f"{out}/members": kept_members, f"{out}/member_purchases": kept_purchases})
    remaining = spark.read.parquet(f"{out}/member_purchases")
    def rows(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    counts = members.agg(F.count(F.lit(1)).alias("m")).select(
        "m",
        rows(spark.read.parquet(f"{out}/members")).alias("km"),
        rows(purchases).alias("p"),
        rows(remaining).alias("kp"),
    ).first()
    log.info("deleted %d members and %d purchases", counts["m"] - counts["km"], counts["p"] - counts["kp"])
    return remaining


# ---- constraints, gates and exports -----------------------------------------------------------------


def constraint_violations_of(members: DataFrame, purchases: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Rows breaking keys, not-null, check, length and foreign-key rules of both tables. Row rules are counted
    in one scan per table; repeated keys are the sum of the counts per key above one, and unknown members the
    sum of the counts per customer that no member (of `known`, if given) matches, so no count is joined back to
    a table."""
    def repeated(df: DataFrame, key: str) -> Column:
        per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.filter("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()

    per_customer = purchases.filter("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    known = members if known is None else known
    unknown = per_customer.join(known.select(F.col("id").alias("customer_id")), "customer_id", "left_anti")

    member_rules = rule_counts(members, {
        "primary_key": F.col("id").isNull(),
        "not_null_name": F.col("name").isNull(),
        "unique_email": F.lit(False),
        "length_name": F.char_length("name") > 100,
        "length_email": F.char_length("email") > 150,
    }, also={"primary_key": repeated(members, "id"), "unique_email": repeated(members, "email")})
    purchase_checks = rule_counts(purchases, {
        "primary_key": F.col("id").isNull(),
        **purchase_rules(),
        "length_product": F.char_length("product") > 200,
        "foreign_key_customer": F.lit(False),
    }, also={
        "primary_key": repeated(purchases, "id"),
        "foreign_key_customer": unknown.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar(),
    })
    return member_rules.select(F.lit("members").alias("table_name"), "*").unionByName(
        purchase_checks.select(F.lit("member_purchases").alias("table_name"), "*"))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both relational tables that break their declared rules."""
    return constraint_violations_of(*_tables(spark, source_dir))


def row_count_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes of both tables against their minimums; the run fails when either is below."""
    members, purchases = _tables(spark, source_dir)
    report = row_count_gate({"members": (members, MEMBER_MIN_ROWS), "member_purchases": (purchases, PURCHASE_MIN_ROWS)})
    return enforce(report, what="row count gate")


def json_export_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write purchases as JSON records to a new folder and read them back under the declared schema."""
    purchases = read_table(spark, source_dir, "member_purchases")
    out = run_folder(spark, "purchases_json")
    write_json_records(purchases, out)
    return read_json_records(spark, out, SCHEMAS["member_purchases"])


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

LOADED_PURCHASES_SQL = """
SELECT id, product, price, quantity, customer_id, purchase_date FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.id ORDER BY price NULLS FIRST, product NULLS FIRST, quantity NULLS FIRST, customer_id NULLS FIRST, purchase_date NULLS FIRST) AS rn
  FROM member_purchases p
  WHERE product IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND customer_id IS NOT NULL
    AND price > 0 AND quantity > 0 AND customer_id IN (SELECT id FROM members))
WHERE rn = 1
"""

MEMBER_SUMMARY_SQL = f"""
WITH l AS ({LOADED_PURCHASES_SQL})
SELECT m.id AS customer_id, m.name, m.email, count(l.id) AS total_purchases,
       CAST(coalesce(sum(l.price * l.quantity), 0) AS DECIMAL(38,2)) AS total_spent,
       coalesce(avg(l.price), 0) AS avg_purchase_price, max(l.purchase_date) AS last_purchase_date
FROM members m LEFT JOIN l ON l.customer_id = m.id GROUP BY m.id, m.name, m.email
ORDER BY total_spent DESC, customer_id
"""

DAILY_PURCHASE_ANALYTICS_SQL = f"""
SELECT CAST(purchase_date AT TIME ZONE 'UTC' AS DATE) AS purchase_day, count(DISTINCT customer_id) AS unique_customers,
       count(*) AS total_transactions, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS daily_revenue,
       avg(price) AS avg_transaction_value
FROM ({LOADED_PURCHASES_SQL}) GROUP BY 1
"""

REPEAT_BUYERS_SQL = f"""
SELECT CAST(purchase_date AT TIME ZONE 'UTC' AS DATE) AS purchase_day, customer_id, count(*) AS daily_purchases,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS daily_spent
FROM ({LOADED_PURCHASES_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, total_purchases, total_spent FROM ({MEMBER_SUMMARY_SQL})
WHERE total_spent >= 100 AND total_purchases >= 2 ORDER BY total_spent DESC, customer_id
"""

SPEND_SEGMENTS_SQL = f"""
SELECT CASE WHEN total_spent >= 200 THEN 'VIP' WHEN total_spent >= 100 THEN 'Regular' ELSE 'Occasional' END AS segment,
       count(*) AS customer_count, avg(CAST(total_spent AS DOUBLE)) AS avg_spent
FROM ({MEMBER_SUMMARY_SQL}) GROUP BY 1
"""

MEMBER_BUSINESS_SUMMARY_SQL = f"""
SELECT 'summary' AS report_type, (SELECT count(*) FROM members) AS total_customers,
       (SELECT count(*) FROM ({LOADED_PURCHASES_SQL})) AS total_purchases,
       (SELECT CAST(sum(price * quantity) AS DECIMAL(38,2)) FROM ({LOADED_PURCHASES_SQL})) AS total_revenue,
       (SELECT list({{'segment': segment, 'customer_count': customer_count, 'avg_spent': avg_spent}} ORDER BY segment)
        FROM ({SPEND_SEGMENTS_SQL})) AS segments
"""

MEMBER_INITIAL_BUCKETS_SQL = """
WITH b AS (SELECT CASE WHEN regexp_full_match(upper(left(name, 1)), '[A-F]') THEN 'A-F'
                       WHEN regexp_full_match(upper(left(name, 1)), '[G-M]') THEN 'G-M'
                       WHEN regexp_full_match(upper(left(name, 1)), '[N-S]') THEN 'N-S'
                       WHEN regexp_full_match(upper(left(name, 1)), '[T-Z]') THEN 'T-Z' END AS bucket FROM members)
SELECT l.bucket, count(b.bucket) AS member_count
FROM (VALUES ('A-F'), ('G-M'), ('N-S'), ('T-Z')) l(bucket) LEFT JOIN b ON b.bucket = l.bucket GROUP BY l.bucket
"""

MEMBER_STATUS_UPDATE_SQL = f"""
SELECT m.id, m.status AS old_status, CASE WHEN s.total_spent > 500 THEN 'VIP' ELSE 'Regular' END AS new_status,
       m.status IS DISTINCT FROM (CASE WHEN s.total_spent > 500 THEN 'VIP' ELSE 'Regular' END) AS changed
FROM members m JOIN ({MEMBER_SUMMARY_SQL}) s ON s.customer_id = m.id
"""

MEMBER_CASCADE_DELETE_SQL = """
SELECT * FROM member_purchases WHERE customer_id IS NULL OR customer_id NOT IN (
  SELECT id FROM members WHERE created_at < TIMESTAMPTZ '2021-01-01 00:00:00+00')
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH mi AS (SELECT id, count(*) AS n FROM members WHERE id IS NOT NULL GROUP BY id),
me AS (SELECT email, count(*) AS n FROM members WHERE email IS NOT NULL GROUP BY email),
pi AS (SELECT id, count(*) AS n FROM member_purchases WHERE id IS NOT NULL GROUP BY id),
m AS (SELECT m.*, mi.n AS idn, me.n AS en FROM members m LEFT JOIN mi ON mi.id = m.id LEFT JOIN me ON me.email = m.email),
p AS (SELECT p.*, pi.n AS idn, p.customer_id IN (SELECT id FROM members) AS known FROM member_purchases p LEFT JOIN pi ON pi.id = p.id)
SELECT table_name, rule, violating_rows, violating_rows = 0 AS passed FROM (
  SELECT 'members' AS table_name, 'primary_key' AS rule, count(*) FILTER (WHERE id IS NULL OR idn > 1) AS violating_rows FROM m
  UNION ALL SELECT 'members', 'not_null_name', count(*) FILTER (WHERE name IS NULL) FROM m
  UNION ALL SELECT 'members', 'unique_email', count(*) FILTER (WHERE en > 1) FROM m
  UNION ALL SELECT 'members', 'length_name', count(*) FILTER (WHERE length(name) > 100) FROM m
  UNION ALL SELECT 'members', 'length_email', count(*) FILTER (WHERE length(email) > 150) FROM m
  UNION ALL SELECT 'member_purchases', 'primary_key', count(*) FILTER (WHERE id IS NULL OR idn > 1) FROM p
  UNION ALL SELECT 'member_purchases', 'not_null_product', count(*) FILTER (WHERE product IS NULL) FROM p
  UNION ALL SELECT 'member_purchases', 'not_null_price', count(*) FILTER (WHERE price IS NULL) FROM p
  UNION ALL SELECT 'member_purchases', 'not_null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM p
  UNION ALL SELECT 'member_purchases', 'not_null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM p
  UNION ALL SELECT 'member_purchases', 'check_price', count(*) FILTER (WHERE price <= 0) FROM p
  UNION ALL SELECT 'member_purchases', 'check_quantity', count(*) FILTER (WHERE quantity <= 0) FROM p
  UNION ALL SELECT 'member_purchases', 'length_product', count(*) FILTER (WHERE length(product) > 200) FROM p
  UNION ALL SELECT 'member_purchases', 'foreign_key_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT known) FROM p)
"""

ROW_COUNT_GATE_SQL = """
SELECT 'members' AS table_name, count(*) AS row_count, 5 AS minimum, count(*) >= 5 AS passed,
       CASE WHEN count(*) > 10000 THEN 'heavy' ELSE 'light' END AS size_label FROM members
UNION ALL
SELECT 'member_purchases', count(*), 10, count(*) >= 10, CASE WHEN count(*) > 10000 THEN 'heavy' ELSE 'light' END
FROM member_purchases
"""

JSON_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM member_purchases"

MEMBER_CHURN_RISK_SQL = f"""
WITH l AS ({LOADED_PURCHASES_SQL}),
m AS (SELECT customer_id, count(*) AS purchases, min(purchase_date) AS first, max(purchase_date) AS last_purchase_date
      FROM l WHERE purchase_date IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, purchases, last_purchase_date,
       (epoch_us(last_purchase_date) - epoch_us(first)) / 86400000000.0 / (purchases - 1) AS mean_gap_days,
       (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase_date)) / 86400000000.0 AS days_since_last
FROM m
WHERE (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase_date)) / 86400000000.0
  > 2 * ((epoch_us(last_purchase_date) - epoch_us(first)) / 86400000000.0 / (purchases - 1))
"""
