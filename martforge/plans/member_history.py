"""Every version of each member with its period of validity, kept current by change batches, and reports that look up
a past state: monthly spend by the status that members held when they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import clean_upper, utc_day
from martforge.plans.members import loaded_purchases
from martforge.sources.published import PublishedTables
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder

STATE = ["name", "email", "status"]


def known_states(members: DataFrame, updates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One state per member and time of change: id, updated_at (NULL for the members row), batch_no and STATE.

    Of several updates at one time the greatest counts, by batch and then by text, NULL lowest. So updates may come
    again, late or in any order.
    """
    first = members.select("id", F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("int").alias("batch_no"), *STATE)
    columns = first.columns
    states = first.unionByName(updates.select(*columns))
    if stored is not None:
        states = states.unionByName(stored.select(*columns))
    return states.groupBy("id", "updated_at").agg(F.max(F.struct("batch_no", *STATE)).alias("state")).select("id", "updated_at", "state.*")


def versions_of(states: DataFrame) -> DataFrame:
    """The states that differ from the one before, numbered, each valid until the next."""
    by_time = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    state = F.struct(*STATE)
    changed = (
        states.withColumn("same", F.lag(state).over(by_time).eqNullSafe(state) & (F.row_number().over(by_time) > 1))
        .filter("not same"))
    until = F.lead("updated_at").over(by_time)
    return changed.select(
        "id", F.row_number().over(by_time).alias("version"), *STATE, F.col("updated_at").alias("valid_from"), until.alias("valid_to"),
        F.lead(F.lit(True), 1, False).over(by_time).alias("followed"),
    ).select("id", "version", *STATE, "valid_from", "valid_to", (~F.col("followed")).alias("is_current"))


def update_history(store: PublishedTables, members: DataFrame, updates: DataFrame) -> DataFrame:
    """Take members and updates into the stored history and return it. Known ones change nothing."""
    states = known_states(members, updates, store.read("states"))
    store.publish({"states": states, "history": lambda: versions_of(states)})
    return store.read("history")


def member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the history of all members and their updates."""
    store = PublishedTables(spark, run_folder(spark, "member_history"))
    return update_history(store, read_table(spark, source_dir, "members"), read_table(spark, source_dir, "member_updates"))


def with_past_status(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Each purchase once, with the status (trimmed, upper-cased) its member held at purchase_date. A purchase at the
    moment of a change takes the new one.

    A member's changes of status are folded into one sorted list first. So the join meets one row per member, and a
    member with very many purchases can be split over tasks.
    """
    status = clean_upper("status")
    by_version = Window.partitionBy("id").orderBy("version")
    changes = (
        history.select("id", "version", "valid_from", status.alias("status"))
        .withColumn("same", (F.col("version") > 1) & F.lag("status").over(by_version).eqNullSafe(F.col("status"))).filter("not same")
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("version", "valid_from", "status"))).alias("changes")))
    begun = lambda change: change["valid_from"].isNull() | (change["valid_from"] <= F.col("purchase_date"))
    return (
        purchases.join(changes, purchases["customer_id"] == changes["id"])
        .select(*(purchases[c] for c in purchases.columns), F.try_element_at(F.filter("changes", begun), F.lit(-1))["status"].alias("status")))


def past_status_spend_of(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Purchases, buyers and spend per month of purchase and status at that time."""
    dated = purchases.filter(F.col("purchase_date").isNotNull())
    return with_past_status(dated, history).groupBy(F.trunc(utc_day("purchase_date"), "month").alias("purchase_month"), "status").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("buyers"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("total_spent"))


def member_spend_by_past_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend of members by the status they held when they bought."""
    members, updates = read_table(spark, source_dir, "members"), read_table(spark, source_dir, "member_updates")
    purchases = loaded_purchases(members, read_table(spark, source_dir, "member_purchases"))
    return past_status_spend_of(purchases, versions_of(known_states(members, updates)))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

MEMBER_HISTORY_SQL = """
WITH states AS (
  SELECT id, NULL::TIMESTAMPTZ AS t, name, email, status FROM members
  UNION ALL
  SELECT id, t, name, email, status FROM (
    SELECT id, updated_at::TIMESTAMPTZ AS t, name, email, status, row_number() OVER (
      PARTITION BY id, updated_at ORDER BY batch_no DESC, name DESC NULLS LAST, email DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM member_updates) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(name) OVER w IS DISTINCT FROM name OR lag(email) OVER w IS DISTINCT FROM email
         OR lag(status) OVER w IS DISTINCT FROM status AS changed
  FROM states WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST))
SELECT id, CAST(row_number() OVER w AS INT) AS version, name, email, status, t AS valid_from, lead(t) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY id) AS is_current
FROM marked WHERE changed WINDOW w AS (PARTITION BY id ORDER BY t NULLS FIRST)
"""

LOADED_PURCHASES_SQL = """
SELECT id, product, price, quantity, customer_id, purchase_date::TIMESTAMPTZ AS purchase_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY price, product, quantity, customer_id, purchase_date NULLS FIRST) AS rn
  FROM member_purchases
  WHERE product IS NOT NULL AND price > 0 AND quantity > 0 AND customer_id IN (SELECT id FROM members)) WHERE rn = 1
"""

MEMBER_SPEND_BY_PAST_STATUS_SQL = f"""
WITH history AS ({MEMBER_HISTORY_SQL}), bought AS ({LOADED_PURCHASES_SQL})
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, upper(trim(status, ' ')) AS status, count(*) AS purchases,
       count(DISTINCT customer_id) AS buyers, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS total_spent
FROM bought JOIN history h ON customer_id = h.id AND (valid_from IS NULL OR valid_from <= purchase_date)
     AND (valid_to IS NULL OR purchase_date < valid_to)
WHERE purchase_date IS NOT NULL
GROUP BY ALL
"""
