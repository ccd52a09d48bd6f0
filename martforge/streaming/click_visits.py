"""Click events grouped into visits as their hourly extracts arrive, late events included.

A visit is a run of one user's events in which each follows the one before within MAX_GAP_MINUTES. Every extract first
forms visits of its own. These extend a stored visit, or join several, where they come close enough; only such visits
and their events are read again, so an event may be any time late. Stored events are kept once, which makes repeated
ones harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.transforms import conform_types
from martforge.sources.published import PublishedTables
from martforge.sources.workspace import stage
from martforge.streaming.payment_streams import run_to_end

MAX_GAP_MINUTES = 30
EVENT_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string"
VISIT_COLUMNS = ["user_id", "visit_start", "visit_end", "event_count", "purchase_count"]
_HOUR = ["user_id", "hour"]


def _runs(start: str, end: str, by: list[str]) -> Column:
    """Number of the run of spans, within a window, that lie no further apart than the longest gap."""
    order = Window.partitionBy(*by).orderBy(start, end)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reach.isNull() | (F.unix_micros(start) - F.unix_micros(reach) > MAX_GAP_MINUTES * 60_000_000)
    return apart.cast("long")


def _with_visit(events: DataFrame) -> DataFrame:
    """events with the start and end of their visit.

    Runs are found within each user's hours first and joined across hours after, so that a user with very many events is
    spread over tasks.
    """
    events = events.withColumn("hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy(*_HOUR).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = events.withColumn("first", _runs("ts", "ts", _HOUR))
    marked = marked.withColumn("run", F.sum("first").over(in_hour)).drop("first")
    runs = marked.groupBy(*_HOUR, "run").agg(F.min("ts").alias("begin"), F.max("ts").alias("end"))
    by_user = Window.partitionBy("user_id").orderBy("begin", "end")
    runs = runs.withColumn("first", _runs("begin", "end", ["user_id"])).withColumn("visit", F.sum("first").over(by_user))
    visits = runs.groupBy("user_id", "visit").agg(
        F.min("begin").alias("visit_start"), F.max("end").alias("visit_end"), F.collect_list(F.struct("hour", "run")).alias("runs"))
    of_run = visits.select("user_id", "visit_start", "visit_end", F.inline("runs"))
    return marked.join(of_run, [*_HOUR, "run"]).drop("hour", "run")


def usable(events: DataFrame) -> DataFrame:
    """Events with a user and a time, under EVENT_SCHEMA; times without a zone are UTC."""
    return conform_types(events, EVENT_SCHEMA).filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def visits_of(events: DataFrame) -> DataFrame:
    """events: (event_id, ts, user_id, event_type). Visits per user with their different events and purchases. Events
    without a user or a time are left out."""
    return _with_visit(usable(events)).groupBy("user_id", "visit_start", "visit_end").agg(
        F.count_distinct("event_id").alias("event_count"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchase_count")).select(*VISIT_COLUMNS)


def take_in(store: PublishedTables, extract: DataFrame) -> None:
    """Add an extract's events to the stored visits; visits they belong to are extended or joined."""
    new = stage(usable(extract).distinct(), "click_visits")
    events, visits = store.read("events"), store.read("visits")
    if events is None:
        store.publish({"events": new, "visits": visits_of(new)})
        return
    gap = F.expr(f"INTERVAL {MAX_GAP_MINUTES} MINUTES")
    spans = visits_of(new).select(F.col("user_id").alias("user"), F.col("visit_start").alias("begin"), F.col("visit_end").alias("end"))
    near = (F.col("user_id") == F.col("user")) & (F.col("visit_start") <= F.col("end") + gap) & (F.col("visit_end") >= F.col("begin") - gap)
    met = stage(visits.join(spans, near, "left_semi"), "click_visits")
    inside = (F.col("user_id") == F.col("user")) & F.col("ts").between(F.col("visit_start"), F.col("visit_end"))
    again = events.join(met.select(F.col("user_id").alias("user"), "visit_start", "visit_end"), inside, "left_semi")
    kept = visits.join(met.select("user_id", "visit_start"), ["user_id", "visit_start"], "left_anti")
    store.publish({
        "events": events.unionByName(new.join(again, [new[c].eqNullSafe(again[c]) for c in new.columns], "left_anti")),
        "visits": kept.select(*VISIT_COLUMNS).unionByName(visits_of(again.unionByName(new)))})


def run_click_visits(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Take in every extract that has arrived in the source folder and was not taken in before; return all visits."""
    store = PublishedTables(spark, target)
    query = (
        spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        .writeStream.foreachBatch(lambda batch, _: take_in(PublishedTables(batch.sparkSession, target), batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    visits = store.read("visits")
    return visits_of(spark.createDataFrame([], EVENT_SCHEMA)) if visits is None else visits


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

CLICKSTREAM_VISITS_SQL = f"""
WITH kept AS (SELECT event_id, ts::TIMESTAMPTZ AS ts, user_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL {MAX_GAP_MINUTES} MINUTE, true) AS first FROM kept),
numbered AS (SELECT *, sum(first::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, visit
"""
