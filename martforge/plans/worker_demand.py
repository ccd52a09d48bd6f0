"""How many scheduled-job runs execute and wait at once, hour by hour, to size worker pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds


def worker_demand_of(runs: DataFrame) -> DataFrame:
    """Per hour with any activity: the most runs executing and waiting at one moment, and the executing seconds.

    A run waits from queued_at until start_date and executes from there until end_date; the end itself is not part of
    either. Every period is one step up and one down, so a run that lasts for weeks costs as much as a short one, and
    steps at the same moment are added up before they are sorted. What is carried from hour to hour is summed over one row
    per hour of the calendar.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    period = lambda kind, since, until: F.struct(F.lit(kind).alias("kind"), micros(since).alias("since"), micros(until).alias("until"))
    step = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).cast("long").alias("change"))
    steps = (
        runs.select(F.inline(F.array(period("running", "start_date", "end_date"), period("waiting", "queued_at", "start_date"))))
        .filter("since < until")
        .select("kind", F.inline(F.array(step("since", 1), step("until", -1))))
        .groupBy("kind", "at").agg(F.sum("change").alias("change"))
        .withColumn("hour", F.col("at") - F.pmod("at", F.lit(HOUR)))
    )
    so_far = F.sum("change").over(Window.partitionBy("kind", "hour").orderBy("at"))
    hours = steps.withColumn("rise", so_far).groupBy("kind", "hour").agg(
        F.sum("change").alias("change"), F.max("rise").alias("rise"), F.min("at").alias("first"),
        F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("busy"))
    calendar = Window.partitionBy("kind").orderBy("hour")
    after = F.sum("change").over(calendar)
    hours = hours.select("*", after.alias("after"), (after - F.col("change")).alias("before"), F.lead("hour").over(calendar).alias("next"))
    stepped = hours.select(
        "kind", "hour",
        F.greatest(F.col("before") + F.col("rise"), F.when(F.col("first") > F.col("hour"), F.col("before"))).alias("peak"),
        (F.col("before") * HOUR + F.col("busy")).alias("busy"))
    steady = hours.filter((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR)).select(
        "kind", F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hour"),
        F.col("after").alias("peak"), (F.col("after") * HOUR).alias("busy"))
    of = lambda kind, value: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col(value))), F.lit(0))
    return (
        stepped.union(steady).groupBy("hour")
        .agg(of("running", "peak").alias("peak_running"), of("waiting", "peak").alias("peak_waiting"), of("running", "busy").alias("busy"))
        .filter("peak_running > 0 or peak_waiting > 0")
        .select(F.timestamp_micros("hour").alias("hour_start"), "peak_running", "peak_waiting", (F.col("busy") / 1e6).alias("busy_seconds")))


def worker_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly demand for workers over the whole run history."""
    return worker_demand_of(read_table(spark, source_dir, "dag_runs"))


# ---- expected results as DuckDB SQL ----------------------------------------------------------------

# Cuts every period at the hours it spans and counts within each hour.
WORKER_DEMAND_SQL = """
WITH periods AS (
  SELECT 'running' AS kind, start_date::TIMESTAMP AS since, end_date::TIMESTAMP AS until FROM dag_runs
  UNION ALL SELECT 'waiting', queued_at::TIMESTAMP, start_date::TIMESTAMP FROM dag_runs),
hourly AS (
  SELECT kind, since, until, unnest(generate_series(date_trunc('hour', since), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM periods WHERE since < until),
pieces AS (
  SELECT kind, hour_start, greatest(since, hour_start) AS since, least(until, hour_start + INTERVAL 1 HOUR) AS until FROM hourly),
steps AS (
  SELECT kind, hour_start, moment, sum(change) AS change FROM (
    SELECT kind, hour_start, since AS moment, 1 AS change FROM pieces UNION ALL SELECT kind, hour_start, until, -1 FROM pieces)
  GROUP BY ALL),
levels AS (SELECT kind, hour_start, sum(change) OVER (PARTITION BY kind, hour_start ORDER BY moment) AS level FROM steps),
busy AS (SELECT hour_start, sum(epoch_us(until) - epoch_us(since)) / 1e6 AS seconds FROM pieces WHERE kind = 'running' GROUP BY ALL)
SELECT hour_start, CAST(coalesce(max(level) FILTER (WHERE kind = 'running'), 0) AS BIGINT) AS peak_running,
       CAST(coalesce(max(level) FILTER (WHERE kind = 'waiting'), 0) AS BIGINT) AS peak_waiting, coalesce(any_value(seconds), 0) AS busy_seconds
FROM levels LEFT JOIN busy USING (hour_start) GROUP BY hour_start
"""
