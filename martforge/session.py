"""Session settings shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a job relies on. Adaptive execution re-plans joins and aggregations from real shuffle sizes,
# coalesces small partitions and splits skewed join partitions (the house account holds a tenth of sales).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "martforge", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so calendar days, hours and months of instants are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
