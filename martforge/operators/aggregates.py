"""Aggregation operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATIONS = ("sum", "mean", "count")


def grouped_metric(df: DataFrame, group_by: str, metric: str, operation: str = "sum") -> DataFrame:
    """One metric by one key. NULL keys are left out. 'sum' of an all-NULL group is 0, 'mean' ignores
    NULLs, 'count' counts non-NULL values. Any other operation is an error, never a silent sum."""
    if operation not in OPERATIONS:
        raise ValueError(f"unknown operation {operation!r}; use one of {OPERATIONS}")
    m = F.col(metric)
    agg = {
        "sum": F.coalesce(F.sum(m), F.lit(0)).cast("double"),
        "mean": F.avg(m).cast("double"),
        "count": F.count(m).cast("double"),
    }[operation]
    return df.filter(F.col(group_by).isNotNull()).groupBy(group_by).agg(agg.alias("value"))


def rollup_long(df: DataFrame, section: str, key: str, metrics: dict[str, Column]) -> DataFrame:
    """Aggregate by `key` and return long rows (section, metric, group_key, value)."""
    wide = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[expr.cast("double").alias(name) for name, expr in metrics.items()]
    )
    names = list(metrics)
    return wide.select(
        F.lit(section).alias("section"),
        F.col(key).cast("string").alias("group_key"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])).alias("m"),
    ).select("section", "m.metric", "group_key", "m.value")


