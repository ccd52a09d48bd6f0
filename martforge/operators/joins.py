"""Join operators. No join forces a broadcast: Catalyst and adaptive execution broadcast a side only when
its measured size is under `spark.sql.autoBroadcastJoinThreshold`, and fall back to a shuffle join
(with skewed partitions split) beyond it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Inner equi-join: orphans and NULL keys drop out."""
    return facts.join(dim, keys, "inner")


def keep_all(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left outer join: every left row survives, unmatched ones with NULL right columns."""
    return left.join(right, keys, "left")


def unmatched_rows(df: DataFrame, other: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows whose key equals no key of `other`; NULL keys match nothing, so they survive."""
    right_key = right_key or left_key
    keys = other.select(F.col(right_key).alias("__key")).distinct()
    return df.join(keys, F.col(left_key) == F.col("__key"), "left_anti")


def matched_rows(df: DataFrame, other: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows whose key is in `other` (a semi join: each row at most once)."""
    right_key = right_key or left_key
    keys = other.select(F.col(right_key).alias("__key"))
    return df.join(keys, F.col(left_key) == F.col("__key"), "left_semi")


def flag_members(df: DataFrame, other: DataFrame, key: str, flag: str, other_key: str | None = None) -> DataFrame:
    """Add a boolean: is the key in `other`? (the `IN (subquery)` pattern, kept as a column)."""
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("__key")).distinct().withColumn("__hit", F.lit(True))
    return (
        df.join(keys, F.col(key) == F.col("__key"), "left")
        .withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False)))
        .drop("__key", "__hit")
    )
