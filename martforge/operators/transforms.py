"""Row-level operators: derive, filter, rename, sort, limit, union and user transforms."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from martforge.functions.columns import col_of


def with_revenue(df: DataFrame, price: str = "price", quantity: str = "quantity", name: str = "revenue") -> DataFrame:
    """Add price × quantity, unrounded."""
    return df.withColumn(name, F.col(price) * F.col(quantity))


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the listed columns, renamed old → new, in the given order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def flatten_names(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn aggregate names such as `sum(charges)` into `charges_sum`."""
    renamed = []
    for c in df.columns:
        m = re.fullmatch(r"(\w+)\((\w+)\)", c)
        renamed.append(F.col(f"`{c}`").alias(f"{m.group(2)}{sep}{m.group(1)}" if m else c))
    return df.select(*renamed)


def filter_above(df: DataFrame, column: str | Column, threshold: float) -> DataFrame:
    """Rows strictly above a threshold; NULL and NaN never pass."""
    c = col_of(column)
    return df.filter((c > threshold) & ~F.isnan(c.cast("double")))


def filter_between(df: DataFrame, column: str, min_value: float, max_value: float) -> DataFrame:
    """Rows whose value lies in [min_value, max_value]; NULL and NaN never pass."""
    c = F.col(column)
    return df.filter(c.between(min_value, max_value) & ~F.isnan(c.cast("double")))


def drop_incomplete(df: DataFrame, nan_too: bool = True) -> DataFrame:
    """Drop rows with a NULL (and NaN, for floating columns) in any column."""
    out = df.na.drop("any")
    if nan_too:
        for name, dtype in df.dtypes:
            if dtype in ("double", "float"):
                out = out.filter(~F.isnan(name))
    return out


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Total order with NULLs last in both directions."""
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def top_k(df: DataFrame, value: str, k: int, tie_keys: Sequence[str], rank_name: str = "rank") -> DataFrame:
    """The k rows with the largest value, ties broken by the tie keys ascending, ranked 1..k.
    Spark plans the sort-plus-limit as a distributed top-k: each task keeps its own k rows."""
    ordered = df.orderBy(F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_keys]).limit(k)
    w = Window.orderBy(F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_keys])
    return ordered.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], value: str, k: int, tie_keys: Sequence[str], rank_name: str = "rank"
) -> DataFrame:
    """The k largest rows within each group. The `row_number() <= k` filter lets Spark insert a
    per-task group limit before the shuffle, so even a hot group ships only k rows per task."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_keys])
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k).withColumn(
        rank_name, F.col(rank_name).cast("int")
    )


def preview(df: DataFrame, n: int = 1, order: Sequence[str] | None = None) -> DataFrame:
    """First n rows; sorted first when the preview must repeat."""
    return (df.orderBy(*order) if order else df).limit(n)


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def apply_transform(df: DataFrame, fn: Callable[..., DataFrame], **kwargs) -> DataFrame:
    """Apply a user's DataFrame → DataFrame function with keyword arguments."""
    return df.transform(fn, **kwargs)


def apply_per_batch(df: DataFrame, batch_keys: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """Run a user's pandas function on each batch of rows independently (Arrow-batched). Each batch is
    held by one task, so batch keys must bound the batch size (a file, a store-day), not a hot key."""
    return df.groupBy(*batch_keys).applyInPandas(fn, schema)


def conform_types(df: DataFrame, schema: str, lenient: bool = True) -> DataFrame:
    """Cast columns to a target DDL schema (in its order). Lenient casts give NULL for values that do not
    fit (such as 10^8 in a decimal(10,2)); strict casts fail the job instead."""
    target = StructType.fromDDL(schema)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if lenient else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ])


def with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add absent columns with a default value; columns that exist keep their values, NULLs included."""
    missing = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def slice_logical_day(df: DataFrame, ts: str, day: str) -> DataFrame:
    """Rows of one logical day, [day 00:00, day + 1 00:00) in the session zone. A range predicate on the
    raw column, so it reaches the scan and prunes partitions and row groups."""
    start = F.lit(day).cast("timestamp")
    return df.filter((F.col(ts) >= start) & (F.col(ts) < start + F.make_dt_interval(F.lit(1))))
