"""Table changes as pure operators: tables in, new table out. Parquet tables have no MERGE, UPDATE or
DELETE, so each change is a join plus a projection, and the caller writes the result to a new location
(never over its own input)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_replace(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop every stored row whose key is in the batch, then add all batch rows (batch repeats kept).
    Stored rows with a NULL key never match, so they stay."""
    keys = batch.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    kept = stored.join(keys, stored[key] == F.col("__k"), "left_anti")
    return kept.unionByName(batch)


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the smallest by `order` (a combinable min, pre-aggregated per task)."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in others])
    return df.groupBy(key).agg(F.min(packed).alias("__r")).select(key, *[F.col(f"__r.{c}").alias(c) for c in others])


def new_rows(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """The batch rows to append so that keys already stored keep their row; among batch rows of one key the
    first by `order` wins (it counts as inserted first)."""
    fresh = first_per_key(batch, key, order)
    fresh = fresh.join(stored.select(F.col(key).alias("__k")), F.col(key) == F.col("__k"), "left_anti")
    return fresh.select(*stored.columns)


def insert_ignore(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """The stored rows and, of the batch, only new keys."""
    return stored.unionByName(new_rows(stored, batch, key, order))


def last_per_key(updates: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key: number of updates, and the values of its first and last update by `order`."""
    by = F.struct(*[F.col(o) for o in order])
    vals = F.struct(*[F.col(v) for v in values])
    return updates.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.max_by(vals, by).alias("last"),
        F.min_by(vals, by).alias("first"),
    )


def upsert_columns(stored: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                   set_columns: dict[str, str], insert_columns: dict[str, str]) -> DataFrame:
    """Apply ordered updates: an existing key gets `set_columns` (target ← update column, NULL included)
    from its last update; an unknown key is inserted from its first update (`insert_columns`, other
    columns NULL) and then updated like an existing one. Full outer join with presence flags, so an
    update to NULL really writes NULL."""
    needed = sorted(set(set_columns.values()) | set(insert_columns.values()))
    last = last_per_key(updates, key, order, needed)
    s = stored.withColumn("__stored", F.lit(True))
    j = s.join(last, key, "full_outer")
    out = []
    for c in stored.columns:
        if c == key:
            out.append(F.col(key))
        elif c in set_columns:
            out.append(F.when(F.col("n_updates").isNotNull(), F.col(f"last.{set_columns[c]}")).otherwise(F.col(c)).alias(c))
        elif c in insert_columns:
            out.append(F.when(F.col("__stored").isNull(), F.col(f"first.{insert_columns[c]}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [k for k in set_columns if k not in stored.columns]
    for c in extra:
        out.append(F.when(F.col("n_updates").isNotNull(), F.col(f"last.{set_columns[c]}")).alias(c))
    return j.select(*out, "n_updates", "__stored")


def cascade_delete(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                   delete_when: Column) -> tuple[DataFrame, DataFrame]:
    """Delete parents meeting the condition and every child pointing at them; returns the remaining
    (parents, children). Children whose key matches no parent at all stay."""
    doomed = parents.filter(delete_when).select(F.col(parent_key).alias("__k"))
    kept_parents = parents.filter(~F.coalesce(delete_when, F.lit(False)))
    kept_children = children.join(doomed, children[child_key] == F.col("__k"), "left_anti")
    return kept_parents, kept_children


def expired(ts: str, cutoff: Column) -> Column:
    """True for rows whose time is strictly before the cutoff; NULL times never expire."""
    return F.coalesce(F.col(ts) < cutoff, F.lit(False))


def apply_retention(df: DataFrame, ts: str, cutoff: Column) -> tuple[DataFrame, Column]:
    """Rows with `ts` strictly before the cutoff are removed; NULL times stay. Returns the remaining rows
    and the condition that marks a removed row (for counting in the same scan)."""
    removed = expired(ts, cutoff)
    return df.filter(~removed), removed
