"""Data-quality checks. Each check returns a DataFrame computed in as few scans as possible (one `agg`
of conditional counts instead of one count action per rule). Raising is a separate, optional step."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

SIMPLE_TYPE_NAMES = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


class CheckFailed(RuntimeError):
    """A gate that is meant to stop the run."""


def simple_type(dtype) -> str:
    """A column type as Spark names it in short form ('int', 'double', 'string')."""
    name = dtype.simpleString()
    return SIMPLE_TYPE_NAMES.get(name, name)


def missing_condition(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(column)
    dtype = df.schema[column].dataType.simpleString()
    return c.isNull() | F.isnan(c) if dtype in ("double", "float") else c.isNull()


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in table order: name, simple type, table rows and missing values (NULL, or NaN
    for floating columns). One scan."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing_condition(df, f.name)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)],
    )
    entries = [
        F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.lit(simple_type(f.dataType)).alias("data_type"),
            F.col(f"m{i}").alias("missing_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return (
        counts.select("__rows", F.explode(F.array(*entries)).alias("e"))
        .select("e.pos", "e.column_name", "e.data_type", F.col("__rows").alias("row_count"), "e.missing_count")
        .orderBy("pos")
        .drop("pos")
    )


def incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of the columns is NULL or NaN."""
    cond = F.lit(False)
    for c in columns or df.columns:
        cond = cond | missing_condition(df, c)
    return cond


def rule_counts(df: DataFrame, rules: dict[str, Column], name_col: str = "rule",
                also: dict[str, Column] | None = None) -> DataFrame:
    """One row per rule: rows breaking it and whether none does. Rules are conditions that mark a
    violation; all are counted in one scan. `also` adds to a rule's count what no row shows alone, such as
    repeated keys, as scalar subqueries."""
    also = also or {}
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, cond in enumerate(rules.values())])
    entries = [F.struct(F.lit(n).alias(name_col), (F.col(f"r{i}") + also.get(n, F.lit(0))).alias("violating_rows"))
               for i, n in enumerate(rules)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        f"e.{name_col}", "e.violating_rows", (F.col("e.violating_rows") == 0).alias("passed")
    )


def row_count_gate(tables: dict[str, tuple[DataFrame, int]], heavy_above: int = 10000) -> DataFrame:
    """Rows per table against a minimum, with a heavy/light label."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(minimum).cast("bigint").alias("minimum")
        )
        for name, (df, minimum) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "row_count", "minimum", (F.col("row_count") >= F.col("minimum")).alias("passed"),
        F.when(F.col("row_count") > heavy_above, "heavy").otherwise("light").alias("size_label"),
    )


def enforce(report: DataFrame, passed: str = "passed", what: str = "check") -> DataFrame:
    """Raise when any row of a (small) report did not pass; return the report otherwise."""
    failed = report.filter(~F.col(passed)).limit(5).collect()
    if failed:
        raise CheckFailed(f"{what} failed: {[r.asDict() for r in failed]}")
    return report


@dataclass
class FilterMetrics:
    kept: DataFrame
    input_count: int
    kept_count: int
    seconds: float

    @property
    def rejected_count(self) -> int:
        return self.input_count - self.kept_count


def filter_with_metrics(df: DataFrame, keep: Column, sink) -> FilterMetrics:
    """Filter and write the kept rows with `sink(kept)`, counting rows in and kept during that same write
    through observed metrics (no extra scan)."""
    obs_in, obs_out = Observation("rows_in"), Observation("rows_kept")
    started = time.monotonic()
    kept = df.observe(obs_in, F.count(F.lit(1)).alias("n")).filter(keep).observe(obs_out, F.count(F.lit(1)).alias("n"))
    sink(kept)
    seconds = time.monotonic() - started
    return FilterMetrics(kept, obs_in.get["n"], obs_out.get["n"], seconds)


def invalid_with_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add `reasons`: the sorted names of the rules a row breaks (empty when valid)."""
    names = sorted(rules)
    reasons = F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons)
