import pandas as pd
import pytest
from pyspark.sql import functions as F

from martforge.operators.aggregates import grouped_metric
from martforge.plans import till_sales as ts
from tests.oracle import assert_same

CASES = [
    (ts.store_sales_report, ts.STORE_SALES_REPORT_SQL),
    (ts.grouped_metric, ts.GROUPED_METRIC_SQL),
    (ts.top_products_by_category, ts.TOP_PRODUCTS_SQL),
    (ts.stale_export_files, ts.STALE_EXPORT_FILES_SQL),
    (ts.store_shift_comparison, ts.STORE_SHIFT_COMPARISON_SQL),
    (ts.store_basket_mix, ts.STORE_BASKET_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, job, sql):
    src = f"{data_dir}/{folder}"
    assert_same(job(spark, src), sql, src)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    got = {r.category: r for r in ts.approx_spend_quantiles(spark, src).collect()}
    till = pd.read_parquet(f"{src}/till_sales.parquet")
    till["revenue"] = till["price"] * till["quantity_sold"]
    till["category"] = till["category"].str.strip(" ").str.upper()
    till = till.dropna(subset=["category", "revenue"])
    assert set(got) == set(till["category"])
    for cat, grp in till.groupby("category"):
        values = sorted(grp["revenue"])
        n = len(values)
        row = got[cat]
        assert row.line_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of {cat}"
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_grouped_metric_rejects_unknown_operation(spark):
    df = spark.createDataFrame([("S1", 1), ("S1", None), (None, 3), ("S2", None)], "store string, quantity_sold int")
    with pytest.raises(ValueError):
        grouped_metric(df, "store", "quantity_sold", "median")
    sums = {r.store: r.value for r in grouped_metric(df, "store", "quantity_sold", "sum").collect()}
    assert sums == {"S1": 1.0, "S2": 0.0}
    counts = {r.store: r.value for r in grouped_metric(df, "store", "quantity_sold", "count").collect()}
    assert counts == {"S1": 1.0, "S2": 0.0}


def test_per_batch_matches_per_file_aggregate(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = {r.source_file: r for r in ts.per_batch_transform(spark, src).collect()}
    till = spark.read.parquet(f"{src}/till_sales.parquet")
    want = till.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price") * F.col("quantity_sold")).alias("r"))
    for row in want.collect():
        assert got[row.source_file].line_count == row.n
        assert got[row.source_file].revenue == pytest.approx(row.r)
