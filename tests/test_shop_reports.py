import re

import pytest
from pyspark.sql import functions as F

from martforge.plans import shop_reports as sr
from martforge.sources.workspace import run_folder
from tests.oracle import assert_same

CASES = [
    (sr.daily_category_revenue, sr.DAILY_CATEGORY_REVENUE_SQL),
    (sr.category_price_drift, sr.CATEGORY_PRICE_DRIFT_SQL),
    (sr.daily_sales_summary, sr.DAILY_SALES_SUMMARY_SQL),
    (sr.daily_category_db_load, sr.DAILY_CATEGORY_DB_LOAD_SQL),
    (sr.daily_sales_catchup, sr.DAILY_SALES_CATCHUP_SQL),
    (sr.top_customers_by_revenue, sr.TOP_CUSTOMERS_SQL),
    (sr.high_price_spend, sr.HIGH_PRICE_SPEND_SQL),
    (sr.customer_repeat_interval, sr.CUSTOMER_REPEAT_INTERVAL_SQL),
    (sr.price_band_filter, sr.PRICE_BAND_FILTER_SQL),
    (sr.orphan_transactions, sr.ORPHAN_TRANSACTIONS_SQL),
    (sr.dedup_transactions, sr.DEDUP_TRANSACTIONS_SQL),
    (sr.customer_engagement, sr.CUSTOMER_ENGAGEMENT_SQL),
    (sr.cohort_retention, sr.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, job, sql):
    src = f"{data_dir}/{folder}"
    assert_same(job(spark, src), sql, src)


def _union_find_clusters(rows):
    """Brute-force clusters: union every pair of ids sharing a normalised e-mail or name and city."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(s):
        return None if s is None else re.sub(r"\s+", " ", s.lower()).strip() or None

    owners = {}
    for cid, name, email, city in rows:
        parent.setdefault(cid, cid)
        keys = []
        if norm(email):
            keys.append(("e", norm(email)))
        if norm(name) and norm(city):
            keys.append(("n", norm(name), norm(city)))
        for k in keys:
            if k in owners:
                a, b = find(cid), find(owners[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    return {cid: (min(m), len(m)) for m in members.values() for cid in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    raw = spark.read.parquet(f"{src}/shop_customers.parquet").select("customer_id", "customer_name", "email", "city")
    want = _union_find_clusters([tuple(r) for r in raw.collect()])
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in sr.customer_identity_clusters(spark, src).collect()}
    assert got == want


def test_identity_clusters_chain_and_hot_key(spark):
    rows = [
        ("C5", "Ann  Lee", "a@x", "York"),
        ("C4", "ann lee", "b@x", " york"),  # same name and city as C5 after normalising
        ("C3", "Bo", "B@X ", None),  # same e-mail as C4
        ("C2", "Cy", None, None),  # linked to nothing
        ("C1", "Cy", "", "Rome"),  # empty e-mail never links
    ] + [(f"D{i:03d}", f"n{i}", "shared@x", None) for i in range(50)]  # one e-mail shared by many ids
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, email string, city string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in sr.identity_clusters_of(df).collect()}
    assert got["C5"] == got["C4"] == got["C3"] == ("C3", 3)
    assert got["C2"] == ("C2", 1) and got["C1"] == ("C1", 1)
    assert got["D049"] == ("D000", 50)


def test_catchup_rerun_and_emptied_day(spark):
    sales = spark.createDataFrame(
        [("T1", "C1", "p", "c", 2, 1.5, "2024-01-02"), ("T2", "C1", "p", "c", 1, 1.0, "2024-01-03")],
        "transaction_id string, customer_id string, product_name string, category string, quantity int, "
        "price double, transaction_date string",
    )
    out = run_folder(spark, "catchup-test")
    first = {r.sale_date.isoformat(): (float(r.daily_revenue), r.daily_sales)
             for r in sr.catch_up(spark, sales, out, "2024-01-01", "2024-01-04").collect()}
    assert first == {"2024-01-01": (0.0, 0), "2024-01-02": (3.0, 1), "2024-01-03": (1.0, 1), "2024-01-04": (0.0, 0)}
    assert sr.missing_days(spark, out, "2024-01-01", "2024-01-04").count() == 0
    # Backfill 2024-01-03 after its sale disappeared: the day is replaced by an empty total, others stay.
    sr.backfill_daily(spark, sales.filter(F.col("transaction_id") == "T1"), out, "2024-01-03", "2024-01-03")
    again = {r.sale_date.isoformat(): (float(r.daily_revenue), r.daily_sales)
             for r in sr.catch_up(spark, sales, out, "2024-01-01", "2024-01-04").collect()}
    assert again == {**first, "2024-01-03": (0.0, 0)}
