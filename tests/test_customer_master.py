import datetime as dt

from pyspark.sql import functions as F

from martforge.plans.customer_master import merged_customer_master, merged_customers_of, person_lookup_of
from martforge.sources.tables import read_table


def test_records_of_one_person_are_merged(spark):
    """Customers and sales made up for the test; c1, c2 and c3 are one person."""
    customers = spark.createDataFrame([
        ("c2", "Ann Lee", "b@x.org", "Oslo", "2024-02-30"), ("c1", "ann  lee", " A@x.org", "OSLO", "2024-03-01"),
        ("c3", "A. Lee", "a@X.org ", None, "2024-01-05"), ("c3", "A. Lee", "b@x.org", None, None), ("c9", "Bo", "", "Rome", "soon"),
    ], "customer_id string, customer_name string, email string, city string, registration_date string")
    sales = spark.createDataFrame([
        ("t1", "c1", 2, 5.0), ("t1", "c1", 2, 5.0), ("t2", "c3", 1, float("nan")), ("t3", "c2", None, 4.0), ("t4", None, 1, 9.0), ("t5", "c7", 1, 9.0),
    ], "transaction_id string, customer_id string, quantity int, price double")
    lookup = person_lookup_of(customers)
    found = sorted(tuple(r) for r in merged_customers_of(customers, sales, lookup).collect())
    assert found == [("c1", ["c1", "c2", "c3"], "a@x.org", dt.date(2024, 1, 5), 3, 10.0), ("c9", ["c9"], None, None, 0, 0.0)]


def test_every_id_and_sale_belongs_to_one_person(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        source = f"{data_dir}/{folder}"
        master = merged_customer_master(spark, source).cache()
        ids = read_table(spark, source, "shop_customers").select("customer_id").distinct()
        owned = master.select(F.explode("customer_ids").alias("customer_id"))
        assert sorted(owned.collect()) == sorted(ids.collect())
        known = read_table(spark, source, "shop_transactions").distinct().join(ids, "customer_id", "left_semi")
        assert master.agg(F.sum("sales_lines")).first()[0] == known.count()
