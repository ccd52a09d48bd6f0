"""Jobs that run again: lasting tables, streams that stop and resume, empty inputs and results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.operators.components import connected_components
from martforge.operators.quality import CheckFailed
from martforge.plans import members, payments, shop_reports, text_files
from martforge.sources.published import PublishedTables
from martforge.sources.tables import SCHEMAS
from martforge.sources.workspace import run_folder

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def payment(number, hours, created=None, amount=1.0):
    """A payment made up for the test; times in hours after noon."""
    at = NOON + dt.timedelta(hours=hours)
    return number, f"C{number}", at, amount, "completed", at if created is None else NOON + dt.timedelta(hours=created)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.explode(F.array("id", F.col("id") + 1)).alias("id"), F.col("id").alias("key"))
    found = connected_components(links.select("id"), links)
    assert found.filter("component = 0").count() == 301


def test_member_tables_last_between_runs(spark):
    def load(first):
        ids = range(first, first + 6)
        people = [{"id": i, "name": f"n{i}", "email": f"{i}@example.com"} for i in ids]
        bought = [{"id": 10 * i + k, "product": "p", "price": 60, "quantity": 1, "customer_id": i} for i in ids for k in (1, 2)]
        return (spark.createDataFrame(people).select("id", "name", "email"),
                spark.createDataFrame(bought).select("id", "product", "price", "quantity", "customer_id"))

    def conform(df, name):
        empty = table(spark, name, [])
        return empty.unionByName(df.select(*[F.col(c).cast(empty.schema[c].dataType) for c in df.columns]), allowMissingColumns=True)

    out = run_folder(spark, "members-test")
    for first, known in ((1, 6), (1, 6), (7, 12)):
        people, bought = load(first)
        found = members.member_purchase_job(spark, conform(people, "members"), conform(bought, "member_purchases"), out, NOON)
        assert (found.count(), found.agg(F.sum("total_purchases")).first()[0]) == (known, 2 * known)
    exported = spark.read.csv(f"{out}/exports/*", header=True)
    assert exported.count() == 12 and exported.columns[0] == "Customer ID"


def test_catch_up_leaves_stored_days_between_gaps(spark):
    out = run_folder(spark, "gaps-test")
    day = lambda n, price: ("T", "C", "p", "c", 1, price, f"2024-01-0{n}")
    before = table(spark, "shop_transactions", [day(2, 1.0)])
    shop_reports.backfill_daily(spark, before, out, "2024-01-02", "2024-01-02")
    after = table(spark, "shop_transactions", [day(1, 5.0), day(2, 9.0), day(3, 7.0)])
    found = shop_reports.catch_up(spark, after, out, "2024-01-01", "2024-01-03")
    assert [float(r.daily_revenue) for r in found.orderBy("sale_date").collect()] == [5.0, 1.0, 7.0]


def test_unreadable_pointer_stops_a_merge(spark, tmp_path):
    (tmp_path / "current.json").write_text("not a table")  # deliberately corrupted
    with pytest.raises(ValueError):
        payments.incremental_load(table(spark, "payments", [payment(1, 0)]), PublishedTables(spark, str(tmp_path)))


def test_loads_that_wait_for_fresh_payments(spark):
    rows, target = table(spark, "payments", [payment(1, 0)]), PublishedTables(spark, run_folder(spark, "fresh-test"))
    with pytest.raises(CheckFailed):
        payments.incremental_load(rows, target, fresh_as_of="2024-03-01 13:00:00")
    assert target.current() is None
    assert payments.incremental_load(rows, target, fresh_as_of="2024-03-01 12:05:00") and target.read("rows").count() == 1


def test_quotes_inside_csv_fields(spark):
    rows = [("f", 1, 'T1,C1,5" pipe,Tools,2,3.50,2024-01-01'), ("f", 2, 'T2,C1,"a, b",Tools,2,3.50,2024-01-01'), ("f", 3, '"' * 20000)]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, value string")
    out = run_folder(spark, "quotes-test")
    assert {r.line_no: r.product_name for r in text_files.ingest_csv_lines(spark, lines, out).collect()} == {1: '5" pipe', 2: "a, b"}
    assert text_files.ingest_csv_lines(spark, lines.filter("line_no = 3"), f"{out}/bad").count() == 0
