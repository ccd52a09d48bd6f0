"""Tables that become current together, and the loads built on them."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.plans.payments import incremental_load, initial_load
from martforge.sources.published import PublishedTables
from martforge.sources.workspace import run_folder


def test_readers_follow_the_last_complete_run(spark):
    store = PublishedTables(spark, run_folder(spark, "published-test"))
    assert store.current() is None and store.read("a") is None
    store.publish({"a": spark.range(3), "b": spark.range(1)}, {"mark": 7})
    old = store.read("a")
    store.publish({"a": lambda: store.read("a").filter("id > 0")})
    assert old.count() == 3 and store.read("a").count() == 2  # a reader keeps the files it started with
    assert store.read("b") is None and store.current()["notes"] == {}


def test_incremental_load_stops_and_advances(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(1, "a", at(1)), (2, "b", at(2)), (3, "a", at(3)), (4, None, at(3))], "payment_id bigint, customer_id string, created_at timestamp")
    store = PublishedTables(spark, run_folder(spark, "incremental-test"))
    initial_load(store, rows.filter(F.col("created_at") <= F.lit(at(2))), "2024-01-01 02:00:00")
    assert incremental_load(rows, store) is True
    assert sorted(r.payment_id for r in store.read("rows").collect()) == [2, 3, 4]
    current = store.current()
    assert current["notes"]["bookmark"] == int(at(3).timestamp()) * 1_000_000
    assert incremental_load(rows, store) is False and store.current() == current  # nothing newer than the bookmark


def test_empty_first_load(spark):
    store = PublishedTables(spark, run_folder(spark, "empty-load-test"))
    rows = spark.createDataFrame([], "payment_id bigint, customer_id string, created_at timestamp")
    initial_load(store, rows, "2024-01-01 02:00:00")
    assert incremental_load(rows, store) is False and store.read("rows").count() == 0
