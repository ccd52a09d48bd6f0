"""Member history, point-in-time status, product pairs and purchase documents."""

import datetime as dt
import json

import pytest

from martforge.plans import member_baskets, member_history, members
from martforge.sources.published import PublishedTables
from martforge.sources.tables import SCHEMAS, read_table
from martforge.sources.workspace import run_folder
from tests.oracle import assert_same

at = lambda day, second=0: dt.datetime(2024, 5, day, 12, 0, second, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (member_history.member_history, member_history.MEMBER_HISTORY_SQL),
    (member_history.member_spend_by_past_status, member_history.MEMBER_SPEND_BY_PAST_STATUS_SQL),
    (member_baskets.products_bought_together, member_baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
])
def test_jobs_match_sql(spark, data_dir, folder, job, sql):
    assert assert_same(job(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}") > 0


def test_history_takes_late_and_repeated_updates(spark, data_dir):
    """In any order and split, updates give the same versions; a second time they add none."""
    people, updates = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("members", "member_updates"))
    whole = sorted(member_history.versions_of(member_history.known_states(people, updates)).collect(), key=str)
    store = PublishedTables(spark, run_folder(spark, "history-test"))
    member_history.update_history(store, people, updates.filter("batch_no % 2 = 0"))
    member_history.update_history(store, people.limit(0), updates.filter("batch_no % 2 = 1"))
    assert sorted(store.read("history").collect(), key=str) == whole
    assert sorted(member_history.update_history(store, people, updates).collect(), key=str) == whole


def test_purchase_takes_the_status_of_its_moment(spark):
    people = spark.createDataFrame([(1, "A", None, None, "Regular")], SCHEMAS["members"])
    updates = spark.createDataFrame(
        [(1, "A", None, " vip", 1, at(10)), (1, "A", "x", "VIP", 1, at(12)), (1, "A", "x", None, 2, at(20))], SCHEMAS["member_updates"])
    bought = spark.createDataFrame([(i, "p", 1, 1, 1, t) for i, t in enumerate([at(1), at(9), at(10), at(10, 1), at(19), at(20)])], "id long, product string, price int, quantity int, customer_id long, purchase_date timestamp")
    history = member_history.versions_of(member_history.known_states(people, updates))
    rows = member_history.with_past_status(bought, history).orderBy("id").collect()
    assert [r["status"] for r in rows] == ["REGULAR", "REGULAR", "VIP", "VIP", "VIP", None]


def test_large_basket_is_paired_in_parts(spark, monkeypatch):
    """The same pairs as a plain count, with a basket of 60 products formed in parts."""
    monkeypatch.setattr(member_baskets, "PRODUCTS_PER_TASK", 7)
    baskets = [[f"p{i}" for i in range(60)], ["p1", " P2 ", "p2", "p3"], ["p3", "p1"], ["rare"]]
    rows = [(i, p, 1, 1, i, at(1)) for i, basket in enumerate(baskets) for p in basket]
    bought = spark.createDataFrame(rows, "id long, product string, price int, quantity int, customer_id long, purchase_date timestamp")
    found = {(r["product_a"], r["product_b"]): (r["baskets_together"], r["lift"]) for r in member_baskets.product_pairs_of(bought).collect()}
    assert found == {("P1", "P2"): (2, 2 * 4 / (3 * 2)), ("P1", "P3"): (3, 3 * 4 / 9), ("P2", "P3"): (2, 2 * 4 / (2 * 3))}


def test_documents_give_back_every_purchase(spark, data_dir):
    folder = f"{data_dir}/odd"
    people, purchases = read_table(spark, folder, "members"), read_table(spark, folder, "member_purchases")
    loaded = members.loaded_purchases(people, purchases).collect()
    documents = member_baskets.member_purchase_documents(spark, folder).collect()
    read = [(d["customer_id"], p) for d in documents for p in json.loads(d["document"])]
    assert len(read) == len(loaded) == sum(d["purchase_count"] for d in documents) and len(documents) == people.count()
    stamp = lambda t: t and t.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    expected = {r["id"]: (r["customer_id"], r["product"], float(r["price"]), r["quantity"], stamp(r["purchase_date"])) for r in loaded}
    assert {p["id"]: (c, p["product"], p["price"], p["quantity"], p["purchase_date"]) for c, p in read} == expected


def test_document_text_is_exact(spark):
    people = spark.createDataFrame([(1,), (2,)], "id long")
    odd = 'é"\\/\n\x1f\x7f <b>'
    bought = spark.createDataFrame([(9, "b", 5, 1, 1, None), (2, odd, 7, 3, 1, at(1))], "id long, product string, price int, quantity int, customer_id long, purchase_date timestamp")
    documents = {r["customer_id"]: r["document"] for r in member_baskets.purchase_documents_of(people, bought).collect()}
    assert documents == {2: "[]", 1: (
        '[{"id":2,"product":"é\\"\\\\/\\n\\u001F\x7f <b>","price":7.00,"quantity":3,"purchase_date":"2024-05-01T12:00:00.000000Z"},'
        '{"id":9,"product":"b","price":5.00,"quantity":1,"purchase_date":null}]')}
