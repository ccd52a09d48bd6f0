"""Visits from extracts in any order. All events are made up for the test."""

import datetime as dt
import random

import pytest

from martforge.sources.published import PublishedTables
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder
from martforge.streaming import click_visits
from martforge.streaming.click_visits import CLICKSTREAM_VISITS_SQL, EVENT_SCHEMA, take_in, visits_of
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visits_match_sql(spark, data_dir, folder):
    assert assert_same(visits_of(read_table(spark, f"{data_dir}/{folder}", "events")), CLICKSTREAM_VISITS_SQL, f"{data_dir}/{folder}") > 0


def test_late_and_repeated_events_give_the_same_visits(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    events = [
        (i % 190, start + dt.timedelta(minutes=rng.choice([rng.randrange(1500), 30 * rng.randrange(50)])), rng.choice([1, 2, None]), rng.choice(["click", "purchase", None]))
        for i in range(200)]
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole = rows(visits_of(spark.createDataFrame(events, EVENT_SCHEMA)))
    rng.shuffle(events)
    store = PublishedTables(spark, run_folder(spark, "visits-test"))
    for part in (events[:60], events[60:120], events[100:], events[:30]):
        take_in(store, spark.createDataFrame(part, EVENT_SCHEMA))
    assert rows(store.read("visits")) == whole and len(whole) > 20


def test_stream_takes_each_extract_once(spark):
    base = run_folder(spark, "visit-stream-test")
    at = lambda minute: dt.datetime(2024, 3, 1, 10, minute, tzinfo=dt.timezone.utc)
    land = lambda rows: spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
    run = lambda: [tuple(r)[3:] for r in click_visits.run_click_visits(spark, f"{base}/in", f"{base}/out", f"{base}/progress").collect()]
    land([])
    assert run() == []
    land([(1, at(0), 5, "click"), (2, at(59), 5, "purchase")])
    assert sorted(run()) == [(1, 0), (1, 1)]
    land([(3, at(29), 5, "view")])  # late: joins both visits
    assert run() == [(3, 1)] and run() == [(3, 1)]
