"""End-of-day publishing, revenue alerts and till retention."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.plans import end_of_day, till_history
from martforge.sources.published import PublishedTables
from martforge.sources.tables import SCHEMAS, read_table
from martforge.sources.workspace import run_folder
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (end_of_day.end_of_day_reports, end_of_day.END_OF_DAY_REPORTS_SQL),
    (end_of_day.category_revenue_alerts, end_of_day.CATEGORY_REVENUE_ALERTS_SQL),
    (till_history.till_history_rollup, till_history.TILL_HISTORY_ROLLUP_SQL),
])
def test_jobs_match_sql(spark, data_dir, folder, job, sql):
    assert assert_same(job(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}") > 0


def failing(df):
    """df with a column that fails when it is written."""
    return df.withColumn(df.columns[0], F.raise_error(F.lit("made to fail for the test")).cast(df.schema[0].dataType))


def test_a_failed_table_leaves_both_old_ones(spark, data_dir, monkeypatch):
    store = PublishedTables(spark, run_folder(spark, "end-of-day-test"))
    reports = run_folder(spark, "end-of-day-reports")
    tables = [read_table(spark, f"{data_dir}/sf0.001", t) for t in ("shop_transactions", "shop_customers", "payments")]
    end_of_day.run_end_of_day(store, reports, *tables)
    before = store.current(), store.read("category_revenue").count(), spark.read.parquet(reports).count()
    monkeypatch.setattr(end_of_day, "customer_engagement_of", lambda *_: failing(tables[1]))
    with pytest.raises(Exception, match="made to fail"):
        end_of_day.run_end_of_day(store, reports, tables[0].limit(5), *tables[1:])
    assert (store.current(), store.read("category_revenue").count(), spark.read.parquet(reports).count()) == before


def test_days_without_sales_raise_alerts(spark):
    """29 steady days, then one without sales, made up for the test; the last day has sales again."""
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    rows = [(day(i), "A", 100.0 + i % 2) for i in range(29)] + [(day(30), "A", 100.0)] + [(day(i), "B", 5.0) for i in range(28)]
    found = end_of_day.revenue_alerts_of(spark.createDataFrame(rows, "sale_date date, category string, revenue double")).collect()
    assert [(r["sale_date"], r["category"], r["revenue"], r["expected_revenue"]) for r in found] == [(day(29), "A", 0.0, 100.5)]


def till_lines(spark, names):
    return spark.createDataFrame([(n, "S1", 1, "tea", " food", 2.0, 3, "10:00") for n in names], SCHEMAS["till_sales"])


def test_roll_up_survives_a_stop_and_repeats_nothing(spark, monkeypatch):
    store = PublishedTables(spark, run_folder(spark, "till-history-test"))
    old, late, odd = "sales_morning_S1_20241201_080000.csv", "sales_morning_S1_20241230_080000.csv", "Sales_morning_S1_20241201_080000.csv"
    lines = till_lines(spark, [old, old, late, odd, "sales_x.csv"])
    publish = PublishedTables._point_to
    monkeypatch.setattr(PublishedTables, "_point_to", lambda *_: 1 / 0)  # stops after the tables, before they are current
    with pytest.raises(ZeroDivisionError):
        till_history.roll_up_history(store, "2024-12-31 00:00:00", lines)
    monkeypatch.setattr(PublishedTables, "_point_to", publish)
    assert store.read("totals") is None
    totals = lambda df: sorted((str(r["sale_day"]), r["category"], r["line_count"], r["quantity"], r["revenue"]) for r in df.collect())
    first = [("2024-12-01", "FOOD", 2, 6, 12.0)]
    assert totals(till_history.roll_up_history(store, "2024-12-31 00:00:00", lines)) == first
    current = store.current()
    assert totals(till_history.roll_up_history(store, "2024-12-31 00:00:00")) == first and store.current() == current
    assert sorted(r["source_file"] for r in store.read("detail").collect()) == sorted([odd, late, "sales_x.csv"])
    more = till_history.roll_up_history(store, "2025-01-31 00:00:00", till_lines(spark, [old]))
    assert totals(more) == [("2024-12-01", "FOOD", 3, 9, 18.0), ("2024-12-30", "FOOD", 1, 3, 6.0)]
    assert sorted(r["source_file"] for r in store.read("removed_files").collect()) == [old, old, late]
