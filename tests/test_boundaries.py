"""Threshold and edge rows built by hand: each limit is tested on both sides."""

import datetime as dt
from decimal import Decimal

from martforge.plans import insurance as ins
from martforge.plans import members as mb
from martforge.plans import payments as pm
from martforge.plans import till_sales as ts

PAYMENTS = "payment_id bigint, customer_id string, transaction_date timestamp, amount double, status string, created_at timestamp"
MEMBERS = "id bigint, name string, email string, created_at timestamp, status string"
PURCHASES = "id bigint, product string, price decimal(10,2), quantity int, customer_id bigint, purchase_date timestamp"


def ts_(*parts):
    return dt.datetime(*parts)


def test_high_value_line_total_is_strictly_above_1000(spark):
    till = spark.createDataFrame(
        [("f", "S1", 1, "p", "C", 500.0, 2, None), ("f", "S1", 2, "p", "C", 500.01, 2, None), ("f", None, 3, None, None, None, 1, None)],
        "source_file string, store string, product_id bigint, product_name string, category string, price double, "
        "quantity_sold int, sale_time string",
    )
    report = {(r.section, r.metric, r.group_key): r.value for r in ts.store_report_of(till).collect()}
    assert report[("high_value", "count", None)] == 1.0
    assert report[("store", "count", "S1")] == 2.0 and report[("store", "sum", "S1")] == 2000.02
    assert report[("category", "transaction_count", "C")] == 2.0
    assert not any(k[2] is None for k in report if k[0] != "high_value")  # NULL store and category left out


def test_spend_tiers_and_status_limits(spark):
    members = spark.createDataFrame([(i, f"m{i}", None, None, "Regular") for i in range(1, 7)], MEMBERS)
    day = ts_(2024, 1, 1)
    purchases = spark.createDataFrame(
        [
            (1, "a", Decimal("100.00"), 1, 1, day),  # exactly 100 in one purchase: Regular, not high value
            (2, "a", Decimal("50.00"), 1, 2, day), (3, "a", Decimal("50.00"), 1, 2, day),  # 100 in two: high value
            (4, "a", Decimal("200.00"), 1, 3, day),  # exactly 200: VIP tier
            (5, "a", Decimal("99.99"), 1, 4, day),  # Occasional
            (6, "a", Decimal("500.00"), 1, 5, day),  # exactly 500: status stays Regular
            (7, "a", Decimal("500.01"), 1, 6, day),  # above 500: VIP status
        ],
        PURCHASES,
    )
    summary = mb.member_summary_of(members, mb.loaded_purchases(members, purchases))
    assert sorted(r.customer_id for r in mb.high_value_of(summary).collect()) == [2]  # the others bought once
    segs = {r.segment: r.customer_count for r in mb.spend_segments_of(summary).collect()}
    assert segs == {"Regular": 2, "VIP": 3, "Occasional": 1}
    status = {r.id: (r.new_status, r.changed) for r in mb.status_changes_of(members, summary).collect()}
    assert status[5] == ("Regular", False) and status[6] == ("VIP", True)


def test_loading_rules_and_lowest_price_per_id(spark):
    members = spark.createDataFrame([(1, "a", None, None, None)], MEMBERS)
    day = ts_(2024, 1, 1)
    purchases = spark.createDataFrame(
        [
            (1, "x", Decimal("11.00"), 1, 1, day), (1, "x", Decimal("10.00"), 1, 1, day),  # re-insert: lowest price wins
            (2, "x", Decimal("0.00"), 1, 1, day),  # price 0 rejected
            (3, "x", Decimal("5.00"), 0, 1, day),  # quantity 0 rejected
            (4, None, Decimal("5.00"), 1, 1, day),  # product NULL rejected
            (5, "x", Decimal("5.00"), 1, 9, day),  # unknown member rejected
            (6, "x", Decimal("5.00"), None, 1, day),  # quantity NULL rejected
        ],
        PURCHASES,
    )
    loaded = mb.loaded_purchases(members, purchases).collect()
    assert [(r.id, r.price) for r in loaded] == [(1, Decimal("10.00"))]


def test_repeat_buyers_midnight_belongs_to_new_day(spark, tmp_path):
    members = spark.createDataFrame([(1, "a", None, None, None)], MEMBERS)
    purchases = spark.createDataFrame(
        [
            (1, "x", Decimal("1.00"), 1, 1, ts_(2024, 1, 1, 23, 59, 59)),
            (2, "x", Decimal("1.00"), 1, 1, ts_(2024, 1, 2, 0, 0, 0)),
            (3, "x", Decimal("1.00"), 2, 1, ts_(2024, 1, 2, 12, 0, 0)),
            (4, "x", Decimal("1.00"), 1, 1, None),
            (5, "x", Decimal("1.00"), 1, 1, None),
        ],
        PURCHASES,
    )
    folder = tmp_path / "src"
    folder.mkdir()
    members.write.parquet(str(folder / "members.parquet"))
    purchases.write.parquet(str(folder / "member_purchases.parquet"))
    rows = mb.repeat_buyers(spark, str(folder)).collect()
    assert [(str(r.purchase_day), r.daily_purchases, r.daily_spent) for r in rows] == [("2024-01-02", 2, Decimal("3.00"))]


def test_bmi_limits_pass_and_outside_fail(spark):
    rows = [(30, b, 0, "no", "northeast", 100.0) for b in (10.0, 60.0, 9.99, 60.01)] + [(-1, 20.0, 0, "no", "x", 0.0)]
    clean = spark.createDataFrame(rows, "age int, bmi double, children int, smoker string, region string, charges double")
    checks = {r.rule: r.violating_rows for r in ins.range_checks_of(clean).collect()}
    assert checks == {"negative_age": 1, "bmi_out_of_range": 2, "negative_charges": 0}


def test_amount_zero_rejected_by_filter_but_valid(spark):
    rows = spark.createDataFrame(
        [(1, "c", ts_(2024, 1, 1), 0.0, "completed", ts_(2024, 1, 1)), (2, "c", ts_(2024, 1, 1), float("nan"), None, ts_(2024, 1, 1)),
         (3, "c", ts_(2024, 1, 1), 0.01, "x", ts_(2024, 1, 1)), (4, None, None, -1.0, "x", ts_(2024, 1, 1))],
        PAYMENTS,
    )
    assert [r.payment_id for r in rows.filter(pm.positive_amount()).collect()] == [3]
    reasons = {r.payment_id: r.reasons for r in pm.validate_payments(rows).collect()}
    assert reasons == {1: [], 2: [], 3: [], 4: ["negative_amount", "null_customer", "null_date"]}


def test_freshness_window_and_interval_edges(spark):
    as_of = ts_(2024, 12, 31, 23, 50)
    rows = spark.createDataFrame(
        [(1, "c", ts_(2024, 1, 1, 6), 1.0, "x", as_of - dt.timedelta(minutes=10)),  # window start: excluded
         (2, "c", ts_(2024, 1, 1, 5, 59, 59), 1.0, "x", as_of),  # as_of itself: included
         (3, "c", None, 1.0, "x", as_of + dt.timedelta(seconds=1))],  # after as_of: ignored
        PAYMENTS,
    )
    f = pm.freshness_of(rows).first()
    assert (f.recent_rows, f.latest_created_at, f.passed) == (1, as_of, True)
    iv = {r.payment_id: (r.interval_start, r.interval_end) for r in pm.assign_intervals_of(rows).collect()}
    assert iv[1] == (ts_(2024, 1, 1, 6), ts_(2024, 1, 2, 6))
    assert iv[2] == (ts_(2023, 12, 31, 6), ts_(2024, 1, 1, 6))
    assert iv[3] == (None, None)


def test_grouped_metric_all_null_and_empty_inputs(spark):
    empty = spark.createDataFrame([], "store string, quantity_sold int")
    assert ts.grouped_metric_of(empty, "store", "quantity_sold", "sum").count() == 0
    empty_pay = spark.createDataFrame([], PAYMENTS)
    assert pm.multi_grain_totals_of(empty_pay).count() == 0
    assert pm.freshness_of(empty_pay).first().passed is False
