import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.operators.merges import upsert_columns

from martforge.plans import members as mb
from tests.oracle import assert_same

CASES = [
    (mb.member_purchase_analytics, mb.MEMBER_SUMMARY_SQL, True),
    (mb.daily_purchase_analytics, mb.DAILY_PURCHASE_ANALYTICS_SQL, False),
    (mb.repeat_buyers, mb.REPEAT_BUYERS_SQL, False),
    (mb.high_value_customers, mb.HIGH_VALUE_CUSTOMERS_SQL, True),
    (mb.spend_segments, mb.SPEND_SEGMENTS_SQL, False),
    (mb.member_business_summary, mb.MEMBER_BUSINESS_SUMMARY_SQL, False),
    (mb.member_initial_buckets, mb.MEMBER_INITIAL_BUCKETS_SQL, False),
    (mb.member_status_update, mb.MEMBER_STATUS_UPDATE_SQL, False),
    (mb.member_cascade_delete, mb.MEMBER_CASCADE_DELETE_SQL, False),
    (mb.constraint_violations, mb.CONSTRAINT_VIOLATIONS_SQL, False),
    (mb.row_count_gate_report, mb.ROW_COUNT_GATE_SQL, False),
    (mb.json_export_roundtrip, mb.JSON_EXPORT_ROUNDTRIP_SQL, False),
    (mb.member_churn_risk, mb.MEMBER_CHURN_RISK_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, job, sql, ordered):
    src = f"{data_dir}/{folder}"
    assert_same(job(spark, src), sql, src, ordered=ordered)


MEMBERS = "id bigint, name string, email string, created_at timestamp, status string"
UPDATES = "id bigint, name string, email string, status string, batch_no int, updated_at timestamp"


def _ts(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def test_upserts_follow_batch_order_and_null_updates(spark, data_dir):
    members = spark.createDataFrame(
        [(1, "Ann", "a@x", _ts(1), "Regular"), (2, "Bo", "b@x", _ts(1), "VIP")], MEMBERS
    )
    updates = spark.createDataFrame(
        [
            (1, "Ann2", "late@x", "VIP", 2, _ts(3)),
            (1, "Ann1", None, "Regular", 1, _ts(9)),  # earlier batch, later time: applied first
            (3, "Cy", "c@x", "vip", 1, _ts(2)),  # unknown id: inserted by its first update
            (3, "Cy2", None, "VIP", 1, _ts(4)),
        ],
        UPDATES,
    )

    cols = upsert_columns(members, updates, "id", ["batch_no", "updated_at"],
                          {"email": "email", "status": "status", "processed_at": "updated_at"}, {"name": "name"})
    got = {r.id: r for r in cols.collect()}
    assert (got[1].name, got[1].email, got[1].status) == ("Ann", "late@x", "VIP")
    assert got[1].processed_at == _ts(3).replace(tzinfo=None)  # collected instants are naive UTC
    assert (got[2].email, got[2].processed_at) == ("b@x", None)
    assert (got[3].name, got[3].email, got[3].status, got[3].created_at) == ("Cy", None, "VIP", None)


def test_versioned_update_counts_every_update(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = mb.member_versioned_update(spark, src)
    updates = spark.read.parquet(f"{src}/member_updates.parquet")
    members = spark.read.parquet(f"{src}/members.parquet")
    n = updates.groupBy("id").count()
    joined = got.join(n, "id", "left").join(members.select("id", F.lit(True).alias("stored")), "id", "left")
    bad = joined.filter(
        F.col("version") != F.coalesce(F.col("count"), F.lit(0)) + F.when(F.col("stored"), 1).otherwise(0)
    )
    assert bad.count() == 0
    assert got.count() == members.select("id").unionByName(updates.select("id")).distinct().count()


def test_upsert_columns_matches_brute_force(spark, data_dir):
    src = f"{data_dir}/odd"
    got = {r.id: tuple(r) for r in mb.member_upsert_columns(spark, src).collect()}
    members = {r.id: r for r in spark.read.parquet(f"{src}/members.parquet").collect()}
    state = {i: [r.name, r.email, r.status, r.created_at, None] for i, r in members.items()}
    ups = sorted(spark.read.parquet(f"{src}/member_updates.parquet").collect(), key=lambda r: (r.batch_no, r.updated_at))
    for u in ups:
        if u.id in state:
            state[u.id][1:3] = [u.email, u.status]
            state[u.id][4] = u.updated_at
        else:
            state[u.id] = [u.name, u.email, u.status, None, u.updated_at]
    want = {i: (i, *v) for i, v in state.items()}
    assert got.keys() == want.keys()
    assert sum(got[i] != want[i] for i in want) == 0
