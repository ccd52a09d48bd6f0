import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions import columns as C
from martforge.operators import transforms as T
from martforge.operators.joins import flag_members, keep_all, unmatched_rows
from martforge.operators.merges import apply_retention, insert_ignore, upsert_replace


def test_date_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 7, 5, 2),)], "ts timestamp")
    row = df.select(*[v.alias(k) for k, v in {**C.date_parts("ts"), **C.date_labels("ts")}.items()],
                    C.shift_days(F.to_date("ts"), -1).alias("prev"), C.minus_interval("ts", hours=8).alias("early")).first()
    assert (row.day_of_month, row.ds, row.ds_nodash, row.run_stamp) == (9, "2024-03-09", "20240309", "20240309_070502")
    assert row.ts == "2024-03-09T07:05:02Z" and str(row.prev) == "2024-03-08"
    assert row.early == dt.datetime(2024, 3, 8, 23, 5, 2)


def test_text_helpers(spark):
    df = spark.createDataFrame([("Data Lake",), ("data",), (None,)], "s string")
    got = df.select(C.matches("s", "data%", case_sensitive=False).alias("ci"), C.matches("s", "Data%").alias("cs"),
                    C.fill_null("s", "none").alias("f")).collect()
    assert [(r.ci, r.cs, r.f) for r in got] == [(True, True, "Data Lake"), (True, False, "data"), (None, None, "none")]


def test_conform_defaults_and_slices(spark):
    df = spark.createDataFrame([("1.5", "100000000"), ("x", "12.345")], "a string, b string")
    out = T.conform_types(df, "a double, b decimal(10,2)").collect()
    assert (out[0].a, out[0].b, out[1].a, float(out[1].b)) == (1.5, None, None, 12.35)
    d = T.with_defaults(spark.createDataFrame([(1, None)], "id int, quantity int"), {"quantity": 1, "version": 1})
    assert tuple(d.first()) == (1, None, 1)
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 15, 0, 0),), (dt.datetime(2024, 1, 16, 0, 0),), (None,)], "t timestamp")
    assert T.slice_logical_day(ts, "t", "2024-01-15").count() == 1


def test_filters_sorts_and_unions(spark):
    df = spark.createDataFrame([(1, 1000.0), (2, 1000.01), (3, float("nan")), (4, None), (5, 50.0)], "id int, v double")
    assert [r.id for r in T.filter_above(df, "v", 1000).collect()] == [2]
    assert sorted(r.id for r in T.filter_between(df, "v", 50, 1000).collect()) == [1, 5]
    assert [r.id for r in T.sort_rows(df.filter("id != 3"), ["v"], descending=True).collect()] == [2, 1, 5, 4]
    assert T.union_all(df, df).count() == 10
    assert T.drop_incomplete(df).count() == 3
    top = T.top_k(df.filter("id != 3"), "v", 2, ["id"]).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 2), (2, 1)]


def test_joins_and_merges(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "p"), (1, "q")], "k int, w string")
    assert sorted((r.k is None, r.k) for r in unmatched_rows(a, b, "k").collect()) == [(False, 2), (True, None)]
    assert keep_all(a, b.dropDuplicates(["k"]), "k").count() == 3
    assert {r.v: r.hit for r in flag_members(a, b, "k", "hit").collect()} == {"x": True, "y": False, "z": False}
    merged = upsert_replace(a, spark.createDataFrame([(2, "new"), (2, "again")], "k int, v string"), "k")
    assert sorted((r.k or 0, r.v) for r in merged.collect()) == [(0, "z"), (1, "x"), (2, "again"), (2, "new")]
    ins = insert_ignore(a.filter("k is not null"), spark.createDataFrame([(1, "no"), (3, "b"), (3, "a")], "k int, v string"), "k", ["v"])
    assert sorted((r.k, r.v) for r in ins.collect()) == [(1, "x"), (2, "y"), (3, "a")]
    kept, removed = apply_retention(spark.createDataFrame([(1,), (5,), (None,)], "t int"), "t", F.lit(3))
    assert kept.count() == 2


def test_exact_ratio_rounds_once(spark):
    # 1058019.57 / 1754448.91 = 0.6030495…: a quotient cut to 6 places first (0.603050) would round to 0.6031.
    df = spark.createDataFrame(
        [(Decimal("1058019.570000"), Decimal("1754448.910000")), (Decimal("1"), Decimal("8")),
         (Decimal("-1"), Decimal("32")), (Decimal("5"), Decimal("0")), (None, Decimal("3"))],
        "a decimal(38,6), b decimal(38,6)",
    )
    got = [r[0] for r in df.select(C.exact_ratio("a", "b")).collect()]
    assert got == [0.603, 0.125, -0.0313, None, None]
    assert df.select(C.exact_ratio(F.lit(7), F.lit(3), 2)).first()[0] == 2.33
