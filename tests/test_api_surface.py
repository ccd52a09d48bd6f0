"""Library functions that jobs compose but no single job exercises end to end."""

import pandas as pd
from pyspark.sql import functions as F

from martforge.functions import columns as C
from martforge.operators import transforms as T


def test_revenue_rename_and_flatten(spark):
    df = spark.createDataFrame([("a", 2, 1.5), ("a", 1, None)], "k string, quantity int, price double")
    out = T.with_revenue(df)
    assert [r.revenue for r in out.collect()] == [3.0, None]
    assert T.select_rename(out, {"k": "key", "revenue": "line_total"}).columns == ["key", "line_total"]
    flat = T.flatten_names(out.groupBy("k").agg(F.sum("revenue"), F.count("price")))
    assert flat.columns == ["k", "revenue_sum", "price_count"]


def test_user_transform_with_arguments(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "v int")

    def at_least(frame, column, minimum):
        return frame.filter(F.col(column) >= minimum)

    assert [r.v for r in T.apply_transform(df, at_least, column="v", minimum=5).collect()] == [5, 9]


def test_per_batch_pandas_function(spark):
    df = spark.createDataFrame([("f1", 1.0), ("f1", 2.0), ("f2", 5.0)], "batch string, x double")

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"batch": [pdf["batch"].iloc[0]], "total": [pdf["x"].sum()]})

    got = {r.batch: r.total for r in T.apply_per_batch(df, ["batch"], total, "batch string, total double").collect()}
    assert got == {"f1": 3.0, "f2": 5.0}


def test_round_half_up_and_json_fold(spark):
    df = spark.createDataFrame([("g", 1, 0.125), ("g", 2, 2.675)], "g string, i int, x double")
    assert [r.r for r in df.select(C.round_half_up("x").alias("r")).collect()] == [0.13, 2.68]
    folded = df.groupBy("g").agg(C.rows_to_json("i", "x").alias("j")).first().j
    assert folded == '[{"i":1,"x":0.125},{"i":2,"x":2.675}]'
