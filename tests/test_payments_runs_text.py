import csv
import io

import pytest
from pyspark.sql import functions as F
from martforge.plans import payments as pm
from martforge.plans import text_files as tf


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_bound(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    got = pm.approx_daily_unique_customers(spark, src)
    exact = (
        spark.read.parquet(f"{src}/payments.parquet").filter(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("payment_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("exact"))
    )
    joined = got.join(exact, "payment_day", "full_outer").collect()
    for r in joined:
        assert r.payment_rows == r.rows
        assert abs(r.approx_customers - r.exact) <= max(2, 0.05 * r.exact)


def _python_csv_expected(rows):
    """Expected parse of raw export lines, by Python's csv module."""
    import datetime as dt
    import re

    out = {}
    header = "transaction_id,customer_id,product_name,category,quantity,price,transaction_date"
    for source_file, line_no, value in rows:
        if value.endswith("\r"):
            value = value[:-1]
        if value.startswith("﻿"):
            value = value[1:]
        if value == "" or value == header:
            continue
        fields = next(csv.reader(io.StringIO(value)))
        if len(fields) != 7:
            continue
        t = [f if f != "" else None for f in fields]
        q = int(t[4]) if t[4] is not None and re.fullmatch(r"[+-]?[0-9]+", t[4]) else None
        p = float(t[5]) if t[5] is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t[5]) else None
        d = None
        if t[6] is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t[6]):
            try:
                d = dt.date.fromisoformat(t[6])
            except ValueError:
                d = None
        out[(source_file, line_no)] = (t[0], t[1], t[2], t[3], q, p, d)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_csv_matches_python_csv(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    lines = spark.read.parquet(f"{src}/csv_lines.parquet")
    want = _python_csv_expected([tuple(r) for r in lines.collect()])
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in tf.raw_csv_ingest(spark, src).collect()}
    assert got.keys() == want.keys()
    assert [k for k in want if got[k] != want[k]][:5] == []


def test_raw_csv_edge_lines(spark):
    rows = [
        ("f", 1, "﻿transaction_id,customer_id,product_name,category,quantity,price,transaction_date\r"),
        ("f", 2, 'T1,C1,"Desk, oak",Furniture,NA,NaN,2024-02-30'),
        ("f", 3, ""),
        ("f", 4, "T2,,Lamp,Tools,1.5,12,99,2024-01-01"),  # an unquoted decimal comma makes 8 fields
        ("f", 5, "T3,C3,Lamp,Tools,2,3.50,2024-01-01\r"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, value string")
    parsed = {r.line_no: r for r in tf.parse_csv_lines(lines).collect()}
    assert set(parsed) == {2, 4, 5}
    assert (parsed[2].product_name, parsed[2].quantity, parsed[2].price, parsed[2].transaction_date) == ("Desk, oak", None, None, None)
    assert parsed[4].n_fields == 8
    assert (parsed[5].quantity, parsed[5].price, str(parsed[5].transaction_date)) == (2, 3.5, "2024-01-01")


def _brute_streaks(rows):
    """Longest failed streak per job by walking each job's runs in order; a later streak wins ties."""
    out = {}
    for dag in {r[1] for r in rows}:
        best, cur = (0, None, None), None
        for _, _, state, t in sorted((r for r in rows if r[1] == dag), key=lambda r: (r[3], r[0])):
            cur = ((cur[0] + 1, cur[1], t) if cur else (1, t, t)) if state == "failed" else None
            if cur and cur[0] >= best[0]:
                best = cur
        out[dag] = best
    return out
