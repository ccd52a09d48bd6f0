"""Declared schemas (DDL) of the raw inputs and a reader that applies them.

Inputs are read under these schemas, never inferred: a wrong type fails at the scan instead of silently
turning a numeric column into text. Parquet scans keep predicate pushdown and column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.session import use_utc

SCHEMAS: dict[str, str] = {
    "shop_transactions": (
        "transaction_id string, customer_id string, product_name string, category string, "
        "quantity int, price double, transaction_date string"
    ),
    "shop_customers": (
        "customer_id string, customer_name string, email string, city string, state string, "
        "registration_date string"
    ),
    "till_sales": (
        "source_file string, store string, product_id bigint, product_name string, category string, "
        "price double, quantity_sold int, sale_time string"
    ),
    "payments": (
        "payment_id bigint, customer_id string, transaction_date timestamp, amount double, status string, "
        "created_at timestamp"
    ),
    "members": ("id bigint, name string, email string, created_at timestamp, status string"),
    "member_purchases": (
        "id bigint, product string, price decimal(10,2), quantity int, customer_id bigint, purchase_date timestamp"
    ),
    "member_updates": (
        "id bigint, name string, email string, status string, batch_no int, updated_at timestamp"
    ),
    "policyholders": (
        "age int, bmi double, children int, smoker string, region string, charges double"
    ),
    "dag_runs": (
        "id bigint, dag_id string, run_id string, run_type string, state string, execution_date timestamp, "
        "queued_at timestamp, start_date timestamp, end_date timestamp, external_trigger boolean, conf string"
    ),
    "csv_lines": ("source_file string, line_no int, value string"),
    "text_lines": ("file_name string, line_no int, value string"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan `<folder>/<name>.parquet` under its declared schema (UTC session, so instants stay UTC)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
