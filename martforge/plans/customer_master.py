"""One master record per person, merged from all customer ids that belong to them, with their total sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import nan_to_null, strict_date
from martforge.plans.shop_reports import identity_clusters_of, normalise_text
from martforge.sources.tables import read_table
from martforge.sources.workspace import run_folder


def person_lookup_of(customers: DataFrame) -> DataFrame:
    """The person that every customer id belongs to."""
    return identity_clusters_of(customers).select("customer_id", F.col("cluster_id").alias("person_id"))


def merged_customers_of(customers: DataFrame, sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per person of the lookup table.

    The e-mail is the one that most of the person's rows have, the first in text order among equals. Sales lines that are
    repeated exactly count once. Sales are added up per customer id and e-mails per person and address before they are
    joined, so one busy customer does not load one task.
    """
    rows = customers.select("customer_id", normalise_text("email").alias("email"), strict_date("registration_date").alias("registered"))
    persons = lookup.groupBy("person_id").agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids"))
    addresses = rows.join(lookup, "customer_id").groupBy("person_id", "email").agg(
        F.count(F.lit(1)).alias("uses"), F.min("registered").alias("registered"))
    contact = addresses.groupBy("person_id").agg(
        F.min(F.when(F.col("email") != "", F.struct(-F.col("uses"), "email")))["email"].alias("email"),
        F.min("registered").alias("registration_date"))
    per_id = sales.dropDuplicates().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * nan_to_null("price")).alias("revenue"))
    sold = per_id.join(lookup, "customer_id").groupBy("person_id").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return persons.join(contact, "person_id", "left").join(sold, "person_id", "left").select(
        "person_id", "customer_ids", "email", "registration_date",
        F.coalesce("lines", F.lit(0)).alias("sales_lines"), F.coalesce("revenue", F.lit(0.0)).alias("total_revenue"))


def merged_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lookup table from customer ids to persons and merge the master records with it."""
    customers = read_table(spark, source_dir, "shop_customers")
    out = run_folder(spark, "customer_persons")
    person_lookup_of(customers).write.parquet(out)
    lookup = spark.read.schema("customer_id string, person_id string").parquet(out)
    return merged_customers_of(customers, read_table(spark, source_dir, "shop_transactions"), lookup)
