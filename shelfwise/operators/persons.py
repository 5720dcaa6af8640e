"""One customer per person: records that share an email are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETAILS = ["first_name", "last_name", "gender", "date_of_birth", "state"]


def _emails(shoppers: DataFrame) -> DataFrame:
    """Shoppers with comparable emails; ``alone`` tells apart those without one."""
    email = F.lower(F.trim("email"))
    return shoppers.withColumn("email", email).withColumn("alone", F.when(F.coalesce(email, F.lit("")) == "", F.col("customer_id")))


def surviving_ids(shoppers: DataFrame) -> DataFrame:
    """(customer_id, surviving_id) for every shopper record: the lowest id with the same email.

    Emails compare without surrounding spaces and case; records without one stay alone.
    """
    named = _emails(shoppers).filter("alone IS NULL").select("email", "customer_id")
    lowest = named.groupBy("email").agg(F.min("customer_id").alias("surviving_id"))
    alone = _emails(shoppers).filter("alone IS NOT NULL").select("customer_id", F.col("customer_id").alias("surviving_id"))
    return named.join(lowest, "email").select("customer_id", "surviving_id").unionByName(alone)


def reassign(rows: DataFrame, survivors: DataFrame, column: str = "customer_id") -> DataFrame:
    """``rows`` with surviving ids in ``column``; ids that ``survivors`` does not know stay."""
    known = survivors.select(F.col("customer_id").alias(column), "surviving_id")
    return rows.join(known, column, "left").withColumn(column, F.coalesce("surviving_id", column)).select(*rows.columns)


def merged_customers(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with its number of records and orders.

    Each detail comes from the lowest customer_id that has one. ``orders`` must carry
    surviving ids already. Both aggregates combine records before they are shuffled, so
    an email or a customer with very many rows does not fill one task.
    """
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in DETAILS]
    people = _emails(shoppers).groupBy("email", "alone").agg(
        F.min("customer_id").alias("customer_id"), *first, F.count(F.lit(1)).alias("merged_records"))
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return people.join(counts, "customer_id", "left").select(
        "customer_id", "email", *DETAILS, "merged_records", F.coalesce("orders", F.lit(0)).alias("orders"))
