"""Entity resolution for borrowers who appear under multiple customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.components import connected_components
from loanmart.operators.rows import union_all
from loanmart.operators.skew import find_hot_keys, salted_join

_VALID_SSN_PATTERN = r"^(?!000-00-0000)\d{3}-\d\d-\d{4}\z"


def link_customers(attributes_df: DataFrame) -> DataFrame:
    """Group customer ids that are linked, directly or transitively, by shared SSNs.

    The group id is the smallest customer id in the group. Customers who share an SSN are linked to the
    smallest id among them rather than pairwise, so a widely shared SSN adds only one edge per customer.
    """
    customers_df = attributes_df.filter("customer_id IS NOT NULL")
    valid_ssns_df = customers_df.filter(F.col("ssn").rlike(_VALID_SSN_PATTERN)).select(
        "customer_id", "ssn"
    )
    customer_ssns_df = valid_ssns_df.distinct()
    ssn_stats_df = customer_ssns_df.groupBy("ssn").agg(
        F.min("customer_id").alias("anchor"), F.count("*").alias("holders")
    )
    hot_keys = find_hot_keys(valid_ssns_df, ["ssn"])
    edges_df = salted_join(
        customer_ssns_df,
        ssn_stats_df.filter("holders > 1"),
        ["ssn"],
        "inner",
        hot_keys,
        ["customer_id"],
    )
    members_df = connected_components(edges_df.select("customer_id", "anchor")).toDF(
        "customer_id", "group_id"
    )

    sizes_df = members_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    joined_df = salted_join(
        members_df,
        sizes_df,
        ["group_id"],
        "inner",
        find_hot_keys(members_df, ["group_id"]),
        ["customer_id"],
    )
    linked_df = union_all(
        [joined_df, sizes_df.withColumn("customer_id", F.col("group_id"))]
    )
    return (
        customers_df.select("customer_id")
        .distinct()
        .join(linked_df, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            "group_size",
        )
        .fillna({"group_size": 1})
    )
