"""Link customers by shared or similar email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_email
from smeltery.operators.graphs import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.near_matches import find_one_edit_pairs
from smeltery.runtime.scratch import materialize

# An address shared by more customers than this is treated as a placeholder and does not link them.
MAX_CUSTOMERS_PER_EMAIL = 10


def find_typo_pairs(customers: DataFrame) -> DataFrame:
    """Return pairs of email addresses one edit apart, with the customer count for each."""
    email_counts = materialize(
        customers.groupBy(normalize_email("email").alias("address")).count().dropna()
    )
    return (
        find_one_edit_pairs(email_counts.select("address"))
        .toDF("email_a", "email_b")
        .join(email_counts.toDF("email_a", "customers_a"), "email_a")
        .join(email_counts.toDF("email_b", "customers_b"), "email_b")
        .select("email_a", "email_b", "customers_a", "customers_b")
    )


def cluster_by_shared_email(
    raw_customers: DataFrame, max_customers_per_email: int = MAX_CUSTOMERS_PER_EMAIL
) -> DataFrame:
    """Cluster the customer ids that ever shared an email address, directly or transitively.

    Customers sharing an address are linked to the lowest id among them rather than pairwise.
    """
    customer_emails = materialize(
        raw_customers.dropna(subset="customer_id")
        .select("customer_id", normalize_email("email").alias("address"))
        .distinct()
    )
    anchors = (
        customer_emails.groupBy("address")
        .agg(F.min("customer_id").alias("anchor"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_customers_per_email))
    )
    edges = lookup_join(customer_emails, anchors, ["address"]).select(
        "customer_id", "anchor"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "cluster_id")
    members = (
        customer_emails.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
