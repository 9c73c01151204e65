"""Customer entity resolution queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.identity.emails import cluster_by_shared_email, find_typo_pairs
from smeltery.identity.golden_records import merge_parties, resolve_parties
from smeltery.plans.inputs import read_clean, read_clean_feeds
from smeltery.sources.datasets import read_raw
from smeltery.sources.feeds import CUSTOMERS
from smeltery.sources.warehouse import Warehouse


def email_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of clean customers' email addresses that are one edit apart."""
    return find_typo_pairs(read_clean(spark, data_dir, CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer ids that ever shared an email, directly or transitively."""
    return cluster_by_shared_email(read_raw(spark, data_dir, CUSTOMERS))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate customers into golden records, storing the id mapping and match model."""
    customers, orders = read_clean_feeds(spark, data_dir)
    resolved_customers, model = resolve_parties(
        customers, read_raw(spark, data_dir, CUSTOMERS)
    )
    warehouse = Warehouse.temporary(spark)
    members_table = warehouse.table(
        "gold", "party_members", "Each clean customer with its golden id"
    )
    members_table.replace(resolved_customers)
    model_table = warehouse.table(
        "gold", "party_match_model", "What agreement says about two records"
    )
    model_table.replace(model.to_rows(spark))
    return merge_parties(members_table.read(), orders)
