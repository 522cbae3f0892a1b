"""Group related customers by CRM account hierarchy and by shared company records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.graph import find_roots, with_component
from tallyard.operators.groups import with_group_totals
from tallyard.plans.staging.live import LazyStaging, StagingReader, crm_table_name
from tallyard.sources.files import read_table


def crm_account_hierarchy(
    spark: SparkSession, data_dir: str, *, staging: StagingReader | None = None
) -> DataFrame:
    """Return each CRM account's root account, depth and hierarchy size.

    ``status`` is ``rooted``, ``orphaned`` if the root references a parent that isn't staged, or
    ``loop`` if the parent chain contains a cycle.
    """
    accounts = (staging or LazyStaging(spark, data_dir)).read(crm_table_name("account"))
    hierarchy = find_roots(accounts.selectExpr("id", "parentid AS parent"))
    status = (
        F.when(F.col("root").isNull(), "loop")
        .when(F.col("missing_parent").isNull(), "rooted")
        .otherwise("orphaned")
    )
    return with_group_totals(
        hierarchy, ["root"], F.count("*").alias("family_size")
    ).select(
        "id",
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        "family_size",
        status.alias("status"),
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, *, staging: StagingReader | None = None
) -> DataFrame:
    """Cluster customer ids into connected components linked by shared CRM company records."""
    staging = staging or LazyStaging(spark, data_dir)
    # Prefix node ids by type so that identical customer and record ids don't collide.
    edges = staging.read(crm_table_name("agency_company_identifier")).selectExpr(
        "'c' || company_id__c AS customer", "'r' || company__c AS record"
    )
    customers = (
        read_table(spark, data_dir, "accounts")
        .dropna(subset="account_customer_id")
        .groupBy(F.col("account_customer_id").alias("customer_id"))
        .agg(F.count("*").alias("accounts"))
        .withColumn("node", F.concat(F.lit("c"), "customer_id"))
    )
    return with_group_totals(
        with_component(customers, "node", edges.dropna()),
        ["component"],
        F.min("customer_id").alias("cluster_id"),
        F.count("*").alias("cluster_customers"),
        F.sum("accounts").alias("cluster_accounts"),
    ).select("customer_id", "cluster_id", "cluster_customers", "cluster_accounts")
