"""Dimension integrity checks: inconsistent SCD2 histories and customers duplicated under multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import DIMENSIONS, Entity
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.functions.text import lowercase, trim
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_previous_row
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import Source, read_table, union_all


def scd2_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers and products with gaps or overlaps between versions, or without exactly one current version."""

    def find_invalid_histories(entity: Entity) -> DataFrame:
        order_cols = ["effective_date", entity.surrogate_key]
        dimension_df = read_table(spark, source, entity.table)
        versions_df = dimension_df.select(
            *aliased_columns(business_id=entity.own_id),
            *order_cols,
            "expiration_date",
            "is_current",
        )
        return (
            with_previous_row(
                versions_df, "business_id", order_cols, ["expiration_date"]
            )
            .groupBy(*aliased_columns(table_name=literal(entity.table)), "business_id")
            .agg(
                *aliased_columns(
                    versions="count(*)",
                    current_versions="count_if(is_current)",
                    gap_count="count_if(previous.expiration_date < effective_date)",
                    overlap_count="count(previous) - count_if(previous.expiration_date <= effective_date)",
                )
            )
            .where("current_versions != 1 OR gap_count > 0 OR overlap_count > 0")
        )

    return union_all(map(find_invalid_histories, DIMENSIONS))


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by a shared email address in any of their versions.

    Each ID is linked only to the minimum ID for the address rather than to every other ID, so the edge count
    grows linearly instead of quadratically, even when millions of customers share an address.
    """
    customer_emails_df = (
        read_table(spark, source, "dim_customers")
        .where("contains(email, '@')")
        .select(
            "customer_key",
            "customer_id",
            *aliased_columns(address=lowercase(trim("email"))),
        )
    )
    emails_df = materialize(
        customer_emails_df.groupBy("address").agg(
            *aliased_columns(
                lower="min(customer_id)", shared="min(customer_id) < max(customer_id)"
            )
        )
    )
    edges_df = skew_join(
        customer_emails_df,
        emails_df.where("shared"),
        ["address"],
        spread_by=["customer_key"],
    )
    components_df = connected_components(
        edges_df.where("customer_id > lower").selectExpr("customer_id AS node", "lower")
    )
    members_df = components_df.selectExpr(
        "node AS customer_id", "lower AS cluster_id"
    ).unionByName(
        components_df.selectExpr(
            "lower AS customer_id", "lower AS cluster_id"
        ).distinct()
    )
    # Attribute each address to its minimum customer ID so it is counted only once in its cluster.
    email_counts_df = emails_df.groupBy(*aliased_columns(customer_id="lower")).agg(
        *aliased_columns(addresses="count(*)")
    )
    clusters_df = (
        members_df.join(email_counts_df, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            *aliased_columns(
                cluster_size="count(*)", cluster_addresses="sum(addresses)"
            )
        )
    )
    return skew_join(
        members_df, clusters_df, ["cluster_id"], spread_by=["customer_id"]
    ).select("customer_id", "cluster_id", "cluster_size", "cluster_addresses")
