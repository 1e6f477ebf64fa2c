"""Customer matching jobs that read their input tables from ``data``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildmart.matching.identity import build_identity_clusters, find_match_candidates
from guildmart.matching.linkage import link_customers
from guildmart.sources.scratch import frees_scratch
from guildmart.sources.store import open_output_store, read_tables
from guildmart.tables import CUSTOMERS, FACTS, SOURCE_CUSTOMERS


def customer_match_candidates(
    spark: SparkSession, data: str, max_edits: int = 2
) -> DataFrame:
    """Find source customers that a load would insert as near-duplicates of existing warehouse customers."""
    return find_match_candidates(
        *read_tables(spark, data, SOURCE_CUSTOMERS, CUSTOMERS), max_edits
    )


@frees_scratch
def customer_identity_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster warehouse customers that are transitively linked by email, or by name and birthday."""
    return build_identity_clusters(*read_tables(spark, data, CUSTOMERS, FACTS))


@frees_scratch
def learned_customer_linkage(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Learn per-field match weights and link each source customer to its most likely warehouse record.

    The weights and links are published in one transaction.
    """
    links, model = link_customers(
        *read_tables(spark, data, SOURCE_CUSTOMERS, CUSTOMERS)
    )
    txn = open_output_store(spark, output).draft()
    txn.replace("match_weights", model.as_table(spark))
    stored_links = txn.replace("customer_links", links)
    txn.commit()
    return stored_links
