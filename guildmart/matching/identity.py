"""Rule-based matching of customers by email, and by name and birthday."""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildmart.functions.columns import all_not_null, alias_columns
from guildmart.functions.text import normalise_text, normalise_text_or_null
from guildmart.operators.graph import connected_components
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.similarity import edit_distance_join
from guildmart.sources.scratch import materialize
from guildmart.tables import CUSTOMERS


def find_match_candidates(
    source: DataFrame, warehouse: DataFrame, max_edits: int
) -> DataFrame:
    """Return all candidate matches for source customers whose natural key is not in the warehouse.

    ``same_email`` ignores case and surrounding spaces. ``similar_person`` requires the same birthday and a name
    within ``max_edits`` edits. A placeholder birthday shared by millions does not cause an all-pairs comparison.
    """
    key = list(CUSTOMERS.natural_key)
    match_columns = alias_columns(
        email=normalise_text_or_null("customer_email"),
        name=normalise_text("customer_name"),
        birthday="customer_birthday",
    )
    unmatched = lookup_join(
        source.where(all_not_null(["customer_id", *key])),
        warehouse.select(*key).distinct(),
        key,
        "anti",
    )
    source_records = materialize(
        unmatched.select(
            *alias_columns(source_id="customer_id"), *match_columns
        ).distinct()
    )
    warehouse_records = warehouse.select(
        *alias_columns(warehouse_id="customer_id"), *match_columns
    )

    email_matches = lookup_join(
        warehouse_records,
        source_records.select("email", "source_id").distinct(),
        "email",
        "inner",
    )

    person_key = ["birthday", "name"]
    similar_names = materialize(
        edit_distance_join(source_records, warehouse_records, *person_key, max_edits)
    )
    name_variants = lookup_join(
        source_records,
        similar_names.withColumnRenamed("left_text", "name"),
        person_key,
        "inner",
    )
    name_matches = lookup_join(
        warehouse_records,
        name_variants.selectExpr("birthday", "right_text AS name", "source_id"),
        person_key,
        "inner",
    )

    pair_key = ["source_id", "warehouse_id"]
    matches = email_matches.selectExpr(*pair_key, "true AS by_email").union(
        name_matches.selectExpr(*pair_key, "false")
    )
    return matches.groupBy(*pair_key).agg(
        *alias_columns(
            same_email="bool_or(by_email)", similar_person="bool_or(NOT by_email)"
        )
    )


def build_identity_clusters(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign each customer to a cluster of transitively linked records, with its size and order count."""
    components = connected_components(_build_identity_edges(customers)).toDF(
        "customer_id", "component"
    )
    order_counts = facts.groupBy("customer_id").count()
    members = materialize(
        customers.select("customer_id")
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(component, customer_id) AS cluster_id")
    )
    agg_exprs = alias_columns(
        cluster_size="count(*)", cluster_orders="coalesce(sum(count), 0)"
    )
    clusters = (
        members.join(order_counts, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(*agg_exprs)
    )
    return lookup_join(members, clusters, "cluster_id").select(
        "customer_id", *clusters.columns
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the smallest id with the same email, or name and birthday, avoiding all-pairs edges."""
    normalised = customers.select(
        "customer_id",
        *alias_columns(
            email=normalise_text_or_null("customer_email"),
            name=normalise_text_or_null("customer_name"),
        ),
        "customer_birthday",
    )
    match_keys = "array('email ' || email, 'person ' || string(customer_birthday) || ' ' || name)"
    customer_keys = normalised.selectExpr(
        "customer_id AS high", f"explode({match_keys}) AS trait"
    ).dropna()
    key_stats = customer_keys.groupBy("trait").agg(
        *alias_columns(low="min(high)", holders="count(*)")
    )
    edges = lookup_join(
        customer_keys, with_size_stats(key_stats.where("holders > 1")), "trait", "inner"
    )
    return edges.where("high > low").select("high", "low")
