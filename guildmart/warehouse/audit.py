"""Warehouse integrity checks for constraints that Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildmart.functions.columns import all_not_null, alias_columns, union_by_name
from guildmart.operators.joins import lookup_join, with_size_stats, find_missing_keys
from guildmart.tables import DIMENSIONS, FACTS, WAREHOUSE_TABLES, WarehouseTable
from guildmart.warehouse.star import Star


def find_duplicate_key_rows(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Return the ``row_id`` of each row with a duplicate, fully non-null natural key, and the key's ``first_row_id``."""
    key_cols = table.natural_key
    keyed_df = df.where(all_not_null(key_cols)).select(
        *key_cols, *alias_columns(row_id=table.id_column)
    )
    key_counts_df = keyed_df.groupBy(*key_cols).agg(
        *alias_columns(first_row_id="min(row_id)", holders="count(*)")
    )
    duplicate_keys_df = with_size_stats(
        key_counts_df.where("holders > 1").drop("holders")
    )
    return lookup_join(keyed_df, duplicate_keys_df, key_cols, "inner").select(
        "row_id", "first_row_id"
    )


def integrity_findings(star: Star) -> DataFrame:
    """Return one row per warehouse row and violated constraint (not null, unique or foreign key)."""

    def label_violations(df: DataFrame, table: WarehouseTable, rule: str) -> DataFrame:
        return df.withColumnRenamed(table.id_column, "row_id").selectExpr(
            "*", f"'{table.name}' AS table_name", f"'{rule}' AS rule"
        )

    violations = []
    for table in WAREHOUSE_TABLES:
        null_key_df = (
            star.rows(table)
            .where(~all_not_null(table.natural_key))
            .select(table.id_column)
        )
        violations.append(label_violations(null_key_df, table, "null_key"))
        violations.append(
            label_violations(
                find_duplicate_key_rows(star.rows(table), table), table, "repeated_key"
            )
        )
    for table in DIMENSIONS:
        missing_ids_df = find_missing_keys(
            star.facts, star.rows(table), table.id_column
        )
        orphan_facts_df = lookup_join(
            star.facts, missing_ids_df, table.id_column, "semi"
        )
        violations.append(
            label_violations(
                orphan_facts_df.select("order_id"), FACTS, f"missing_{table.entity}"
            )
        )
    return union_by_name(violations).select(
        "table_name", "row_id", "rule", "first_row_id"
    )
