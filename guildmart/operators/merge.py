"""Compute the change set for a MERGE (upsert) by natural key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
    union_by_name,
)
from guildmart.operators.joins import fits_broadcast, lookup_join, with_size_stats
from guildmart.operators.numbering import with_consecutive_ids
from guildmart.sources.scratch import materialize
from guildmart.tables import WarehouseTable


class MergeResult(NamedTuple):
    """The inserted or modified rows (``changes``) and the rejected source rows (``set_aside``).

    A rejected row's ``reason`` is ``incomplete_key`` or ``conflict_loser``; the latter also records the ``winner``.
    """

    changes: DataFrame
    set_aside: DataFrame


def merge(
    table: WarehouseTable,
    target_df: DataFrame,
    source_df: DataFrame,
    last_id: int,
    recency: Sequence[str] = (),
) -> MergeResult:
    """Compute the changes needed to upsert ``source_df`` into ``target_df``.

    Source rows contain the natural key and the overwritten columns. They are deduplicated by taking
    the greatest row per key, ordered by ``recency`` and then by the overwritten columns. Rows that
    differ from this winner, or have a null key column, are rejected.

    Every matching target row takes the winner's values, including nulls. New keys are inserted
    with ids above ``last_id``.
    """
    key_columns = list(table.natural_key)
    update_columns = list(table.overwritten)
    valid_source = source_df.where(all_not_null(key_columns))
    valid_target = target_df.where(all_not_null(key_columns))
    pending_keys = materialize(
        _find_keys_to_merge(table, valid_target, valid_source, recency)
    )

    def find_mismatched_rows(
        df: DataFrame, key_filter: str, compare_columns: Sequence[str]
    ) -> DataFrame:
        differs_from_winner = " OR ".join(
            f"NOT {column} <=> winner.{column}" for column in compare_columns
        )
        winners = with_size_stats(
            pending_keys.where(key_filter).select(*key_columns, "winner")
        )
        return lookup_join(
            _prefilter_by_key_hash(df, winners, key_columns),
            winners,
            key_columns,
            "inner",
            keys_from=df,
        ).where(differs_from_winner)

    # Only keys with duplicate target rows, which are rare, need a second scan of the target.
    upserts = (
        with_consecutive_ids(
            pending_keys.where("holders = 0"), key_columns, table.id_column, last_id
        ),
        pending_keys.where("is_outdated AND holders = 1"),
        find_mismatched_rows(
            valid_target, "is_outdated AND holders > 1", update_columns
        ),
    )
    output_columns = [
        table.id_column,
        *key_columns,
        *(f"winner.{column}" for column in update_columns),
    ]
    null_key_rows = source_df.where(~all_not_null(key_columns)).selectExpr(
        "*", "'incomplete_key' AS reason"
    )
    conflicting_rows = find_mismatched_rows(
        valid_source, "is_contested", [*recency, *update_columns]
    ).selectExpr("*", "'conflict_loser' AS reason")
    return MergeResult(
        union_by_name(df.selectExpr(*output_columns) for df in upserts),
        union_by_name([null_key_rows, conflicting_rows]),
    )


def label_merge_actions(
    table: WarehouseTable,
    merged_df: DataFrame,
    source_df: DataFrame,
    updated_df: DataFrame,
    last_prior_id: int,
) -> DataFrame:
    """Return the merged table with each row's ``prior_id`` (null if new) and merge ``action``.

    The action is ``inserted``, ``updated`` for ids in ``updated_df``, ``unchanged`` if a source row matched
    without modifying the row, or ``untouched`` if its key is absent from the source.
    """
    key_columns = list(table.natural_key)
    row_id = F.col(table.id_column)
    source_keys = (
        source_df.where(all_not_null(key_columns))
        .select(*key_columns)
        .distinct()
        .selectExpr("*", "true AS is_offered")
    )
    action = first_matching_label(
        {
            "inserted": row_id > last_prior_id,
            "updated": "is_altered",
            "unchanged": "is_offered",
            "untouched": "true",
        }
    )
    return (
        lookup_join(merged_df, source_keys, key_columns)
        .join(
            updated_df.selectExpr(table.id_column, "true AS is_altered"),
            table.id_column,
            "left",
        )
        .select(
            F.when(row_id <= last_prior_id, row_id).alias("prior_id"),
            *table.columns,
            action.alias("action"),
        )
    )


def _prefilter_by_key_hash(
    df: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows before the shuffle, if ``lookup_df`` cannot be broadcast but its key hashes can."""
    key_hash = F.xxhash64(
        *(
            F.col(column).cast(lookup_df.schema[column].dataType)
            for column in key_columns
        )
    )
    hashes = lookup_df.select(key_hash.alias("_hash"))
    if fits_broadcast(lookup_df) or not fits_broadcast(hashes):
        return df
    return df.join(F.broadcast(hashes), key_hash == F.col("_hash"), "semi")


def _find_keys_to_merge(
    table: WarehouseTable,
    target_df: DataFrame,
    source_df: DataFrame,
    recency: Sequence[str],
) -> DataFrame:
    """Return the ``winner`` for each source key that is new, has a stale target row, or has conflicting source rows.

    Source and target are unioned and aggregated rather than joined, so partial aggregation reduces
    duplicate keys on either side to one row per task before the shuffle.
    """
    key_columns = table.natural_key
    update_columns = table.overwritten
    source_values = source_df.select(
        *key_columns, *alias_columns(offer=F.struct(*recency, *update_columns))
    )
    target_values = target_df.select(
        *key_columns, table.id_column, *alias_columns(held=F.struct(*update_columns))
    )
    winner_sql = (
        f"struct({', '.join(f'max(offer).{column}' for column in update_columns)})"
    )
    aggregations = alias_columns(
        winner="max(offer)",
        holders="count(held)",
        is_outdated=f"min(held) != {winner_sql} OR max(held) != {winner_sql}",
        is_contested="min(offer) != max(offer)",
        **{table.id_column: F.min(table.id_column)},
    )
    key_summary = (
        union_by_name([source_values, target_values])
        .groupBy(*key_columns)
        .agg(*aggregations)
    )
    return key_summary.where(
        "winner IS NOT NULL AND (holders = 0 OR is_outdated OR is_contested)"
    )
