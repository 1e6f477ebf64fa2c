"""Table-backed keyed state and running totals, for results that late changes can retract.

A streaming aggregation emits a key's new value but not its old one, which is needed to correct a
total. These helpers read both from the store and write only the keys that a batch changes.
``clustered_by`` names a non-null key column that increases over time, which lets a batch skip old state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.operators.joins import lookup_join
from guildmart.sources.scratch import materialize
from guildmart.sources.store import Draft


def merge_states(
    txn: Draft,
    table_name: str,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    agg_expr: str,
    clustered_by: str | None = None,
) -> DataFrame:
    """Merge each row's ``state`` into the stored state for its key, and return the keys that changed.

    ``agg_expr`` must be a commutative and associative aggregate of ``state``, such as
    ``max(state)``; it can use ``is_stored`` to identify the stored state. The result has the new
    ``state`` and the ``previous`` one, which is null for a new key.
    """
    states_df = updates_df.selectExpr(*key_cols, "state", "false AS is_stored")
    if table_name in txn:
        states_df = states_df.union(
            txn.read_for(table_name, updates_df, key_cols).selectExpr(
                *key_cols, "state", "true AS is_stored"
            )
        )
    merged_df = states_df.groupBy(*key_cols).agg(
        *alias_columns(state=agg_expr, previous="max(state) FILTER (WHERE is_stored)")
    )
    return txn.upsert(
        table_name,
        merged_df.where("NOT state <=> previous"),
        key_cols,
        clustered_by=clustered_by,
    )


def to_signed_deltas(changed_df: DataFrame) -> DataFrame:
    """Return the fields of each new state with ``sign`` 1, and of the state it replaces with ``sign`` -1."""
    key_cols = changed_df.drop("state", "previous").columns
    deltas_df = changed_df.selectExpr(
        *key_cols, "stack(2, 1, state, -1, previous) AS (sign, fields)"
    )
    return deltas_df.where("fields IS NOT NULL").select(*key_cols, "sign", "fields.*")


def add_to_totals(
    txn: Draft,
    table_name: str,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    clustered_by: str,
) -> DataFrame:
    """Add the non-key columns of ``deltas_df`` to the stored totals for each key, and return the updated totals."""
    sum_exprs = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in deltas_df.dtypes
        if column not in key_cols
    ]
    input_dfs = [deltas_df.selectExpr("*", "true AS is_touched")]
    if table_name in txn:
        input_dfs.append(txn.read_for(table_name, deltas_df, key_cols))
    totals_df = (
        union_by_name(input_dfs)
        .groupBy(*key_cols)
        .agg(*sum_exprs, *alias_columns(is_touched="bool_or(is_touched)"))
    )
    return txn.upsert(
        table_name,
        totals_df.where("is_touched").drop("is_touched"),
        key_cols,
        clustered_by=clustered_by,
    )


def get_rows_to_recompute(
    change_times_df: DataFrame, stored_df: DataFrame, time_col: str
) -> DataFrame:
    """Return each affected customer's stored rows at or after their earliest ``moment`` in ``change_times_df``."""
    cutoffs_df = change_times_df.groupBy("customer_id").agg(
        *alias_columns(moment="min(moment)")
    )
    recent_df = stored_df.where(
        F.col(time_col) >= change_times_df.select(F.min("moment")).scalar()
    )
    return materialize(
        lookup_join(recent_df, cutoffs_df, "customer_id", "inner")
        .where(f"{time_col} >= moment")
        .drop("moment")
    )
