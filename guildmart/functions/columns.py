"""Helpers for building projections and row-level rule expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Parse a SQL expression string into a Column, or return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``, e.g. ``agg(*alias_columns(orders="count(*)"))``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def first_matching_label(rules: Mapping[str, Expression]) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return F.coalesce(*_build_rule_labels(rules))


def explode_matching_labels(
    rules: Mapping[str, Expression], keep_unlabelled: bool = False
) -> Column:
    """Explode to one row per matching rule name. ``keep_unlabelled`` keeps unmatched rows with a null label."""
    explode = F.explode_outer if keep_unlabelled else F.explode
    return explode(F.array_compact(F.array(*_build_rule_labels(rules))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_rule_labels(rules: Mapping[str, Expression]) -> list[Column]:
    return [F.when(as_column(condition), name) for name, condition in rules.items()]
