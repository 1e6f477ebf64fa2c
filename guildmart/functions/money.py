"""Monetary expressions. All use decimal arithmetic and round half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PLATFORM_COMMISSION_RATE = Decimal("0.1")


def total_money(amount: str = "product_price") -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(20,2))")


def platform_income(turnover: str) -> Column:
    """Compute the platform's commission on turnover, rounded to whole currency units."""
    return F.expr(f"CAST(round({turnover} * {PLATFORM_COMMISSION_RATE}BD) AS bigint)")


def mean_price(total: str, count: str) -> Column:
    """Compute the mean to two decimal places. Spark's ``avg`` rounds to six first, risking double rounding."""
    return F.expr(
        f"CAST(try_divide(CAST({total} AS decimal(20,2)), {count}) AS decimal(10,2))"
    )
