"""Date and timestamp expressions, independent of the session time zone and the current time."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date_col: str) -> Column:
    """Return the months since the start of year 0, a cheap grouping key whose differences are calendar months."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_label(month_col: str) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return F.expr(
        f"date_format(make_date(int({month_col} div 12), {month_col} % 12 + 1, 1), 'yyyy-MM')"
    )


def in_months(date_col: str, months: Collection[int]) -> Column:
    """Check whether a date's month number is in ``months``. The lower date bound enables predicate pushdown."""
    year, month = divmod(min(months, default=0), 12)
    return F.expr(f"{date_col} >= make_date({year}, {month + 1}, 1)") & month_number(
        date_col
    ).isin(list(months))


def completion_days() -> Column:
    """Return the days from order creation to completion; negative if the dates are reversed."""
    return F.expr("datediff(order_completion_date, order_created_date)")


def age_on(date_col: str, birthday_col: str) -> Column:
    """Return the age in whole years on a date. A 29 February birthday counts as 1 March in non-leap years."""
    before_birthday = f"month({date_col}) * 100 + day({date_col}) < month({birthday_col}) * 100 + day({birthday_col})"
    return F.expr(f"year({date_col}) - year({birthday_col}) - int({before_birthday})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact difference between two ``TIMESTAMP_NTZ`` values, including fractional seconds."""
    return F.expr(f"CAST({end_col} - {start_col} AS decimal(18,6))")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would convert the value using the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")
