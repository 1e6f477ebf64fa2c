"""Operators for daily or monthly time series, whose size depends on the date range rather than data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(series: DataFrame, period_column: str) -> DataFrame:
    """Add a zero-filled row for each missing date or month number between the first and last periods."""
    range_end = F.coalesce(
        F.lead(period_column).over(Window.orderBy(period_column)) - 1, period_column
    )
    exploded = series.withColumn("_until", range_end).selectExpr(
        "*", f"explode(sequence({period_column}, _until)) AS _period"
    )
    metric_exprs = [
        f"if(_period = {period_column}, {column}, 0) AS {column}"
        for column in series.columns
        if column != period_column
    ]
    return exploded.selectExpr(*metric_exprs, f"_period AS {period_column}")
