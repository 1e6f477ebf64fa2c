"""Order statuses. Matching is case- and whitespace-sensitive: ``Done`` and ``done `` do not match ``done``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_STATUSES = ("created", "in progress", "delivery")
LISTED_STATUSES = (*OPEN_STATUSES, "done")

# Maps each status count column in the report to its predicate. A null status matches none of them.
STATUS_COUNTERS = {
    "count_order_created": "order_status = 'created'",
    "count_order_in_progress": "order_status = 'in progress'",
    "count_order_delivery": "order_status = 'delivery'",
    "count_order_done": "order_status = 'done'",
    "count_order_not_done": "order_status != 'done'",
}


def is_open() -> Column:
    """Return true for orders with an open status."""
    return F.col("order_status").isin(*OPEN_STATUSES)


def is_unlisted() -> Column:
    """Return true where the status is null or has no dedicated count column."""
    status = F.col("order_status")
    return status.isNull() | ~status.isin(*LISTED_STATUSES)
