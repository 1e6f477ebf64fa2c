"""The log of completed refreshes. Its latest timestamp is the mart's watermark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from guildmart.functions.columns import alias_columns
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.sources.store import Snapshot, Store
from guildmart.tables import LOAD_LOG
from guildmart.warehouse.writer import TIMESTAMP_INCREMENT, min_load_timestamp_since

# The watermark used when the log is empty.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def read_watermark(load_log: DataFrame) -> datetime:
    """Return the latest logged timestamp, or :data:`INITIAL_WATERMARK` if there is none."""
    return load_log.selectExpr("max(load_dttm)").first()[0] or INITIAL_WATERMARK


class LoadLog:
    """A snapshot of a store's load log taken at construction, plus this instance's own writes."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._draft = store.draft()
        self.mark, self._last_id = INITIAL_WATERMARK, 0
        if self._draft.holds(LOAD_LOG):
            self._draft.link(self._draft, [LOAD_LOG])
            watermark, last_id = (
                self.rows().selectExpr("max(load_dttm)", "max(id)").first()
            )
            self.mark = watermark or INITIAL_WATERMARK
            self._last_id = last_id or 0

    def rows(self) -> DataFrame:
        return self._draft.read(LOAD_LOG.name)

    def oldest_unseen(self, warehouse: Snapshot) -> datetime | None:
        """Return the earliest load timestamp committed to ``warehouse`` since the last refresh, or None if unchanged."""
        processed_versions = self._draft.properties.get("warehouse_seen", {})
        return min_load_timestamp_since(
            warehouse, processed_versions.get(warehouse.store.location, 0)
        )

    def covered_until(self, warehouse: Snapshot) -> datetime:
        """Return the timestamp up to which the mart reflects ``warehouse``.

        This is the watermark, unless a load committed after the last refresh has a timestamp at or
        before it. Relying on the watermark alone would permanently skip such a late commit.
        """
        earliest_unprocessed = self.oldest_unseen(warehouse)
        return (
            self.mark
            if earliest_unprocessed is None
            else min(self.mark, earliest_unprocessed - TIMESTAMP_INCREMENT)
        )

    def advance(self, timestamp: datetime | None, warehouse: Snapshot) -> None:
        """Record ``warehouse`` as processed, appending ``timestamp`` only if it advances the watermark."""
        if timestamp is not None and timestamp > self.mark:
            self.mark, self._last_id = timestamp, self._last_id + 1
            entry = alias_columns(
                id=f"bigint({self._last_id})",
                load_dttm=timestamp_ntz_literal(timestamp),
            )
            self._draft.append(
                LOAD_LOG.name, self._spark.range(1, numPartitions=1).select(*entry)
            )
        self._draft.properties["warehouse_seen"] = {
            warehouse.store.location: warehouse.version
        }
        self._draft.commit()

    def clear(self) -> None:
        """Truncate the log and reset the watermark."""
        self.mark, self._last_id = INITIAL_WATERMARK, 0
        self._draft.create(LOAD_LOG)
        self._draft.properties.pop("warehouse_seen", None)
        self._draft.commit()
