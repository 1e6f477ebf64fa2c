"""Base class for feed consumers: reads the feeds and applies each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from guildmart.sources.feeds import read_feed, replay_deliveries
from guildmart.sources.scratch import materialize, scratch_scope
from guildmart.sources.store import Draft, Snapshot, Store, create_empty_table
from guildmart.tables import ORDER_FEED, Table

# State is never evicted, so keep it on disk in RocksDB. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Consumer(ABC):
    """Keeps the tables of a store up to date from one or more feeds.

    A micro-batch's writes and its batch id are committed atomically. When Spark replays a batch after a
    restart, the id shows whether it was already applied, so no row is lost or counted twice.
    """

    name: str
    feeds: Sequence[Table] = (ORDER_FEED,)
    arrival_column = "received_at"
    # Whether ``prepare`` aggregates, and therefore uses Spark's state store.
    is_stateful = False

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query; takes one stream per feed."""
        return feed_df

    @abstractmethod
    def apply(self, txn: Draft, batch: DataFrame) -> None:
        """Write the changes from one micro-batch of the prepared stream."""

    def after_batch(self) -> None:
        """Hook called after a batch is committed. It may be called again for the same batch."""
        return None

    def after_run(self) -> None:
        """Finish any work that :meth:`after_batch` left running, even if the stream failed."""
        return None

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Read the consumer's output from its tables."""

    def start(self, landing_path: str, interval: str | None = None) -> StreamingQuery:
        """Stream the files under ``landing_path``, resuming from this consumer's checkpoint in the store.

        With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one it stops
        after processing all available data.
        """
        prepared_df = self.prepare(
            *(read_feed(self.spark, landing_path, feed) for feed in self.feeds)
        )
        writer = (
            prepared_df.writeStream.foreachBatch(self._apply_once)
            .outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.store.location}/_streams/{self.name}/checkpoint",
            )
        )
        with _default_settings(
            self.spark, STATE_STORE_SETTINGS if self.is_stateful else {}
        ):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def run(
        self,
        recording_path: str,
        landing_path: str | None = None,
        num_deliveries: int = 3,
    ) -> DataFrame:
        """Process new files under ``landing_path``, or else replay recorded feed tables; return the result.

        A replay splits the recording into several deliveries and restarts the query between them.
        """
        replay_path = f"{self.store.location}/_streams/{self.name}/replay"
        deliveries = replay_deliveries(
            self.spark,
            recording_path,
            self.feeds,
            self.arrival_column,
            replay_path,
            num_deliveries,
        )
        try:
            for input_path in [landing_path] if landing_path else deliveries:
                self.start(input_path).awaitTermination()
        finally:
            self.after_run()

        txn = self.store.draft()
        if self.name not in txn.properties:
            # No data has arrived yet: build the result from an empty batch without committing it.
            with scratch_scope():
                self.apply(
                    txn,
                    self.prepare(
                        *(create_empty_table(self.spark, feed) for feed in self.feeds)
                    ),
                )
        return self.result(txn)

    def initial_tables(self, snapshot: Snapshot) -> Snapshot:
        """Return the snapshot from before this consumer's first batch."""
        return self.store.snapshot(
            snapshot.properties.get(self.name, {}).get("started_from", snapshot.version)
        )

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        txn = self.store.draft()
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        initial_progress = {"query": query_id, "batch": -1, "started_from": txn.version}
        progress = txn.properties.setdefault(self.name, initial_progress)
        if progress["query"] != query_id:
            raise RuntimeError(
                f"{self.store.location} was fed from another checkpoint; batch numbers don't compare"
            )

        if batch_id > progress["batch"]:
            progress["batch"] = batch_id
            with scratch_scope():
                self.apply(txn, materialize(batch) if self.is_stateful else batch)
            txn.commit()
        elif self.is_stateful:
            # The batch is already committed, but it must still be evaluated to advance the state store.
            batch.write.format("noop").mode("append").save()
        self.after_batch()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings; a query keeps those it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
