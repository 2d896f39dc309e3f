"""Exactly-once delivery of a stream into a store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstar.session import using_settings
from wardstar.sources.store import Draft, Snapshot, open_store, publish_with_retry
from wardstar.sources.table import Table

# State that never expires grows with the data, so keep it on disk with a bounded memory cache.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def ensure_tables(store: Snapshot, *tables: Table) -> Snapshot:
    """Publish any missing tables as empty tables and return the resulting snapshot."""
    return publish_with_retry(
        store,
        lambda current: (
            None if all(map(current.has, tables)) else current.edit().create(*tables)
        ),
    )


def run_stream(
    stream: DataFrame,
    store: Snapshot,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    every: str | None,
) -> Snapshot:
    """Run `process_batch` on each micro-batch, publish one store version per batch and return the latest.

    The batch ID is published atomically with the batch's writes. If the job stops before Spark commits the
    batch, the replay is detected and skipped. The store also records the checkpoint name, so a full
    reload, which clears the batch IDs, restarts the stream from the beginning. Streams may share a store:
    on a write conflict, the batch is reapplied to the version that the other writer published.
    """
    progress_key = f"stream.{name}"
    initial_progress = store.properties.get(
        progress_key, {"checkpoint": f"{name}-v{store.version}", "last_batch": -1}
    )

    def stage_batch(batch: DataFrame, batch_id: int, current: Snapshot) -> Draft | None:
        if (
            batch_id
            <= current.properties.get(progress_key, initial_progress)["last_batch"]
        ):
            # A replayed batch must still be evaluated to commit the state of any streaming aggregation.
            batch.write.format("noop").mode("append").save()
            return None
        draft = current.edit()
        process_batch(draft, batch)
        draft.properties[progress_key] = {**initial_progress, "last_batch": batch_id}
        return draft

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with _rebind_to_session(stream.sparkSession, batch) as rebound_batch:
            publish_with_retry(store, partial(stage_batch, rebound_batch, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    # An availableNow run would otherwise leave its state stores open on the executors after it ends.
    unload_settings = {
        "spark.sql.streaming.stateStore.unloadOnCommit": "false" if every else "true"
    }
    with using_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS | unload_settings):
        query = writer.start(
            checkpointLocation=store.root.uri(
                "_checkpoints", initial_progress["checkpoint"]
            )
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return open_store(store.spark, store.location)


@contextmanager
def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the micro-batch as a DataFrame bound to the caller's session.

    Stateful streams run in a session with adaptive query execution disabled, so skewed joins would not be split.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
