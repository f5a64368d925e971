"""Start streaming queries that write micro-batches to stored tables exactly once.

Each job checkpoints to ``<path>/progress`` alongside its output, so restarting it with the same
``path`` resumes from where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from posewright.runtime.storage import materialize
from posewright.sources.stored_table import StoredTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Duplicates can arrive arbitrarily late, so a watermark must not evict state. Keep it on disk instead of the heap.
STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_tables(
    stream_df: DataFrame,
    path: str,
    outputs: Mapping[StoredTable, Callable[[DataFrame], DataFrame]],
    interval: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Preprocess each micro-batch, then apply each output table's transform and commit the results in order.

    Commits are keyed by batch ID, so replaying a batch after a restart is idempotent.
    With an ``interval`` such as ``"1 minute"``, the query keeps running; otherwise it stops once it has caught up.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_outputs = {
            table: transform
            for table, transform in outputs.items()
            if not table.has_commit(batch_id)
        }
        if not pending_outputs:
            # Spark commits state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df = preprocess(batch_df) if preprocess else batch_df
        if len(pending_outputs) > 1:
            batch_df = materialize(batch_df)
        for table, transform in pending_outputs.items():
            table.commit(transform(batch_df), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{path}/progress").start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` to queries started in this context, unless a state store provider is already set."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    keys_to_set = unset_keys if STATE_STORE_SETTING in unset_keys else []
    try:
        for key in keys_to_set:
            spark.conf.set(key, STATE_SETTINGS[key])
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)
