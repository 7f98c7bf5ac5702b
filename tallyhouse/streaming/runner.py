"""Shared file source, exactly-once sink and configuration for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Change, Store

# State retained for late data outgrows the heap, so keep it on disk in RocksDB. Changelog
# checkpointing uploads only the state changes from each batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in `input_dir` or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    stateful: bool = False,
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch's changes to `store` exactly once.

    Spark may reprocess the last batch after a restart, so the store records the last committed
    batch ID and that batch is skipped. A `stateful` stream's batch is materialized first, even if
    it is skipped, because it must be evaluated exactly once to update the streaming state.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.last_batch:
            raise ValueError(
                f"the checkpoint in {store.root} is older than the tables beside it"
            )
        with scratch_scope(store.spark):
            df = materialize(batch_df, store.spark) if stateful else batch_df
            if batch_id > store.last_batch:
                store.commit(*build_changes(df), batch=batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", str(store.root / "_checkpoint")
    )
    return writer.outputMode("update").foreachBatch(commit_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query with per-query `settings`. The state store defaults to RocksDB."""
    state_settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    with session_settings(spark, {**state_settings, **(settings or {})}):
        return writer.start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query until it has processed all currently available data."""
    start(spark, writer.trigger(availableNow=True), settings).awaitTermination()
