"""Shared helpers for the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rulewright.functions.text import digest
from rulewright.sources.store import Store
from rulewright.sources.tables import create_local_df

_ROWS_PER_FILE = 250_000
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_checkpointed_writer(
    stream: DataFrame, store: Store, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every `interval` (e.g. '1 minute'), or uses `availableNow` if unset."""
    writer = stream.writeStream.option("checkpointLocation", store.path("checkpoint"))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_update_stream(
    stream: DataFrame,
    store: Store,
    interval: str | None,
    upsert: Callable[[DataFrame], None],
    build_empty_result: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows to `upsert`.

    If the first batch is empty and `build_empty_result` is given, its result is passed instead.
    A batch may be replayed after a restart, so `upsert` must replace rows by key. The rows hold
    running totals rather than increments, so a replay does not double-count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # State updates require evaluating the whole batch once. Counting does that whatever `upsert` reads.
            row_count = batch_df.persist().count()
            if build_empty_result and row_count == 0 and batch_id == 0:
                upsert(build_empty_result())
            else:
                upsert(batch_df.coalesce(row_count // _ROWS_PER_FILE + 1))
        finally:
            batch_df.unpersist()

    return (
        build_checkpointed_writer(stream, store, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for streams started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_CONF_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF_KEY)


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's columns."""
    return create_local_df(stream.sparkSession, [], stream.schema.toNullable().toDDL())


def snapshot_rules(rules: DataFrame, store: Store) -> DataFrame:
    """Snapshot the rules on first start and reuse them on restart, since the state is only valid for those rules."""
    return store.table("rules").ensure(lambda: rules)


def deduplicate_stream(stream: DataFrame, text_column: str) -> DataFrame:
    """Deduplicate a stream, regardless of how far apart duplicates arrive.

    Streaming deduplication shuffles every row, which would skew all copies of a frequent value onto
    one task. Deduplicating within each Arrow batch first reduces those copies by a factor of 10,000.
    `text_column` is replaced by its digest in both the state and the output.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    hashed = stream.withColumn(text_column, F.expr(digest(text_column)))
    return hashed.mapInArrow(
        deduplicate_batches, hashed.schema.toNullable()
    ).dropDuplicates()
