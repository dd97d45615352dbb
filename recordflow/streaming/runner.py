"""Utilities for starting and stopping streaming queries.

Every job takes ``poll_seconds``. If it is None, the job processes all available data and stops.
Otherwise, the job keeps running with a processing-time trigger at that interval.
"""

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow import storage
from recordflow.sinks.keyed_table import KeyedTable
from recordflow.workspace import (
    is_single_machine,
    materialize,
    drop_materialized,
    create_local_df,
)

# Jobs that accept arbitrarily late rows retain state indefinitely, so it must be stored off-heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint: str, poll_seconds: float | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(poll_seconds * 1000)} milliseconds"
    ).start()


def start_file_sink(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    checkpoint: str,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a query that writes to Spark's exactly-once file sink.

    The sink skips batch IDs it has already committed, so reusing an output path with a new
    checkpoint would silently drop rows. Raise ``ValueError`` in that case.
    """
    has_commits = any(storage.iter_glob(spark, output_path, "_spark_metadata/[0-9]*"))
    if has_commits and not storage.exists(spark, checkpoint):
        raise ValueError(f"{output_path} was written under another checkpoint")
    return start(writer.option("path", output_path), checkpoint, poll_seconds)


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until the query has committed all data that arrived before this call."""
    # The first wait can return early if a source poll was already in progress before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_when_caught_up(query: StreamingQuery) -> None:
    """Wait for the query to process all available data, then stop it."""
    try:
        wait_until_caught_up(query)
    finally:
        query.stop()


@contextlib.contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for stateful queries, without overriding session settings."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_single_machine(spark):
        # State partitions are never coalesced, and 200 state stores would overload a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """A name that a replayed batch gets again, and that no batch of another checkpoint gets."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("a batch can only be labelled inside foreachBatch")
    return f"{query_id}-{batch_id}"


@contextlib.contextmanager
def cached(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a batch so that writing to multiple sinks reads the source only once."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()


def discard(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, since state only advances when it is executed."""
    batch_df.write.format("noop").mode("append").save()


class StreamingAggregateTable:
    """A streaming aggregation whose changed rows are upserted into a table after each batch.

    The table and checkpoint are both stored under ``root``. ``build_report`` transforms the stored
    rows into the report at read time.
    """

    def __init__(
        self,
        aggregates: DataFrame,
        keys: Sequence[str],
        root: str,
        build_report: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        spark = aggregates.sparkSession
        self.table = KeyedTable(
            spark, storage.join(root, "table"), aggregates.schema, keys
        )
        self.checkpoint = storage.join(root, "checkpoint")
        self._aggregates = aggregates
        self._finish = build_report

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        writer = self._aggregates.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )
        with _use_state_store_defaults(self.table.spark):
            return start(writer, self.checkpoint, poll_seconds)

    def read(self) -> DataFrame:
        return self._finish(self.table.read())

    def refresh(self) -> DataFrame:
        """Process all available data and return the report."""
        self.start().awaitTermination()
        return self.read()

    def _upsert(self, changes: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(changes, batch_label(changes, batch_id)):
            discard(changes)


class RunningTotals:
    """Running totals maintained in a table instead of the streaming state store.

    ``summarise`` reduces a batch to partial totals. It runs as a batch query, so unlike a stream it
    can aggregate before joining. ``combine`` maps column names to the aggregate expressions that
    merge partial totals by ``keys``. The table and checkpoint are both stored under ``root``.
    Replayed batches are counted only once.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        summarise: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        root: str,
        **combine: Column,
    ) -> None:
        spark = stream_df.sparkSession
        self._rows = stream_df
        self._summarise = summarise
        self._keys = keys
        self._combine = [agg_expr.alias(name) for name, agg_expr in combine.items()]
        schema = self._combined(
            summarise(create_local_df(spark, [], stream_df.schema))
        ).schema
        self.table = KeyedTable(spark, storage.join(root, "table"), schema, keys)
        self.checkpoint = storage.join(root, "checkpoint")

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        return start(
            self._rows.writeStream.foreachBatch(self._add),
            self.checkpoint,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self) -> DataFrame:
        """Process all available data and return the totals."""
        self.start().awaitTermination()
        return self.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(
            self._combined(self._summarise(batch_df)), "batch-totals"
        )
        previous_totals = self.table.read(among=batch_totals.select(*self._keys))
        self.table.upsert(
            self._combined(batch_totals.unionByName(previous_totals)),
            batch_label(batch_df, batch_id),
        )
        drop_materialized(batch_totals)

    def _combined(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*self._keys).agg(*self._combine)
