"""Shared streaming helpers for reading file sources, starting and resuming queries, and writing micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableferry.functions.names import columns
from tableferry.scratch import scratch_scope, stage
from tableferry.sources.tables import PartitionSpec, WritableTable


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    ``checkpoint`` is a folder on shared storage; a query restarted with the same folder resumes where it stopped.
    With an ``interval`` such as '1 minute', the query keeps running. Otherwise it processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the configured checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the given DDL schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that stages each micro-batch for ``handler``, which must be idempotent as batches may replay."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            handler(stage(batch_df))

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_aggregates(
    agg_df: DataFrame,
    table: WritableTable,
    keys: Sequence[str],
    run: StreamConfig,
    transform: Callable[[DataFrame], DataFrame],
    layout: PartitionSpec | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to a streaming aggregate and upsert the result by ``keys``, creating the table if needed.

    Each micro-batch contains the new aggregates for the keys it updated. These replace the stored rows, or delete
    them if ``transform`` filters them out. Aggregates are totals rather than deltas, so replays are idempotent.
    """
    table.create(transform(agg_df).schema, layout=layout)
    writer = for_each_batch(
        agg_df,
        lambda df: table.replace_matching(df.select(columns(keys)), transform(df)),
    )
    return run.start(writer.outputMode("update"))
