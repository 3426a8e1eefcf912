"""Streaming ingestion into the lake and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.errors import RequestError
from tableferry.functions.names import column
from tableferry.functions.times import ISO_FORMAT
from tableferry.jobs.loading import write_rows
from tableferry.operators.joins import semi_join, anti_join
from tableferry.operators.versions import ChangeTimeColumns, deduplicate_by_key
from tableferry.schema.audit import MIGRATED_AT, AuditStamp, prepare_extract
from tableferry.sources.catalog import CatalogTable
from tableferry.sources.lake import choose_day_column
from tableferry.sources.tables import (
    ROWS_PER_RANGE,
    PartitionSpec,
    WritableTable,
    WriteSettings,
)
from tableferry.streaming.feeds import StreamConfig, for_each_batch


def ingest_to_lake(
    stream_df: DataFrame, table: CatalogTable, source_schema: str, run: StreamConfig
) -> StreamingQuery:
    """Append each incoming row to a lake table exactly once, partitioned by day and tagged with the batch timestamp.

    Rows are not repartitioned by day: in a live feed nearly all have today's date, which would skew them to one task.
    """
    df = prepare_extract(stream_df, AuditStamp.now(source_schema))
    day_column = choose_day_column(df.schema)
    if day_column is None:
        raise RequestError(
            f"the rows for {table} have no date or timestamp column to store them by"
        )
    batch_time = F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), ISO_FORMAT
    )
    return run.start(
        table.stream_writer(
            df.withColumn(MIGRATED_AT, batch_time),
            PartitionSpec(day_column),
            run.checkpoint,
        )
    )


def append_new_keys(
    stream_df: DataFrame,
    warehouse: WritableTable,
    key: str,
    source_schema: str,
    run: StreamConfig,
    keys_per_range: int = ROWS_PER_RANGE,
) -> StreamingQuery:
    """Append one row for each incoming key that is not yet in the warehouse.

    Each micro-batch is anti-joined against the target table, so no state is needed and replays are idempotent.
    """

    def append_batch(batch_df: DataFrame) -> None:
        if row_count := batch_df.count():
            existing_df = warehouse.read_near(batch_df.select(column(key)))
            new_df = deduplicate_by_key(
                anti_join(batch_df, existing_df, [key], row_count), [key]
            )
            write_rows(
                warehouse,
                prepare_extract(new_df, AuditStamp.now(source_schema)),
                WriteSettings(),
            )

    layout = PartitionSpec(key.lower(), keys_per_range)
    warehouse.create(
        prepare_extract(stream_df, AuditStamp.now(source_schema)).schema, layout=layout
    )
    return run.start(for_each_batch(stream_df, append_batch))


def upsert_latest_records(
    stream_df: DataFrame,
    table: WritableTable,
    key: str,
    run: StreamConfig,
    change_time_cols: ChangeTimeColumns = ChangeTimeColumns(),
    keys_per_range: int = ROWS_PER_RANGE,
) -> StreamingQuery:
    """Upsert the latest record for each integer key from timestamped extracts that may arrive out of order.

    Records are ranked by change time, then extract time, then row values, all descending. Each micro-batch is
    deduplicated together with the stored rows for its keys, so a late or replayed record never overwrites a newer one.
    File tables are partitioned into ranges of ``keys_per_range`` keys; only affected ranges are read and rewritten.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        if not batch_df.isEmpty():
            existing_df = table.read_near(batch_df.select(column(key)))
            candidates_df = batch_df.unionByName(
                semi_join(existing_df, batch_df, [key])
            )
            latest_df = deduplicate_by_key(
                candidates_df, [key], [change_time_cols.value(), F.col(MIGRATED_AT)]
            )
            table.replace_matching(batch_df.select(column(key)).distinct(), latest_df)

    table.create(stream_df.schema, layout=PartitionSpec(key, keys_per_range))
    return run.start(for_each_batch(stream_df, upsert_batch))
