"""Parquet tables in the Spark catalog, for use as the lake or the warehouse.

Every write goes to a new folder, ``<table>/ferry_load=<id>``, and becomes visible only when that folder is added to
the table as a partition. A write that fails or loses executors therefore leaves no partial data in the table, even on
an object store. A full overwrite builds a staging table and renames it into place. A partial overwrite adds and drops
only the affected partitions, using a single table property to hide first the new ones and then the old.

Files are never overwritten. Unreferenced folders are left to the storage retention policy (see
:meth:`CatalogTable.superseded_folders`), so do not run ``MSCK REPAIR`` on these tables.
Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from tableferry.errors import NameClashError, RequestError, UnknownTableError
from tableferry.functions.names import quote_identifier
from tableferry.functions.rows import row_hash
from tableferry.operators.joins import semi_join, anti_join
from tableferry.operators.slices import iter_file_slices
from tableferry.scratch import CountedRows, ManagedFolders, list_folder
from tableferry.sources.tables import (
    LakeTable,
    PartitionSpec,
    TableStore,
    Table,
    WritableTable,
    WriteSettings,
    align_to_schema,
)

# Partition columns, hidden from table readers. A Hive metastore cannot filter on names that start
# with an underscore.
LOAD = "ferry_load"
DAY = "ferry_day"
KEY_RANGE = "ferry_key_range"
PARTITION_TYPES = {LOAD: "string", DAY: "date", KEY_RANGE: "bigint"}

# Target file size for compaction.
FILE_BYTES = 128 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAYOUT_PROPERTY = "tableferry.layout"
_HIDDEN_PROPERTY = "tableferry.hidden"
_CHECKPOINT_PROPERTY = "tableferry.checkpoint"
_STAGED = "_staged_"
_RETIRED = "_retired_"


def escape_catalog_name(name: str) -> str:
    """Lowercase a name and escape characters the catalog rejects as ``_xHHHH_``, as in SQL/XML."""
    return re.sub(
        r"[^a-z0-9_]|^_|_(?=x[0-9a-f]{4})",
        lambda match: f"_x{ord(match[0]):04x}_",
        name.lower(),
    )


def unescape_catalog_name(name: str) -> str:
    """Reverse :func:`escape_catalog_name`, returning the original name in lowercase."""
    return re.sub(r"_x([0-9a-f]{4,6})_", lambda match: chr(int(match[1], 16)), name)


class CatalogStore(TableStore["CatalogTable"]):
    """A table store backed by the session catalog, with data files under ``root``. Names are case-insensitive.

    ``prefix`` is prepended to each namespace so that multiple stores can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.written = ManagedFolders(spark)

    def namespace(self, schema: str) -> str:
        """Return the catalog namespace for a schema."""
        return self.prefix + escape_catalog_name(schema)

    def list_tables(self, schema: str) -> list[str]:
        namespace = quote_identifier(self.namespace(schema))
        if not self.spark.catalog.databaseExists(namespace):
            return []
        table_names = [
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {namespace}").collect()
            if row.namespace
        ]
        return sorted(
            {
                unescape_catalog_name(name.removeprefix(_RETIRED))
                for name in table_names
                if not name.startswith(_STAGED)
            }
        )

    def table(self, schema: str, name: str) -> CatalogTable:
        return CatalogTable(self, schema, name)


class CatalogTable(WritableTable, LakeTable):
    """A table in a :class:`CatalogStore`. Partitions are identified by their paths relative to :attr:`folder`."""

    def __init__(self, store: CatalogStore, schema: str, name: str) -> None:
        super().__init__(store.spark, schema.lower(), name.lower())
        self._written = store.written
        self._namespace = quote_identifier(store.namespace(schema))
        self._namespace_folder = f"{store.root}/{escape_catalog_name(schema)}"
        self._retired = f"{self._namespace}.{_RETIRED}{escape_catalog_name(name)}"
        self.identifier = (
            f"{self._namespace}.{quote_identifier(escape_catalog_name(name))}"
        )
        self.folder = f"{self._namespace_folder}/{escape_catalog_name(name)}"

    def exists(self) -> bool:
        return any(
            self.spark.catalog.tableExists(name)
            for name in (self.identifier, self._retired)
        )

    def read(self) -> DataFrame:
        return self._stored().drop(*PARTITION_TYPES)

    def read_near(self, keys: DataFrame) -> DataFrame:
        layout = self.layout()
        if not (layout and layout.column in keys.columns):
            return super().read_near(keys)
        return _filter_partitions(
            self._stored(),
            layout,
            _get_partitions_for_keys(self._partitions(), layout, keys),
        )

    def slices(self, max_rows: int) -> Iterator[CountedRows]:
        return iter_file_slices(self.read(), max_rows)

    def read_with_day(self, name: str = "lake_day") -> DataFrame:
        """Read all rows with their partition date, which is null if the table is not partitioned by day."""
        table_df = self._stored()
        day = F.col(DAY) if DAY in table_df.columns else F.lit(None).cast("date")
        return table_df.withColumn(name, day).drop(*PARTITION_TYPES)

    def read_days(self, day_column: str, start_date: date, end_date: date) -> DataFrame:
        if self.layout() != PartitionSpec(day_column):
            return super().read_days(day_column, start_date, end_date)
        return (
            self._stored()
            .filter(F.col(DAY).between(start_date, end_date))
            .drop(*PARTITION_TYPES)
        )

    def stored_days(self) -> list[str]:
        """Return the partition dates as sorted ISO strings, using only catalog metadata."""
        days = {path.partition(f"/{DAY}=")[2] for path in self._partitions()}
        return sorted(days - {"", _NULL_PARTITION})

    def day_files(self) -> DataFrame:
        """Return the file count and total size per partition date as ``(lake_day, files, bytes)``."""
        files_df = (
            self.read_with_day()
            .select("lake_day", "_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        return files_df.groupBy("lake_day").agg(
            F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        )

    def layout(self) -> PartitionSpec | None:
        """Return the table's partition spec, if it has one."""
        layout_json = self._property(_LAYOUT_PROPERTY)
        return PartitionSpec(**json.loads(layout_json)) if layout_json else None

    def create(
        self,
        columns: StructType,
        *,
        layout: PartitionSpec | None = None,
        origin: Table | None = None,
    ) -> None:
        if not self.exists():
            self._define(self.identifier, columns, layout, [LOAD], self.folder)

    def append(
        self,
        df: DataFrame,
        settings: WriteSettings = WriteSettings(),
        row_count: int | None = None,
    ) -> None:
        df = align_to_schema(df, self._loadable().drop(*PARTITION_TYPES).schema)
        self._attach(self._current(), self._write(df, self.layout(), settings.writers))

    def truncate(self) -> None:
        self._publish(self.columns(), self.layout(), [])

    def replace(self, df: DataFrame, layout: PartitionSpec | None = None) -> None:
        self._publish(df.schema, layout, self._write(df, layout))

    def replace_matching(
        self,
        keys: DataFrame,
        df: DataFrame | None = None,
        settings: WriteSettings = WriteSettings(),
    ) -> None:
        """Replace the rows matching ``keys`` with ``df``, rewriting only partitions that may contain those keys.

        Partitions left empty are simply dropped. The writer limit applies to loads, not to rewrites.
        """
        table_df, layout = self._loadable(), self.layout()
        affected_partitions = self._touched(table_df, layout, keys)
        retained_df = _filter_partitions(table_df, layout, affected_partitions)
        if not affected_partitions or _keys_cover_day_partitions(keys, layout):
            retained_df = retained_df.limit(0)
        else:
            retained_df = anti_join(retained_df, keys, keys.columns)
        if df is not None:
            new_partitions = self._write(
                retained_df.union(align_to_schema(df, retained_df.schema)), layout
            )
        else:
            new_partitions = (
                [] if retained_df.isEmpty() else self._write(retained_df, layout)
            )
        self._swap(affected_partitions, new_partitions)

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Compact days with more files than a target size of ``file_bytes`` requires; return the number compacted.

        Replaced files are deleted if this store wrote them. Files from earlier runs may still have readers, so they
        are left to the storage retention policy, like all :meth:`superseded_folders`.
        """
        layout = self.layout()
        if not (layout and layout.by_day) or file_bytes < 1:
            raise RequestError(
                f"compacting {self} needs a table that is stored by day, and a positive file size"
            )
        target_files = F.ceil(F.col("bytes") / file_bytes)
        fragmented_df = (
            self.day_files()
            .filter(F.col("files") > target_files)
            .select(_partition_path_segment(DAY, F.col("lake_day")), target_files)
        )
        target_files_by_day = dict(fragmented_df.collect())
        if not target_files_by_day:
            return 0
        old_partitions = [
            path
            for path in self._partitions()
            if path.split("/")[-1] in target_files_by_day
        ]
        df = _filter_partitions(self._loadable(), layout, old_partitions).withColumn(
            DAY, layout.part()
        )
        num_buckets = F.create_map(
            *map(F.lit, chain.from_iterable(target_files_by_day.items()))
        )[_partition_path_segment(DAY, F.col(DAY))]
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            sum(target_files_by_day.values()) - len(target_files_by_day),
        )
        repartitioned_df = df.repartition(
            num_tasks, DAY, F.pmod(row_hash(df.columns), num_buckets)
        )
        self._swap(old_partitions, self._write_as_dealt(repartitioned_df, DAY))
        for path in old_partitions:
            self._written.remove_if_own(f"{self.folder}/{path}")
        return len(target_files_by_day)

    def stream_writer(
        self, df: DataFrame, layout: PartitionSpec, checkpoint: str
    ) -> DataStreamWriter:
        """Return a streaming writer for the table, creating the table if it does not exist.

        Spark's file sink records each batch's files in a metadata log, which makes replays idempotent. Readers only
        see files in that log, so the table cannot accept other loads. The log identifies batches only by ID, so it
        would skip batches from any ``checkpoint`` other than the table's original one.
        """
        folder = f"{self.folder}/stream"
        checkpoint = checkpoint.rstrip("/")
        if not self.exists():
            self._define(self.identifier, df.schema, layout, [], folder)
        elif LOAD in self._stored().columns:
            raise RequestError(
                f"{self} was written in batches and cannot be fed by a stream"
            )
        if list_folder(self.spark, f"{folder}/_spark_metadata"):
            expected_checkpoint = self._property(_CHECKPOINT_PROPERTY) or checkpoint
            if expected_checkpoint != checkpoint or not list_folder(
                self.spark, f"{checkpoint}/offsets"
            ):
                raise RequestError(
                    f"{self} can only be fed further from the intact checkpoint {expected_checkpoint}"
                )
        self._set_property(_CHECKPOINT_PROPERTY, checkpoint)
        partition_col = _partition_column(layout)
        return (
            df.withColumn(partition_col, layout.part())
            .writeStream.format("parquet")
            .partitionBy(partition_col)
            .options(path=folder)
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced load, day and key range folders, whether superseded or orphaned by a failed write.

        In-progress loads are also listed, so only call this while no job is writing to the table.
        """
        active_partitions = set(self._partitions())
        active_loads = {path.split("/")[0] for path in active_partitions}
        unused_paths = []
        for load in (
            entry
            for entry in list_folder(self.spark, self.folder)
            if entry.startswith(f"{LOAD}=")
        ):
            partitions = [
                f"{load}/{entry}"
                for entry in list_folder(self.spark, f"{self.folder}/{load}")
                if "=" in entry
            ]
            unused_paths += (
                [path for path in partitions if path not in active_partitions]
                if load in active_loads
                else [load]
            )
        return [f"{self.folder}/{path}" for path in unused_paths]

    def _current(self) -> str:
        """Return the table's identifier, or its retired name if an overwrite was killed between its two renames."""
        for name in (self.identifier, self._retired):
            if self.spark.catalog.tableExists(name):
                return name
        raise UnknownTableError(f"no table {self}")

    def _property(self, name: str) -> str:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._current()}").collect()
        ).get(name, "")

    def _set_property(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._current()} SET TBLPROPERTIES ({_sql_string_literal(name)} = {_sql_string_literal(value)})"
        )

    def _stored(self) -> DataFrame:
        name = self._current()
        table_df = self.spark.table(name)
        if LOAD in table_df.columns:
            if hidden_partitions := self._property(_HIDDEN_PROPERTY).split():
                table_df = table_df.filter(
                    ~_partition_path(self.layout()).isin(hidden_partitions)
                )
            # With any partition filter, Spark estimates table size from the files instead of assuming it is huge.
            return table_df.filter(F.col(LOAD).isNotNull())
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _loadable(self) -> DataFrame:
        table_df = self._stored()
        if LOAD not in table_df.columns:
            raise RequestError(
                f"{self} is fed by a stream or by another tool and takes no loads"
            )
        return table_df

    def _partitions(self) -> list[str]:
        hidden_partitions = set(self._property(_HIDDEN_PROPERTY).split())
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._current()}").collect()
        return [
            row.partition
            for row in partition_rows
            if row.partition not in hidden_partitions
        ]

    def _touched(
        self, table_df: DataFrame, layout: PartitionSpec | None, keys: DataFrame
    ) -> list[str]:
        """Return partitions that may contain the keys, avoiding a table scan if they include the layout column."""
        if layout and layout.column in keys.columns:
            return _get_partitions_for_keys(self._partitions(), layout, keys)
        matched_df = semi_join(table_df, keys, keys.columns)
        return [
            path
            for (path,) in matched_df.select(_partition_path(layout))
            .distinct()
            .collect()
        ]

    def _write(
        self,
        df: DataFrame,
        layout: PartitionSpec | None,
        max_writers: int | None = None,
    ) -> list[str]:
        """Write a new load and return its partitions."""
        _reject_reserved_names(df.columns)
        if layout is None:
            return self._write_as_dealt(df.coalesce(max_writers) if max_writers else df)
        partition_col = _partition_column(layout)
        df = df.withColumn(partition_col, layout.part())
        # Rebalancing minimizes the file count per day and splits skewed days across multiple tasks.
        return self._write_as_dealt(
            (
                df.coalesce(max_writers)
                if max_writers
                else df.hint("rebalance", partition_col)
            ),
            partition_col,
        )

    def _write_as_dealt(self, df: DataFrame, *partition_cols: str) -> list[str]:
        load = f"{LOAD}={uuid.uuid4().hex}"
        df.write.partitionBy(*partition_cols).parquet(f"{self.folder}/{load}")
        entries = (
            list_folder(self.spark, f"{self.folder}/{load}") if partition_cols else []
        )
        new_partitions = (
            [f"{load}/{entry}" for entry in entries if "=" in entry]
            if partition_cols
            else [load]
        )
        self._written.add(f"{self.folder}/{path}" for path in new_partitions)
        return new_partitions

    def _define(
        self,
        name: str,
        columns: StructType,
        layout: PartitionSpec | None,
        outer_partition_cols: list[str],
        folder: str,
    ) -> None:
        _reject_reserved_names(columns.names)
        partition_cols = outer_partition_cols + (
            [_partition_column(layout)] if layout else []
        )
        column_defs = [
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in columns
        ]
        column_defs += [
            f"{partition_col} {PARTITION_TYPES[partition_col]}"
            for partition_col in partition_cols
        ]
        layout_json = json.dumps(asdict(layout)) if layout else ""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION {_sql_string_literal(self._namespace_folder)}"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({', '.join(column_defs)}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_sql_string_literal(folder)}"
            f" TBLPROPERTIES ({_sql_string_literal(_LAYOUT_PROPERTY)} = {_sql_string_literal(layout_json)})"
        )

    def _attach(self, name: str, partitions: Sequence[str]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD "
                + " ".join(map(_partition_clause, partitions))
            )

    def _swap(
        self, old_partitions: Collection[str], new_partitions: Sequence[str]
    ) -> None:
        """Swap partitions atomically, also dropping any left hidden by an interrupted swap."""
        stale_partitions = self._property(_HIDDEN_PROPERTY).split()
        self._set_property(
            _HIDDEN_PROPERTY, " ".join([*stale_partitions, *new_partitions])
        )
        self._attach(self._current(), new_partitions)
        self._set_property(
            _HIDDEN_PROPERTY, " ".join([*stale_partitions, *old_partitions])
        )
        if clauses := ", ".join(
            map(_partition_clause, [*stale_partitions, *old_partitions])
        ):
            self.spark.sql(f"ALTER TABLE {self._current()} DROP IF EXISTS {clauses}")
            self._set_property(_HIDDEN_PROPERTY, "")

    def _publish(
        self,
        columns: StructType,
        layout: PartitionSpec | None,
        partitions: Sequence[str],
    ) -> None:
        """Replace the table with one that has exactly the given columns and partitions."""
        staging_table = f"{self._namespace}.{_STAGED}{uuid.uuid4().hex}"
        self._define(staging_table, columns, layout, [LOAD], self.folder)
        self._attach(staging_table, partitions)
        if self.spark.catalog.tableExists(self.identifier):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._retired}")
            self.spark.sql(f"ALTER TABLE {self.identifier} RENAME TO {self._retired}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.identifier}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._retired}")


def _reject_reserved_names(column_names: Sequence[str]) -> None:
    if conflicts := [name for name in column_names if name.lower() in PARTITION_TYPES]:
        raise NameClashError(
            f"columns {conflicts} are named like the store's partition columns"
        )


def _filter_partitions(
    table_df: DataFrame, layout: PartitionSpec | None, partitions: Sequence[str]
) -> DataFrame:
    return table_df.filter(_partition_path(layout).isin(list(partitions))).drop(
        *PARTITION_TYPES
    )


def _get_partitions_for_keys(
    partitions: Sequence[str], layout: PartitionSpec, keys: DataFrame
) -> list[str]:
    segments = {
        segment
        for (segment,) in keys.select(
            _partition_path_segment(_partition_column(layout), layout.part())
        )
        .distinct()
        .collect()
    }
    return [path for path in partitions if path.split("/")[-1] in segments]


def _keys_cover_day_partitions(keys: DataFrame, layout: PartitionSpec | None) -> bool:
    """Return whether each key matches an entire day partition, leaving no rows to retain in it."""
    key_field, *other_fields = keys.schema
    return (
        not other_fields
        and layout == PartitionSpec(key_field.name)
        and isinstance(key_field.dataType, DateType)
    )


def _partition_column(layout: PartitionSpec) -> str:
    return DAY if layout.by_day else KEY_RANGE


def _partition_path_segment(name: str, value: Column) -> Column:
    return F.concat(
        F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))
    )


def _partition_path(layout: PartitionSpec | None) -> Column:
    partition_cols = [LOAD, _partition_column(layout)] if layout else [LOAD]
    return F.concat_ws(
        "/", *(_partition_path_segment(name, F.col(name)) for name in partition_cols)
    )


def _partition_clause(path: str) -> str:
    pairs = (segment.split("=") for segment in path.split("/"))
    assignments = (
        f"{name} = {'NULL' if value == _NULL_PARTITION else _sql_string_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
