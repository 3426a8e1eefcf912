"""A read-only store backed by a folder with one ``<table>.parquet`` file or subfolder per table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import UnknownTableError
from tableferry.operators.slices import iter_file_slices
from tableferry.scratch import CountedRows, list_folder
from tableferry.sources.tables import TableStore, Table

SUFFIX = ".parquet"


class FolderTable(Table):
    """An exported table. Exports are immutable, so the file listing is cached."""

    def __init__(
        self, spark: SparkSession, schema: str, name: str, path: str | None
    ) -> None:
        super().__init__(spark, schema, name)
        self._path = path

    def exists(self) -> bool:
        return self._path is not None

    def read(self) -> DataFrame:
        return self._rows

    def slices(self, max_rows: int) -> Iterator[CountedRows]:
        df = self.read()
        is_partitioned = any(
            "=" in entry for entry in list_folder(self.spark, self._path)
        )
        return iter_file_slices(
            df, max_rows, **({"basePath": self._path} if is_partitioned else {})
        )

    @cached_property
    def _rows(self) -> DataFrame:
        if self._path is None:
            raise UnknownTableError(f"no table {self}")
        return self.spark.read.parquet(self._path)


class FolderStore(TableStore[FolderTable]):
    """An export of a single schema. Table lookups ignore the schema name.

    ``tables`` restricts the store to a subset of the folder's tables and sets the casing of their names. File names
    may use either that casing or lowercase.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[str] | None = None
    ) -> None:
        super().__init__(spark)
        all_paths = {
            entry.removesuffix(SUFFIX): f"{folder}/{entry}"
            for entry in list_folder(spark, str(folder))
            if entry.endswith(SUFFIX)
        }
        paths = {
            name: all_paths.get(name) or all_paths.get(name.lower())
            for name in (all_paths if tables is None else tables)
        }
        self._paths = {name: path for name, path in paths.items() if path}

    def list_tables(self, schema: str) -> list[str]:
        return sorted(self._paths)

    def table(self, schema: str, name: str) -> FolderTable:
        return FolderTable(self.spark, schema, name, self._paths.get(name))
