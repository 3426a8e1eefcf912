"""Access to the source, lake and warehouse stores used by a migration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tableferry.errors import RequestError
from tableferry.functions.names import LAKE_SUFFIX, lake_namespace
from tableferry.sources.tables import LakeTable, TableStore, Table, WritableTable


class Stores:
    """Container for the source, lake and warehouse stores. Stores that a job does not use may be omitted."""

    def __init__(
        self,
        spark: SparkSession,
        source: TableStore[Table] | None = None,
        lake: TableStore[LakeTable] | None = None,
        warehouse: TableStore[WritableTable] | None = None,
        lake_suffix: str = LAKE_SUFFIX,
    ) -> None:
        self.spark = spark
        self.lake_suffix = lake_suffix
        self._stores = {"source": source, "lake": lake, "warehouse": warehouse}

    @property
    def source(self) -> TableStore[Table]:
        return self._required("source")

    @property
    def lake(self) -> TableStore[LakeTable]:
        return self._required("lake")

    @property
    def warehouse(self) -> TableStore[WritableTable]:
        return self._required("warehouse")

    def lake_namespace(self, target_schema: str) -> str:
        """Return the lake namespace for ``target_schema``."""
        return lake_namespace(target_schema, self.lake_suffix)

    def list_lake(self, target_schema: str) -> list[str]:
        """List the table names in the lake namespace for ``target_schema``."""
        return self.lake.list_tables(self.lake_namespace(target_schema))

    def lake_table(self, target_schema: str, name: str) -> LakeTable:
        """Return a handle to the named table in the lake namespace for ``target_schema``."""
        return self.lake.table(self.lake_namespace(target_schema), name.lower())

    def warehouse_table(self, target_schema: str, name: str) -> WritableTable:
        """Return a handle to the named warehouse table."""
        return self.warehouse.table(target_schema, name)

    def _required(self, role: str) -> TableStore:
        store = self._stores[role]
        if store is None:
            raise RequestError(f"this job needs a {role} store")
        return store
