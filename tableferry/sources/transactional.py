"""A lake backed by a transactional catalogue, such as Apache Iceberg.

The catalogue and its jars are configured in the Spark session, under ``spark.sql.catalog.<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import partitioning

from tableferry.functions.names import quote_identifier, column
from tableferry.sources.tables import LakeTable, PartitionSpec, TableStore


class TransactionalCatalogStore(TableStore["TransactionalTable"]):
    """A store over a named catalogue's namespaces. A ``table_format`` of None uses the catalogue's default."""

    def __init__(
        self, spark: SparkSession, catalog: str, table_format: str | None = "iceberg"
    ) -> None:
        super().__init__(spark)
        self.catalog = catalog
        self.table_format = table_format

    def namespace(self, schema: str) -> str:
        """Return the fully qualified namespace for a schema."""
        return f"{quote_identifier(self.catalog)}.{quote_identifier(schema.lower())}"

    def list_tables(self, schema: str) -> list[str]:
        if not self.spark.catalog.databaseExists(self.namespace(schema)):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace(schema)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def table(self, schema: str, name: str) -> TransactionalTable:
        return TransactionalTable(self, schema, name)


class TransactionalTable(LakeTable):
    """A table in a :class:`TransactionalCatalogStore`. The catalogue handles atomic commits and partition pruning."""

    def __init__(self, lake: TransactionalCatalogStore, schema: str, name: str) -> None:
        super().__init__(lake.spark, schema.lower(), name.lower())
        self._lake = lake
        self.identifier = f"{lake.namespace(schema)}.{quote_identifier(self.name)}"

    def exists(self) -> bool:
        return self.name in self._lake.list_tables(self.schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def replace(self, df: DataFrame, layout: PartitionSpec | None = None) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._lake.namespace(self.schema)}"
        )
        writer = df.writeTo(self.identifier)
        if self._lake.table_format:
            writer = writer.using(self._lake.table_format)
        if layout and layout.by_day:
            writer = writer.partitionedBy(partitioning.days(column(layout.column)))
        writer.createOrReplace()
