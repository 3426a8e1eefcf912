"""An OLAP warehouse that uses the MySQL protocol and stores hash-distributed, duplicate-key tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.errors import RequestError
from tableferry.functions.names import column
from tableferry.functions.times import truncate_to_second
from tableferry.schema.audit import AUDIT_COLUMNS
from tableferry.schema.conform import exceeds_type_limit
from tableferry.schema.ddl import build_create_statements
from tableferry.schema.types import build_column_catalog, lossless_type
from tableferry.sources.jdbc import JdbcStore, JdbcTable
from tableferry.sources.tables import Table


class OlapWarehouse(JdbcStore):
    """A JDBC store whose tables are created with DDL from :mod:`tableferry.schema.ddl`."""

    default_options = {"isolationLevel": "NONE"}

    def table(self, schema: str, name: str) -> OlapTable:
        return OlapTable(self, *self.spelling(schema, name))

    def create_schema(self, schema: str) -> None:
        self.execute(f"CREATE DATABASE IF NOT EXISTS {self.dialect.quote(schema)}")


class OlapTable(JdbcTable):
    """A table in an :class:`OlapWarehouse`."""

    def create_statement(self, columns: StructType, origin: Table | None = None) -> str:
        """Build the CREATE TABLE statement from the source's declared types, falling back to the Spark types.

        Types are widened wherever the standard mapping could lose data.
        """
        catalog_df = origin.declared_columns() if origin else None
        if catalog_df is None:
            catalog_df = build_column_catalog(
                self.spark,
                [field for field in columns if field.name not in AUDIT_COLUMNS],
            )
        catalog_df = catalog_df.withColumns(
            {"table_schema": F.lit(self.schema), "table_name": F.lit(self.name)}
        )
        audit_columns = [name for name in AUDIT_COLUMNS if name in columns.names]
        column_type = partial(lossless_type, self.store.database.column_types)
        ddl_row = build_create_statements(
            catalog_df, column_type=column_type, audit_columns=audit_columns
        ).first()
        if ddl_row is None:
            raise RequestError(f"no columns found for {origin or self}")
        return ddl_row.ddl

    def swap_statements(
        self, column_list: str, match_condition: str, staging_table: str | None
    ) -> list[str]:
        """Build an atomic INSERT OVERWRITE, as duplicate-key tables support neither transactions nor subquery deletes."""
        retained_query = (
            f"SELECT {column_list} FROM {self.identifier} WHERE NOT {match_condition}"
        )
        union_clause = (
            f" UNION ALL SELECT {column_list} FROM {staging_table}"
            if staging_table
            else ""
        )
        return [
            f"INSERT OVERWRITE {self.identifier} ({column_list}) {retained_query}{union_clause}"
        ]

    def takeover_statements(self, new_table: JdbcTable) -> list[str]:
        return [
            f"ALTER TABLE {self.identifier} SWAP WITH {self._quote(new_table.name)}",
            f"DROP TABLE {new_table.identifier}",
        ]

    @cached_property
    def column_types(self) -> dict[str, str]:
        """The native warehouse type of each column, keyed by lowercased column name."""
        schema, name = map(self.store.dialect.text, (self.schema, self.name))
        types_df = self.store.query(
            "SELECT COLUMN_NAME, COLUMN_TYPE FROM information_schema.columns"
            f" WHERE TABLE_SCHEMA = {schema} AND TABLE_NAME = {name}"
        )
        return {
            column_name.lower(): column_type.upper().replace(" ", "")
            for column_name, column_type in types_df.collect()
        }

    def _misfits(
        self, source_field: StructField, target_field: StructField
    ) -> Iterator[Column]:
        """Add checks that Spark types do not capture: text byte limits and DATETIME truncation to whole seconds."""
        yield from super()._misfits(source_field, target_field)
        value = column(source_field.name)
        column_type = self.column_types[target_field.name.lower()]
        yield (
            value != truncate_to_second(value)
            if column_type == "DATETIME"
            else exceeds_type_limit(value, column_type)
        )
