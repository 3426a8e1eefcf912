"""Schema evolution: apply a lake table's column changes to its populated warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from tableferry.errors import RequestError
from tableferry.functions.names import columns
from tableferry.jobs.loading import verify_row_count, write_rows
from tableferry.operators.joins import join_lookup, anti_join
from tableferry.operators.versions import deduplicate_by_key
from tableferry.schema.audit import AUDIT_COLUMNS, AuditStamp
from tableferry.sources.catalog import CatalogTable
from tableferry.sources.jdbc import JdbcTable
from tableferry.sources.tables import Table, WriteSettings, align_to_schema

# Maximum number of decimal digits in each integer type.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}

# Additional lossless type widenings, as (from, to) pairs.
_WIDENINGS = {
    ("float", "double"),
    ("tinyint", "double"),
    ("smallint", "double"),
    ("int", "double"),
}


@dataclass(frozen=True)
class SchemaChange:
    """A warehouse table's evolved schema (``columns``), and the names of the ``added`` and ``widened`` columns."""

    columns: StructType
    added: list[str]
    widened: list[str]


def plan_schema_change(
    current_schema: StructType, incoming_schema: StructType
) -> SchemaChange:
    """Merge schemas by name, ignoring case. Columns are never dropped or narrowed; incompatible types are rejected."""
    unmatched = {
        field.name.lower(): field
        for field in incoming_schema
        if field.name.lower() not in AUDIT_COLUMNS
    }
    fields, widened = [], []
    for old_field in current_schema:
        new_type = unmatched.pop(old_field.name.lower(), old_field).dataType
        if _can_represent(old_field.dataType, new_type):
            new_type = old_field.dataType
        elif _can_represent(new_type, old_field.dataType):
            widened.append(old_field.name)
        else:
            raise RequestError(
                f"changing {old_field.simpleString()} to {new_type.simpleString()} could lose values"
            )
        fields.append(StructField(old_field.name, new_type))
    added = [StructField(field.name, field.dataType) for field in unmatched.values()]
    return SchemaChange(
        StructType(fields + added), [field.name for field in added], widened
    )


def evolve_table(
    lake: Table,
    warehouse: CatalogTable | JdbcTable,
    keys: Sequence[str],
    stamp: AuditStamp,
    settings: WriteSettings = WriteSettings(),
) -> SchemaChange:
    """Add and widen columns, backfill the added ones from the lake by key, and append rows with new keys.

    Existing rows are preserved, and new rows get null in columns that the lake no longer has. The evolved table is
    built alongside the old one, so an interrupted job loses no data and is safe to rerun.
    """
    lake_df = lake.read().drop(*AUDIT_COLUMNS)
    change = plan_schema_change(warehouse.columns(), lake.columns())
    if change.added or change.widened:
        lookup_df = deduplicate_by_key(
            lake_df.select(columns([*keys, *change.added])), keys
        )
        backfilled_df = align_to_schema(
            join_lookup(warehouse.read_by(keys), lookup_df, keys), change.columns
        )
        if isinstance(warehouse, JdbcTable):
            with warehouse.rebuilt(change.columns) as staging_table:
                staging_table.check_fit(backfilled_df)
                write_rows(staging_table, backfilled_df, settings)
                verify_row_count(staging_table, warehouse.count())
        else:
            warehouse.replace(backfilled_df, warehouse.layout())
    missing_df = stamp.apply(anti_join(lake_df, warehouse.read_by(keys), keys)).to(
        change.columns
    )
    write_rows(warehouse, missing_df, settings)
    return change


def _can_represent(to_type: DataType, from_type: DataType) -> bool:
    """Return whether ``to_type`` can represent every value of ``from_type`` without loss."""
    if isinstance(from_type, IntegralType) and isinstance(to_type, IntegralType):
        return (
            _INTEGER_DIGITS[to_type.simpleString()]
            >= _INTEGER_DIGITS[from_type.simpleString()]
        )
    if isinstance(from_type, IntegralType) and isinstance(to_type, DecimalType):
        from_type = DecimalType(_INTEGER_DIGITS[from_type.simpleString()])
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return (
            to_type.scale >= from_type.scale
            and to_type.precision - to_type.scale
            >= from_type.precision - from_type.scale
        )
    return (
        to_type == from_type
        or (from_type.simpleString(), to_type.simpleString()) in _WIDENINGS
    )
