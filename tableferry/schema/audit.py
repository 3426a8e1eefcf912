"""Prepare an extract for the lake by lowercasing column names and adding the two audit columns."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import NameClashError

MIGRATED_AT = "migrated_at"
SOURCE_SCHEMA = "source_schema"
# The audit columns in table order, with their warehouse types.
AUDIT_COLUMNS = {MIGRATED_AT: "VARCHAR(64)", SOURCE_SCHEMA: "VARCHAR(255)"}


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, so timestamps sort correctly across DST changes."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class AuditStamp:
    """An extract's source schema and timestamp. ``migrated_at`` is a naive ISO 8601 string that identifies the load."""

    source_schema: str
    migrated_at: str

    @classmethod
    def at(cls, source_schema: str, extracted_at: datetime) -> AuditStamp:
        """Create an audit stamp for the given naive datetime."""
        return cls(source_schema, extracted_at.isoformat())

    @classmethod
    def now(cls, source_schema: str) -> AuditStamp:
        """Create an audit stamp for the current UTC time."""
        return cls.at(source_schema, utc_now())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the audit columns to ``df``, overwriting any existing values."""
        return df.withColumns(
            {
                MIGRATED_AT: F.lit(self.migrated_at),
                SOURCE_SCHEMA: F.lit(self.source_schema),
            }
        )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``NameClashError`` on collisions. Names may contain dots and spaces."""
    lowercase_names = [name.lower() for name in df.columns]
    name_counts = Counter(lowercase_names)
    if colliding_names := [
        name for name in df.columns if name_counts[name.lower()] > 1
    ]:
        raise NameClashError(f"columns {colliding_names} clash once lower-cased")
    return df.toDF(*lowercase_names)


def prepare_extract(df: DataFrame, stamp: AuditStamp) -> DataFrame:
    """Lowercase column names and append the audit columns. Raise ``NameClashError`` if a source column conflicts."""
    if colliding_names := [
        name for name in df.columns if name.lower() in AUDIT_COLUMNS
    ]:
        raise NameClashError(
            f"source columns {colliding_names} are named like audit columns"
        )
    return stamp.apply(lowercase_columns(df))


def get_source_columns(df: DataFrame) -> list[str]:
    """Return all column names except the audit columns."""
    return [name for name in df.columns if name.lower() not in AUDIT_COLUMNS]
