"""Validate values against warehouse types so that an invalid row does not fail the whole load.

``column_types`` maps column names to warehouse types, as returned by :func:`tableferry.schema.types.warehouse_types`.
Columns not in the mapping pass through unchecked and unchanged.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.frames import run_concurrently
from tableferry.functions.names import column
from tableferry.functions.times import truncate_to_second
from tableferry.schema.types import FALLBACK_TYPE, MAX_TEXT_BYTES
from tableferry.sources.tables import LakeTable

log = logging.getLogger(__name__)

_SIZED_TYPE = re.compile(r"(?:VARCHAR|VARBINARY)\((\d+)\)")
# These warehouse types have the same names and ranges in Spark.
_EXACT_NUMBER_TYPE = re.compile(r"TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)")


def get_byte_limit(warehouse_type: str) -> int | None:
    """Return the maximum byte length of a text or binary type, or None for other types."""
    if warehouse_type == FALLBACK_TYPE:
        return MAX_TEXT_BYTES
    size_match = _SIZED_TYPE.fullmatch(warehouse_type)
    return int(size_match[1]) if size_match else None


def split_valid_invalid(
    df: DataFrame, column_types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows cast to warehouse types and unmodified invalid rows with ``bad_columns`` added.

    Oversized values are never truncated. The only value change is that timestamps lose their fractional seconds.
    """
    checked_cols = [name for name in df.columns if name in column_types]
    violations = [
        F.when(exceeds_type_limit(column(name), column_types[name]), name)
        for name in checked_cols
    ]
    is_valid = F.coalesce(*violations, F.lit(None).cast("string")).isNull()
    valid_df = df.filter(is_valid).withColumns(
        {
            name: _to_warehouse_value(column(name), column_types[name])
            for name in checked_cols
        }
    )
    invalid_df = df.filter(~is_valid).withColumn(
        "bad_columns", F.array_compact(F.array(*violations).cast("array<string>"))
    )
    return valid_df, invalid_df


def conform(
    df: DataFrame,
    column_types: Mapping[str, str],
    target: LakeTable,
    quarantine: LakeTable,
) -> dict[str, int]:
    """Write the outputs of :func:`split_valid_invalid` to their tables and return invalid value counts per column."""
    writes = zip(
        (target, quarantine), split_valid_invalid(df, column_types), strict=True
    )
    run_concurrently(
        df.sparkSession, lambda write: write[0].replace(write[1]), writes, at_once=2
    )
    violations_df = quarantine.read().select(F.explode("bad_columns").alias("name"))
    invalid_counts = dict(violations_df.groupBy("name").count().collect())
    log.info("bad values set aside in %s: %s", quarantine, invalid_counts)
    return invalid_counts


def profile_text_widths(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Profile value lengths and count oversized values for each text column with a byte limit."""

    def build_length_stats(name: str, limit: int) -> Column:
        char_length = F.char_length(column(name))
        byte_length = F.octet_length(column(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("byte_limit"),
            F.count(column(name)).alias("filled_rows"),
            F.max(char_length).alias("max_chars"),
            F.max(byte_length).alias("max_bytes"),
            # In UTF-8, only ASCII takes one byte per character.
            F.count_if(byte_length > char_length).alias("non_ascii_rows"),
            F.count_if(byte_length > limit).alias("too_long_rows"),
        )

    text_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name in column_types
    ]
    column_stats = [
        build_length_stats(name, limit)
        for name in text_cols
        if (limit := get_byte_limit(column_types[name]))
    ]
    return df.select(F.inline(F.array(*column_stats)))


def exceeds_type_limit(value: Column, warehouse_type: str) -> Column:
    """Return whether a value exceeds the length, range or precision of a warehouse type."""
    if limit := get_byte_limit(warehouse_type):
        return F.octet_length(value) > limit
    if _EXACT_NUMBER_TYPE.fullmatch(warehouse_type):
        return ~value.try_cast(warehouse_type).eqNullSafe(value)
    return F.lit(False)


def _to_warehouse_value(value: Column, warehouse_type: str) -> Column:
    if _EXACT_NUMBER_TYPE.fullmatch(warehouse_type):
        return value.try_cast(warehouse_type)
    return truncate_to_second(value) if warehouse_type == "DATETIME" else value
