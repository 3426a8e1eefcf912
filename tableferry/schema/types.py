"""Source-to-warehouse type mapping, implemented as Spark expressions over a column catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tableferry.frames import records_to_df
from tableferry.functions.numbers import floor_div
from tableferry.functions.rows import first_matching_label

# Default warehouse type for each source type, used when no length or precision applies.
WAREHOUSE_TYPES = {
    "bit": "BOOLEAN",
    "tinyint": "TINYINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "bigint": "BIGINT",
    "decimal": "DECIMAL",
    "numeric": "DECIMAL",
    "money": "DECIMAL(19,4)",
    "smallmoney": "DECIMAL(10,4)",
    "float": "DOUBLE",
    "real": "FLOAT",
    "char": "CHAR",
    "varchar": "VARCHAR",
    "nchar": "CHAR",
    "nvarchar": "VARCHAR",
    "text": "STRING",
    "ntext": "STRING",
    "date": "DATE",
    "time": "VARCHAR(16)",
    "datetime": "DATETIME",
    "datetime2": "DATETIME",
    "smalldatetime": "DATETIME",
    "datetimeoffset": "VARCHAR(34)",
    "binary": "VARBINARY",
    "varbinary": "VARBINARY",
    "image": "VARBINARY",
    "uniqueidentifier": "VARCHAR(36)",
    "xml": "STRING",
    "json": "JSON",
}
FALLBACK_TYPE = "STRING"

# Source type categories.
NARROW_TEXT_TYPES = ("char", "varchar")
UNICODE_TEXT_TYPES = ("nchar", "nvarchar")
LONG_TEXT_TYPES = ("text", "ntext", "xml")
BINARY_TYPES = ("binary", "varbinary")
DECIMAL_TYPES = ("decimal", "numeric")
INTEGER_TYPES = ("int", "bigint", "smallint", "tinyint")
DATE_TYPES = ("date", "datetime", "datetime2", "smalldatetime")
FRACTIONAL_TIME_TYPES = ("datetime", "datetime2")

# Maximum size of a warehouse text column, in bytes.
MAX_TEXT_BYTES = 65_535
# Maximum size when the column is declared with an explicit length.
MAX_VARCHAR_BYTES = 1_048_576
# Text columns with a declared length get a 20% safety margin, clamped to these bounds.
MIN_MARGIN = 50
MAX_MARGIN = 500

# Widened types for tables that must preserve every value. The source tinyint is unsigned (0 to 255) while the
# warehouse's is signed, and the warehouse DATETIME has no fractional seconds.
LOSSLESS_TYPES = {
    "tinyint": "SMALLINT",
    "datetime": "VARCHAR(26)",
    "datetime2": "VARCHAR(26)",
}

# Equivalent source type for each Spark type, used when a table has no declared types.
_SPARK_TO_SOURCE_TYPE = {
    "boolean": "bit",
    "tinyint": "smallint",
    "smallint": "smallint",
    "int": "int",
    "bigint": "bigint",
    "float": "real",
    "double": "float",
    "binary": "varbinary",
    "date": "date",
    "timestamp": "datetime2",
    "timestamp_ntz": "datetime2",
}
_COLUMN_CATALOG_SCHEMA = (
    "column_name string, ordinal_position int, data_type string, max_length int, numeric_precision int,"
    " numeric_scale int, is_nullable string"
)

COLUMN_ID = ("table_schema", "table_name", "ordinal_position", "column_name")


def has_type(*types: str) -> Column:
    """Check whether a catalog column has one of the given source types, ignoring case."""
    return F.lower("data_type").isin(*types)


def target_type() -> Column:
    """Return a catalog column's warehouse type under the standard mapping."""
    length = F.col("max_length")
    precision = F.col("numeric_precision")
    is_text = has_type(*NARROW_TEXT_TYPES, *UNICODE_TEXT_TYPES)
    return first_matching_label(
        (
            _format_sized_type("VARCHAR", _allocated_text_bytes()),
            is_text & (length > 0),
        ),
        (FALLBACK_TYPE, is_text & (length < 0)),
        (
            _format_sized_type("VARBINARY", length),
            has_type(*BINARY_TYPES) & (length > 0),
        ),
        (
            _format_sized_type("DECIMAL", precision, F.zeroifnull("numeric_scale")),
            has_type(*DECIMAL_TYPES) & (precision != 0),
        ),
        otherwise=F.coalesce(_lookup_type(WAREHOUSE_TYPES), F.lit(FALLBACK_TYPE)),
    )


def lossless_type(overrides: Mapping[str, str] | None = None) -> Column:
    """Return the type jobs use to create a column: :func:`target_type`, widened if it has a :func:`loss_risk`.

    ``overrides`` maps source types to custom warehouse types.
    """
    risk = loss_risk()
    max_bytes = F.lit(MAX_VARCHAR_BYTES)
    widened_type = first_matching_label(
        (
            _format_sized_type(
                "VARCHAR",
                F.least(_allocated_text_bytes() + _text_bytes_shortfall(), max_bytes),
            ),
            risk == "WIDTH",
        ),
        (_format_sized_type("VARCHAR", max_bytes), risk == "UNLIMITED"),
    )
    return F.coalesce(
        _lookup_type({**LOSSLESS_TYPES, **(overrides or {})}),
        widened_type,
        target_type(),
    )


def map_types(catalog_df: DataFrame) -> DataFrame:
    """Map each column in a column catalog to its warehouse type, returned as ``target_type``."""
    return catalog_df.select(*COLUMN_ID, target_type().alias("target_type"))


def loss_risk() -> Column:
    """Classify the data loss risk of a catalog column's warehouse type, or return null if there is none.

    The risk is SIGN (values above 127), PRECISION (fractional seconds), UNLIMITED (unbounded text) or WIDTH
    (text that may exceed its allocated bytes).
    """
    length = F.col("max_length")
    is_text = has_type(*NARROW_TEXT_TYPES, *UNICODE_TEXT_TYPES)
    return first_matching_label(
        ("SIGN", has_type("tinyint")),
        ("PRECISION", has_type(*FRACTIONAL_TIME_TYPES)),
        ("UNLIMITED", has_type(*LONG_TEXT_TYPES) | (is_text & (length < 0))),
        ("WIDTH", is_text & (length > 0) & (_text_bytes_shortfall() > 0)),
    )


def find_lossy_columns(catalog_df: DataFrame) -> DataFrame:
    """Return the columns that have a :func:`loss_risk`, with ``bytes_short`` set for those that are too narrow."""
    lossy_df = catalog_df.withColumn("risk", loss_risk()).filter(
        F.col("risk").isNotNull()
    )
    bytes_short = F.when(F.col("risk") == "WIDTH", _text_bytes_shortfall())
    return lossy_df.select(*COLUMN_ID, "risk", bytes_short.alias("bytes_short"))


def warehouse_types(
    spark: SparkSession, source_types: Mapping[str, tuple]
) -> dict[str, str]:
    """Map a table's columns, each given as ``(type, length[, precision, scale])``, to warehouse types."""
    fields = ("data_type", "max_length", "numeric_precision", "numeric_scale")
    records = [
        {"column_name": name, **dict(zip(fields, type_spec))}
        for name, type_spec in source_types.items()
    ]
    return dict(
        records_to_df(spark, records, _COLUMN_CATALOG_SCHEMA)
        .select("column_name", target_type())
        .collect()
    )


def build_column_catalog(
    spark: SparkSession, fields: Iterable[StructField]
) -> DataFrame:
    """Build a column catalog for a table when only its Spark types are known."""

    def field_to_record(position: int, field: StructField) -> dict[str, object]:
        record = {
            "column_name": field.name,
            "ordinal_position": position,
            "is_nullable": "YES",
        }
        dtype = field.dataType
        if isinstance(dtype, DecimalType):
            return {
                **record,
                "data_type": "decimal",
                "numeric_precision": dtype.precision,
                "numeric_scale": dtype.scale,
            }
        return {
            **record,
            "data_type": _SPARK_TO_SOURCE_TYPE.get(dtype.simpleString(), "text"),
        }

    return records_to_df(
        spark,
        [field_to_record(*item) for item in enumerate(fields, 1)],
        _COLUMN_CATALOG_SCHEMA,
    )


def _lookup_type(type_mapping: Mapping[str, str]) -> Column:
    map_expr = F.create_map(
        *(F.lit(name) for pair in type_mapping.items() for name in pair)
    )
    return F.try_element_at(map_expr, F.lower("data_type"))


def _allocated_text_bytes() -> Column:
    """Return the bytes allocated to a text column: its length, doubled for Unicode, plus the safety margin."""
    length = F.col("max_length").cast("bigint")
    margin = F.greatest(
        F.lit(MIN_MARGIN), F.least(floor_div(length, 5), F.lit(MAX_MARGIN))
    )
    return F.least(
        F.when(has_type(*UNICODE_TEXT_TYPES), 2 * length).otherwise(length) + margin,
        F.lit(MAX_TEXT_BYTES),
    )


def _text_bytes_shortfall() -> Column:
    """Return a text column's worst-case size (three bytes per Unicode character) minus its allocated bytes."""
    length = F.col("max_length").cast("bigint")
    return (
        F.when(has_type(*UNICODE_TEXT_TYPES), 3 * length).otherwise(length)
        - _allocated_text_bytes()
    )


def _format_sized_type(type_name: str, *sizes: Column) -> Column:
    return F.concat(
        F.lit(f"{type_name}("),
        F.concat_ws(",", *(size.cast("string") for size in sizes)),
        F.lit(")"),
    )
