"""Read a snapshot: a folder of exported migration state, stored as ``<table>.parquet`` files or subfolders.

The functions in the packages' ``queries`` modules all take a session and a snapshot folder. A snapshot contains the
catalogues of the three stores, past run results, and the ``erp`` source tables with their warehouse copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.folder import FolderStore

SOURCE_SCHEMA = "erp"
TARGET_SCHEMA = "Finance"
SOURCE_TABLES = ("src_activity", "src_ledger", "src_papers")

_LEDGER_SCHEMA = (
    "entry_no bigint, voucher_no string, line_no int, account_code string, branch_no smallint, due_on date,"
    " posting_date date, amount decimal(19,4), currency string, fx_rate double, is_posted boolean, narration string,"
    " created_at timestamp_ntz, updated_at timestamp_ntz"
)
_ACTIVITY_SCHEMA = (
    "user_name string, log_id bigint, action_name string, entry_no bigint, logged_time timestamp_ntz,"
    " workstation string, detail string"
)
_AUDIT_SCHEMA = "migrated_at string, source_schema string"

COLUMNS = {
    # Source catalogue: tables and views, their columns, key constraints and storage statistics.
    "cat_tables": "object_id bigint, table_schema string, table_name string, table_type string",
    "cat_columns": (
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string,"
        " max_length int, numeric_precision int, numeric_scale int, is_nullable string"
    ),
    "cat_keys": (
        "table_schema string, table_name string, constraint_name string, column_name string, ordinal_position int,"
        " ref_schema string, ref_table string, constraint_type string"
    ),
    "cat_partitions": "partition_id bigint, object_id bigint, index_id int, partition_number int, row_count bigint",
    # Lake and warehouse catalogues. A null row count means the count is unknown.
    "lake_tables": "lake_schema string, table_name string, row_count bigint, column_names array<string>",
    "wh_tables": "table_schema string, table_name string, table_rows bigint",
    "wh_columns": "table_schema string, table_name string, column_name string, ordinal_position int",
    # Job history: one result per table and run, possibly reported more than once.
    "run_results": (
        "job_id bigint, source_schema string, table_name string, lake_only boolean, status string, attempts int,"
        " error_text string, source_rows bigint, connections int, started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    # Source tables: ledger lines (keyed by entry_no), an activity log (no key) and documents (keyed by paper_guid).
    "src_ledger": _LEDGER_SCHEMA,
    "src_activity": _ACTIVITY_SCHEMA,
    "src_papers": (
        "paper_guid string, paper_kind string, title string, body_text string, meta_xml string, thumbnail binary,"
        " scan_clock string, signed_stamp string, fee decimal(10,4), weight_kg float, is_void boolean,"
        " filed_on timestamp_ntz, expires_on date"
    ),
    # Warehouse copies of the source tables. Key constraints are not enforced.
    "wh_ledger": f"{_LEDGER_SCHEMA}, {_AUDIT_SCHEMA}",
    "wh_activity": f"{_ACTIVITY_SCHEMA}, {_AUDIT_SCHEMA}",
}

# Native source types and lengths, which Parquet does not preserve, for columns subject to warehouse limits.
SOURCE_TYPES = {
    "src_ledger": {
        "voucher_no": ("varchar", 20),
        "account_code": ("varchar", 16),
        "branch_no": ("tinyint", None),
        "amount": ("money", None),
        "currency": ("char", 3),
        "narration": ("nvarchar", 200),
        "created_at": ("datetime2", None),
        "updated_at": ("datetime2", None),
    },
    "src_papers": {
        "paper_guid": ("uniqueidentifier", None),
        "paper_kind": ("varchar", 20),
        "title": ("nvarchar", 120),
        "body_text": ("nvarchar", -1),
        "meta_xml": ("xml", -1),
        "scan_clock": ("time", None),
        "signed_stamp": ("datetimeoffset", None),
        "fee": ("smallmoney", None),
        "filed_on": ("datetime2", None),
    },
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table using its declared schema."""
    return spark.read.schema(COLUMNS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several snapshot tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def open_source_store(spark: SparkSession, folder: str) -> FolderStore:
    """Open the snapshot's source schema as a store to migrate from."""
    return FolderStore(spark, folder, SOURCE_TABLES)
