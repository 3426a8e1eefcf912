"""Command-line argument definitions, shared across commands."""

from __future__ import annotations

from typing import Any

from tableferry.frames import MAX_CONCURRENT_TABLES
from tableferry.functions.sizing import MAX_SPLITS, RETRY_ROW_LIMIT
from tableferry.jobs.migrate import MigrationOptions
from tableferry.plans.splits import SplitPlan
from tableferry.registry import QUERIES
from tableferry.sources.catalog import FILE_BYTES

ARGUMENTS: dict[str, dict[str, Any]] = {
    "source_schema": {"help": "the schema in the source"},
    "target_schema": {
        "help": "the schema in the warehouse, which also names the lake namespace"
    },
    "table": {"help": "the table's name"},
    "keys": {"nargs": "+", "type": str.lower, "help": "the key columns"},
    "date_column": {
        "type": str.lower,
        "help": "the date column that gives a row's day",
    },
    "snapshot": {"help": "the snapshot folder"},
    "report_folder": {"help": "the folder of JSON reports"},
    "arrivals": {"help": "the folder in which Parquet files arrive"},
    "checkpoint": {
        "help": "a shared folder for the stream's progress; use the same one to restart"
    },
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "hop": {
        "choices": ("source-lake", "lake-warehouse", "source-warehouse"),
        "help": "the stores to compare",
    },
    "--tables": {"nargs": "+", "help": "only these tables"},
    "--exclude": {"nargs": "+", "default": (), "help": "not these tables"},
    "--start-after": {"help": "skip the tables up to and including this one"},
    "--resume-from": {"help": "restart at this table"},
    "--source-schema": {
        "help": "size new tables by this source schema's declared types"
    },
    "--lake-only": {"action": "store_true", "help": "stop before the warehouse"},
    "--no-create": {
        "action": "store_true",
        "help": "do not create absent warehouse tables",
    },
    "--no-splits": {
        "action": "store_true",
        "help": "read the source in a single request",
    },
    "--balance-splits": {
        "action": "store_true",
        "help": "cut splits of equal rows instead of equal width",
    },
    "--split-column": {
        "help": "a number, date or timestamp column to split by, instead of the first integer column"
    },
    "--attempts": {
        "type": int,
        "default": MigrationOptions.attempts,
        "help": "tries per table (%(default)s)",
    },
    "--retry-pause": {
        "type": float,
        "default": MigrationOptions.retry_pause,
        "help": "seconds before the second try, growing with each further one (%(default)s)",
    },
    "--keys": {
        "nargs": "+",
        "type": str.lower,
        "help": "the key columns; without them, whole rows are counted",
    },
    "--interval": {
        "help": "keep running, with batches this far apart ('1 minute'); otherwise take what has arrived"
    },
    "--max-splits": {
        "type": int,
        "default": MAX_SPLITS,
        "help": "the most readers per table (%(default)s)",
    },
    "--bounds": {
        "nargs": 2,
        "type": int,
        "metavar": ("LOW", "HIGH"),
        "help": "the split column's bounds, so that the source need not work them out",
    },
    "--splits": {
        "type": int,
        "default": SplitPlan.num_splits,
        "help": "the splits between --bounds (%(default)s)",
    },
    "--allow-moving-source": {
        "action": "store_true",
        "help": "accept an extract of a table whose count changes",
    },
    "--file-bytes": {
        "type": int,
        "default": FILE_BYTES,
        "help": "the file size to aim at (%(default)s)",
    },
    "--change-columns": {
        "nargs": 2,
        "default": (),
        "metavar": ("CREATED", "UPDATED"),
        "help": "the columns that tell when a row changed (created_at updated_at)",
    },
    "--tables-at-once": {
        "type": int,
        "default": MAX_CONCURRENT_TABLES,
        "help": "tables in parallel (%(default)s)",
    },
    "--batch-size": {"type": int, "help": "rows per database batch"},
    "--writers": {"type": int, "help": "the most writers per table at a time"},
    "--truncate": {"action": "store_true", "help": "empty the table and load it again"},
    "--row-limit": {
        "type": int,
        "default": RETRY_ROW_LIMIT,
        "help": "only list larger tables (%(default)s)",
    },
    "--max-rounds": {"type": int, "help": "stop after this many"},
    "--stamp": {"help": "the load's migrated_at, instead of the latest"},
    "--report-folder": {
        "help": "the folder in which the jobs' results are kept as JSON"
    },
    "--job": {
        "type": int,
        "help": "list this job's tables instead of summing up all jobs",
    },
    "--show-matches": {
        "action": "store_true",
        "help": "list the tables that agree too",
    },
    "--approximate": {
        "action": "store_true",
        "help": "take the databases' own statistics instead of counting",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; otherwise all its rows are printed"
    },
}
