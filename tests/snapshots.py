"""Two small test snapshots: one empty and one with edge-case values. All data is synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.sources.snapshot import COLUMNS

# This local time does not exist in the test session's time zone: it is skipped when DST begins.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 999_999)
LARGE_BIGINT = 2**62 + 1
FIRST_LOAD = {"migrated_at": "2025-05-01T00:00:00", "source_schema": "erp"}
SECOND_LOAD = {"migrated_at": "2025-05-01T00:00:00.500000", "source_schema": "erp"}

# Additional tables that the jobs only ever load in full.
PLAIN_TABLE_SCHEMAS = dict.fromkeys(
    ("customer", "events", "lineitem", "nation", "part", "region", "supplier"),
    "Id bigint, `Full Name` string",
)


def write_snapshot(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every snapshot table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in (COLUMNS | PLAIN_TABLE_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with extreme keys, NaN, null vs. empty strings, duplicates, name collisions, cycles and ties."""
    plain_tables = dict.fromkeys(
        PLAIN_TABLE_SCHEMAS, [{}, {}, {"Id": LARGE_BIGINT, "Full Name": ""}]
    )
    return {
        **_make_ledger_tables(),
        **_make_activity_tables(),
        "src_papers": _make_paper_records(),
        **_make_catalog_tables(),
        "run_results": _make_run_results(),
        **plain_tables,
    }


def make_records(table: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the column names of the given snapshot table."""
    column_names = StructType.fromDDL(COLUMNS[table]).names
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def _make_ledger_tables() -> dict[str, list[dict]]:
    def build_ledger_record(entry_no: int, **overrides: object) -> dict:
        return {
            "entry_no": entry_no,
            "line_no": 1,
            "created_at": DST_GAP_TIMESTAMP,
            **overrides,
        }

    max_amount = Decimal("999999999999999.9999")
    update_time = DST_GAP_TIMESTAMP + timedelta(days=30)
    matching_rows = [
        build_ledger_record(
            -257, fx_rate=float("nan"), narration="", posting_date=date(1900, 1, 1)
        ),
        build_ledger_record(
            0,
            fx_rate=float("inf"),
            voucher_no="v",
            posting_date=date(2025, 1, 2),
            amount=max_amount,
        ),
        build_ledger_record(
            64,
            voucher_no="V ",
            account_code="a",
            posting_date=date(2025, 1, 3),
            amount=max_amount,
        ),
        build_ledger_record(
            LARGE_BIGINT + 2,
            branch_no=127,
            narration="é" * 225,
            created_at=datetime(1969, 12, 31, 23, 59, 59, 500_000),
        ),
    ]
    source_rows = [
        *matching_rows,
        build_ledger_record(
            -LARGE_BIGINT,
            voucher_no="V",
            branch_no=128,
            narration="é" * 225 + " ",
            updated_at=update_time,
        ),
        build_ledger_record(
            -1, voucher_no="V", account_code="a ", amount=max_amount, branch_no=-129
        ),
        build_ledger_record(
            1, narration="", currency=None, posting_date=date(2025, 1, 4)
        ),
        build_ledger_record(2, voucher_no="moved", posting_date=date(2025, 1, 5)),
        build_ledger_record(3, narration="edited\r\nagain", updated_at=update_time),
        *(
            build_ledger_record(key, line_no=2, posting_date=date(9999, 12, 31))
            for key in (62, 63, 65, 200, 400, LARGE_BIGINT, LARGE_BIGINT + 1)
        ),
    ]
    warehouse_rows = [
        *({**row, **FIRST_LOAD} for row in matching_rows),
        *[{**matching_rows[1], **FIRST_LOAD}] * 2,
        matching_rows[2],
        build_ledger_record(
            1, narration=None, currency="", posting_date=date(2025, 1, 4), **FIRST_LOAD
        ),
        build_ledger_record(
            2, account_code="moved", posting_date=date(2025, 1, 5), **SECOND_LOAD
        ),
        build_ledger_record(3, narration="first", fx_rate=float("nan"), **SECOND_LOAD),
        build_ledger_record(3, narration="first", fx_rate=1e308, **SECOND_LOAD),
        build_ledger_record(
            3, narration="\U0001f4e6", updated_at=update_time, **FIRST_LOAD
        ),
        build_ledger_record(3, narration="～", updated_at=update_time, **FIRST_LOAD),
        build_ledger_record(300, posting_date=date(2052, 1, 1), amount=-max_amount),
    ]
    return {"src_ledger": source_rows, "wh_ledger": warehouse_rows}


def _make_activity_tables() -> dict[str, list[dict]]:
    null_row: dict = {}
    login = {
        "user_name": "ann",
        "log_id": 7,
        "logged_time": DST_GAP_TIMESTAMP,
        "detail": "",
    }
    microsecond = timedelta(microseconds=1)
    month_boundaries = [
        datetime(2025, 3, 1) - microsecond,
        datetime(2025, 3, 1),
        datetime(2025, 4, 1) - microsecond,
    ]
    source_rows = [
        *[null_row] * 3,
        *[login] * 3,
        {**login, "detail": None},
        {
            "user_name": "ann ",
            "log_id": -LARGE_BIGINT,
            "detail": " it's\n\t\U0001f4e6 ",
        },
        {
            "user_name": "ANN",
            "log_id": LARGE_BIGINT,
            "logged_time": datetime(2025, 4, 1),
        },
        *({"log_id": 8, "logged_time": timestamp} for timestamp in month_boundaries),
    ]
    warehouse_rows = [
        {**login, **FIRST_LOAD},
        {**login, **SECOND_LOAD},
        *(
            {"log_id": 9, "entry_no": entry_no, **FIRST_LOAD}
            for entry_no in (0, 62, 62, 999)
        ),
        *[{"log_id": 8, "logged_time": month_boundaries[0]}] * 2,
    ]
    return {"src_activity": source_rows, "wh_activity": warehouse_rows}


def _make_paper_records() -> list[dict]:
    return [
        {
            "paper_guid": "a",
            "title": "\U0001f4e6" * 73,
            "body_text": "x" * 65_536,
            "thumbnail": b"\x00\xff",
        },
        {
            "paper_guid": "",
            "title": "",
            "thumbnail": b"",
            "weight_kg": float("nan"),
            "filed_on": DST_GAP_TIMESTAMP,
        },
    ]


def _make_catalog_tables() -> dict[str, list[dict]]:
    table_names = [
        "Branch",
        "BRANCH",
        "Carrier",
        "Écluse",
        "a.b c",
        "tick`",
        "Cycle1",
        "Cycle2",
        "Cycle3",
        "Tail",
        "Bare",
    ]
    tables = [
        (LARGE_BIGINT + index, "dbo", name, "BASE TABLE")
        for index, name in enumerate(table_names)
    ]
    tables += [(-1, "DBO", "Branch", "BASE TABLE"), (0, "dbo", "Seen", "VIEW")]
    row_counts = [0, 1000, 1001, 9_999, 10_000, 500_000, 9_999_999, 25_000_000, 10**15]
    partitions = [
        (index, LARGE_BIGINT + index, index % 2, 1, row_count)
        for index, row_count in enumerate(row_counts)
    ]
    partitions += [
        (20, LARGE_BIGINT, 2, 1, 5),
        (21, LARGE_BIGINT + 1, 1, 2, 0),
        (22, 0, 1, 1, 5),
        (23, 77, 0, 1, 5),
        (24, -1, 0, 1, 0),
    ]

    type_length_pairs = itertools.product(
        ["char", "NVARCHAR", "varbinary", "decimal", "tinyint", "xml", "geography"],
        [None, -1, 0, 10, 251, 2**31 - 1],
    )
    columns = [
        (
            "dbo",
            "Carrier",
            f"c{position}",
            position,
            data_type,
            length,
            length and 18,
            None,
            "YES",
        )
        for position, (data_type, length) in enumerate(type_length_pairs, 1)
    ]
    column_definitions = [
        ("Due", "date"),
        ("LastUpdated", "DATETIME2"),
        ("Id", "INT"),
        ("ID", "bigint"),
        ("CreatedAt", "datetime"),
        ("Migrated_At", "varchar"),
        ("MIGRATED_AT", "time"),
        ("100% `É`", "money"),
    ]
    columns += [
        (
            "dbo",
            table,
            name,
            position,
            data_type,
            None,
            None,
            None,
            "NO" if position % 2 else "yes",
        )
        for table in ("Branch", "Écluse", "tick`", "Seen")
        for position, (name, data_type) in enumerate(column_definitions, 1)
    ]

    foreign_keys = [
        ("Cycle1", "Cycle2"),
        ("Cycle2", "Cycle3"),
        ("Cycle3", "Cycle1"),
        ("Cycle3", "Carrier"),
        ("Tail", "Cycle1"),
        ("Carrier", "Branch"),
        ("Carrier", "Branch"),
        ("Carrier", "BRANCH"),
        ("Écluse", "Carrier"),
        ("Écluse", "Branch"),
        ("Branch", "Branch"),
        ("Bare", "Seen"),
        ("Bare", "ghost"),
    ]
    keys = [
        ("dbo", child, f"FK_{index}", "Id", 1, "dbo", parent)
        for index, (child, parent) in enumerate(foreign_keys)
    ]
    keys += [
        ("dbo", "Branch", name, "ID", 1, None, None)
        for name in ("PK", "PK\n", "PK_Branch", "pk_Branch")
    ]
    keys += [
        ("dbo", "Branch", "PK_Branch", "Due", 10, None, None),
        ("dbo", "Branch", "PK_Branch", "Id", 2, None, None),
    ]

    return {
        "cat_tables": make_records("cat_tables", *tables),
        "cat_columns": make_records("cat_columns", *columns),
        "cat_keys": make_records("cat_keys", *((*key, None) for key in keys)),
        "cat_partitions": make_records("cat_partitions", *partitions),
        "lake_tables": make_records(
            "lake_tables",
            (
                "dbo_glue",
                "branch",
                0,
                ["id", None, "due", "id", "Gone", "createdat", "migrated_at"],
            ),
            ("dbo_glue", "carrier", 1001, []),
            ("dbo_glue", "Carrier", 100_000, None),
            ("dbo_glue", "écluse", 200_000, None),
            ("dbo_glue", "a.b c", None, None),
            ("dbo_glue", "tick`", 200_001, ["due"]),
            ("dbo_glue", "invoicehead", 1_000_000, None),
            ("dbo", "branch", 1_000_001, None),
        ),
        "wh_tables": make_records(
            "wh_tables",
            ("dbo", "branch", 0),
            ("DBO", "branch", 5),
            ("dbo", "Carrier", 1001),
            ("dbo", "carrier", None),
            ("dbo", "ÉCLUSE", 0),
            ("dbo", "tick`", 0),
            ("dbo", "InvoiceHead", 2_000_000),
            ("Other", "Left", None),
        ),
        "wh_columns": make_records(
            "wh_columns",
            *(
                ("DBO", "branch", name, position)
                for position, name in enumerate(
                    ["Old`Key", "ID", "Gone", "migrated_at"], 1
                )
            ),
            *(
                ("dbo", name, "x", 2)
                for name in ("Carrier", "carrier", "ÉCLUSE", "tick`", "InvoiceHead")
            ),
        ),
    }


def _make_run_results() -> list[dict]:
    def offset_time(seconds: float) -> datetime:
        return DST_GAP_TIMESTAMP + timedelta(seconds=seconds)

    june_start = datetime(2025, 6, 1)
    long_error = 'Timeout "x"\r\n \\' + "\U0001f4e6" * 300
    return make_records(
        "run_results",
        *[
            (
                1,
                "dbo",
                "Branch",
                False,
                "success",
                2,
                long_error,
                10,
                4,
                offset_time(0),
                offset_time(10),
            )
        ]
        * 2,
        (
            2,
            "dbo",
            "Branch",
            False,
            "failed",
            3,
            None,
            None,
            None,
            offset_time(0),
            offset_time(-1),
        ),
        (
            2,
            "dbo",
            "BRANCH",
            True,
            "failed",
            1,
            "Timeout, then OutOfMemoryError",
            5,
            None,
            offset_time(10),
            offset_time(90_000),
        ),
        (
            -LARGE_BIGINT,
            "dbo",
            "Carrier",
            True,
            "success",
            1,
            "",
            None,
            3,
            offset_time(10),
            offset_time(10.000001),
        ),
        (
            LARGE_BIGINT,
            "dbo",
            "Écluse",
            False,
            "pending",
            1,
            "timeout",
            1,
            50,
            offset_time(86_400),
            None,
        ),
        (
            3,
            "gone",
            "Table",
            False,
            "success",
            1,
            None,
            100_000,
            2,
            offset_time(86_400),
            offset_time(86_401),
        ),
        (
            4,
            "DBO",
            "Branch",
            False,
            "success",
            1,
            None,
            0,
            1,
            june_start,
            june_start + timedelta(seconds=3),
        ),
        (4, "DBO", "Zero", False, "success", 1, None, 7, 1, june_start, june_start),
    )
