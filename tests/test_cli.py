"""End-to-end CLI tests using a small migration."""

from __future__ import annotations

import uuid
from datetime import date, datetime

import pytest

from tableferry.cli import main
from tableferry.config import open_stores
from tableferry.errors import RequestError
from tests.support import create_df, get_sample_path


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner configured with a single-table source folder and an empty lake and warehouse."""
    rows = [
        (key, date(2025, 1, key), datetime(2025, 1, key), None) for key in range(1, 4)
    ]
    schema_ddl = (
        "Id bigint, Day date, Created_At timestamp_ntz, Updated_At timestamp_ntz"
    )
    create_df(spark, schema_ddl, rows).write.parquet(
        str(tmp_path / "source" / "Lines.parquet")
    )
    sections = [
        'lake_suffix = "_Raw"',
        f'[source]\nkind = "folder"\nfolder = "{tmp_path}/source"',
    ]
    sections += [
        f'[{role}]\nkind = "catalog"\nroot = "{tmp_path}/{role}"\nprefix = "cli_{uuid.uuid4().hex}_"'
        for role in ("lake", "warehouse")
    ]
    config_path = tmp_path / "stores.toml"
    config_path.write_text("\n".join(sections))
    return lambda command: main(["--config", str(config_path), *command.split()])


def test_exit_codes_reflect_store_state(run, tmp_path, capsys):
    for command, expected_code in [
        ("reconcile source-lake erp Finance", 1),
        (f"missing-tables erp Finance --output {tmp_path}/missing", 0),
        ("migrate-missing erp Finance", 0),
        ("reconcile source-lake erp Finance", 0),
        ("resume-by-rounds Finance Lines Id --max-rounds 1", 0),
        ("validate erp Lines Finance", 1),
        ("resume-by-key Finance Lines Id", 0),
        ("validate erp Lines Finance", 0),
        ("load-schema Finance --tables LINES", 0),
        ("reconcile lake-warehouse erp Finance", 1),
        ("recover Finance Lines Id", 1),
        ("diff Finance Lines --keys Id", 1),
        ("dedupe Finance Lines Id", 0),
        ("diff Finance Lines", 0),
        ("dedupe Finance Lines Ghost", 2),
        ("validate erp Ghost Finance", 2),
        (f"history {tmp_path}/reports", 2),
        ("reconcile source-warehouse erp Finance --show-matches", 0),
        (f"migrate-schema erp Finance --report-folder {tmp_path}/reports", 0),
        ("migrate-schema erp Finance --resume-from Ghost", 2),
        ("migrate-table erp Ghost Finance", 1),
        (f"history {tmp_path}/reports", 0),
        (f"follow {tmp_path}/reports erp Ops Progress {tmp_path}/following", 0),
        ("unused-folders Finance", 0),
    ]:
        assert run(command) == expected_code, command
    stdout = capsys.readouterr().out
    assert "total_tables" in stdout
    assert "100\tLines\tsuccess" in stdout
    assert stdout.count(f"{tmp_path}/lake/finance_raw/lines/ferry_load=") == 1


def test_incoming_files_are_ingested_once(run, tmp_path):
    ingest_command = (
        f"ingest erp Lines Finance {tmp_path}/source/Lines.parquet {tmp_path}/ingesting"
    )
    assert [
        run(step)
        for step in (
            ingest_command,
            ingest_command,
            "reconcile source-lake erp Finance",
        )
    ] == [0, 0, 0]


def test_each_load_command_repopulates_table_after_rollback(run):
    for command in [
        "migrate-table erp Lines Finance --split-column Id --bounds 1 2 --splits 2",
        "retry-failed Finance",
        "append Finance Lines",
        "reload Finance Lines --batch-size 10 --writers 3",
        "resume-by-key Finance Lines Id Day",
        "resume-keyless Finance Lines",
        "upsert erp Lines Finance Id",
        "mirror erp Lines Finance Id",
        "reload-days Finance Lines Day",
        "follow-columns erp Lines Finance Id",
    ]:
        steps = [
            command,
            "validate erp Lines Finance",
            "rollback Finance Lines",
            "validate erp Lines Finance",
        ]
        assert [run(step) for step in steps] == [0, 0, 0, 1], command


def test_query_writes_all_rows(spark, tmp_path):
    assert (
        main(
            [
                "query",
                "map_column_types",
                get_sample_path("sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    catalog_columns_df = spark.read.parquet(
        f"{get_sample_path('sf0.001')}/cat_columns.parquet"
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() == catalog_columns_df.count()
    )


def test_query_prints_all_rows(spark, capsys):
    assert main(["query", "map_column_types", get_sample_path("sf0.001")]) == 0
    catalog_columns_df = spark.read.parquet(
        f"{get_sample_path('sf0.001')}/cat_columns.parquet"
    )
    assert len(capsys.readouterr().out.splitlines()) == 1 + catalog_columns_df.count()


def test_password_is_read_from_configured_env_var(spark, monkeypatch):
    # The URL and credentials are dummy test values.
    config = {
        "warehouse": {
            "kind": "olap",
            "url": "jdbc:mysql://db.invalid",
            "password_variable": "MADE_UP_PASSWORD",
        }
    }
    with pytest.raises(RequestError, match="MADE_UP_PASSWORD"):
        open_stores(spark, config)
    monkeypatch.setenv("MADE_UP_PASSWORD", "hush")
    assert open_stores(spark, config).warehouse.options["password"] == "hush"


@pytest.mark.parametrize(
    "config",
    [
        {"lake": {"kind": "folder", "folder": "x"}},
        {"lake": {"kind": "catalog"}},
        {"lake": {"root": "x"}},
        # The URL and password are dummy test values.
        {
            "source": {
                "kind": "jdbc",
                "url": "jdbc:mysql://db.invalid",
                "password": "hush",
            }
        },
        {"source": {"kind": "jdbc", "url": "jdbc:mysql://db.invalid", "fetchsize": 10}},
    ],
)
def test_invalid_config_is_rejected(spark, config):
    with pytest.raises(RequestError):
        open_stores(spark, config)


def test_missing_config_file_exits_with_usage_error(tmp_path):
    assert (
        main(["--config", str(tmp_path / "absent.toml"), "unused-folders", "Finance"])
        == 2
    )
