"""Test the command-line interface and its settings file."""

from datetime import date
from decimal import Decimal

import pytest

from stockproof import AuditConfig, Store, VersionHistory
from stockproof.catalog import discover_queries
from stockproof.cli import EXIT_BAD_INPUT, main
from stockproof.settings import read_settings
from tests.edge_ledger import EDGE_TABLES
from tests.support import rows, values, write_rows


def test_nightly_audit_supports_derived_line_index_and_resume(spark, tmp_path, capsys):
    for name in EDGE_TABLES.keys() - {"line_index"}:
        write_rows(tmp_path / f"{name}.parquet", name, EDGE_TABLES[name])
    options = [
        "--as-of",
        "2024-01-30",
        "--derive-line-index",
        "--resume",
        "--explain",
        "--history",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "nightly",
                "--source",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Physical Plan" in stdout and "15 findings and 2 notes" in stdout
    restored_df = VersionHistory(Store(spark, str(tmp_path))).restore(
        "movements", date(2024, 1, 30)
    )
    assert restored_df.count() == len(EDGE_TABLES["movements"])


def test_exits_with_error_when_tables_are_missing(spark, tmp_path, capsys):
    assert (
        main(["nightly", "--source", str(tmp_path), "--output", str(tmp_path / "out")])
        == EXIT_BAD_INPUT
    )
    assert "table movements is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_options_override_settings_file(spark, edge_folder, tmp_path):
    (tmp_path / "audit.toml").write_text("[audit]\nmin_lot_id = 99\nmoney_scale = 0\n")
    options = [
        "--settings",
        str(tmp_path / "audit.toml"),
        "--min-lot-id",
        "0",
        "--output",
        str(tmp_path),
    ]
    assert main(["query", "lot_value_drift", "--source", edge_folder, *options]) == 0
    assert values(
        Store(spark, str(tmp_path / "results")).read("lot_value_drift"), "lot_id"
    ) == [2, 6]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_password_is_read_from_environment_and_hidden_in_repr(tmp_path, monkeypatch):
    # The JDBC URL and password are dummy test values.
    monkeypatch.setenv("LEDGER_PASSWORD", "not-a-real-password")
    path = tmp_path / "audit.toml"
    path.write_text(
        "[audit]\nas_of = 2024-01-30\nprice_tolerance = 0.1\n"
        '[database]\nurl = "jdbc:x"\npassword_variable = "LEDGER_PASSWORD"\n'
    )
    settings = read_settings(path)
    assert settings.database.options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(settings)
    assert AuditConfig(**settings.audit).price_tolerance == Decimal("0.1")


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "audit.toml").write_text("[audit]\nday_back = 5\n")
    with pytest.raises(ValueError, match="day_back"):
        read_settings(tmp_path / "audit.toml")
