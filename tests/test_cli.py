"""Tests for the command-line interface."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from duewatch import catalog, cli
from duewatch.plans.report import get_report_outputs
from duewatch.sources.outputs import read_latest
from tests import worked_example as example
from tests.building import append_table_file, make_df, write_tables
from tests.comparing import collect_sorted_rows
from tests.spreadsheets import make_contact_sheet, make_portfolio_sheet, sheet


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        cli.main(
            [
                *map(str, args),
                "--output",
                str(tmp_path / "out"),
                "--run-date",
                "2025-07-15",
            ]
        )

    return run_command


def test_daily_job_runs_with_only_workbook_and_jdbc_sources(
    spark, tmp_path, run, database_url, caplog
):
    tables = example.TABLES
    workbooks = {
        "drops/portfolio/today": make_portfolio_sheet(*tables["portfolio"]),
        "drops/contacts/unheaded": sheet([1]),
        "drops/contacts/log": make_contact_sheet(*tables["contacts"]),
        "drops/revesta/list": sheet(["Cedula"], [1]),
        "drops/acr/list": sheet(["ASO_IDENTIFICACION"], [2]),
        "drops/profile/all": sheet(
            ["strIdentificacion", "strAgrupacionPerfil"],
            *(row[:2] for row in tables["profiles"]),
        ),
        "ledger": make_portfolio_sheet(*tables["ledger"]),
        "cut_calendar": sheet(["Dia_Corte", "Caida"], *tables["cut_calendar"]),
        "segment_risk": sheet(
            ["Segmentacion", "Riesgo"], *(row[:2] for row in tables["segment_risk"])
        ),
        "response_map": sheet(
            ["RESPUESTA", "Prioridad", "Contacto", "Contacto Directo", "Efectivo"],
            *tables["response_map"],
        ),
    }
    for name, content in workbooks.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    enrolment_df = make_df(
        spark, "ID string, JOINED timestamp_ntz", tables["enrolment"]
    )
    enrolment_df.write.jdbc(database_url, "MEMBERS")
    db_config_path = tmp_path / "database.json"
    db_config_path.write_text(
        json.dumps(
            {"url": database_url, "table": "MEMBERS", "columns": ["ID", "JOINED"]}
        )
    )

    location_args = [
        f"--location={name}={tmp_path}/{name}.xlsx"
        for name in workbooks
        if "/" not in name
    ]
    run(
        "daily",
        "--tables",
        tmp_path,
        "--drop-folders",
        tmp_path / "drops/*",
        "--database",
        db_config_path,
        "--export",
        *location_args,
    )

    report_df = get_report_outputs(spark, str(tmp_path / "out")).latest()
    assert collect_sorted_rows(
        report_df, *example.CHECKED_COLUMNS
    ) == example.report_rows(example.EXPECTED_CALENDAR_MODE)
    assert list(tmp_path.glob("out/export/report-15-07-2025/*/*.csv"))
    assert "lacks 1 rejected deliveries" in caplog.text


def test_incremental_run_reads_only_new_contact_files(spark, tmp_path, run):
    contact_rows = example.TABLES["contacts"]
    write_tables(tmp_path, **example.TABLES | {"contacts": []})
    append_table_file(tmp_path, "contacts", contact_rows[:2])
    run("daily", "--tables", tmp_path, "--incremental")
    # Corrupt the processed file so that reading it again would fail.
    (tmp_path / "contacts.parquet" / "part-001.parquet").write_bytes(b"already read")
    append_table_file(tmp_path, "contacts", contact_rows[2:])
    run("daily", "--tables", tmp_path, "--incremental")

    report_df = get_report_outputs(spark, str(tmp_path / "out")).latest()
    assert collect_sorted_rows(
        report_df, *example.CHECKED_COLUMNS
    ) == example.report_rows(example.EXPECTED_CALENDAR_MODE)


@pytest.mark.usefixtures("run")
def test_replaced_command_lists_only_superseded_reports(tmp_path, capsys):
    partition = "report/report_date=2025-07-15"
    superseded = ["export/report-15-07-2025/edition=1", f"{partition}/edition=1"]
    in_use = [
        "export/report-15-07-2025/edition=2",
        f"{partition}/edition=2",
        "ledger/edition=1",
        "ledger/edition=2",
    ]
    for edition in superseded + in_use:
        (tmp_path / edition).mkdir(parents=True)
        (tmp_path / edition / "_SUCCESS").touch()
    for uncommitted in (
        f"{partition}/edition=3",
        "report/report_date=2025-07-16/edition=1",
    ):
        (tmp_path / uncommitted).mkdir(parents=True)
    cli.main(["replaced", "--output", str(tmp_path)])
    assert capsys.readouterr().out.split() == [
        f"file:{tmp_path}/{edition}" for edition in superseded
    ]


def test_missing_table_error_includes_table_name(tmp_path, run, capsys):
    with pytest.raises(SystemExit):
        run("daily", "--tables", tmp_path)
    assert f"no portfolio table at {tmp_path}" in capsys.readouterr().err


def test_run_command_applies_settings_file_and_writes_output(
    spark, awkward_tables, tmp_path, run
):
    (tmp_path / "policy.json").write_text('{"age_cap": 2}')
    run(
        "run",
        "capped_ages",
        "--tables",
        awkward_tables,
        "--settings",
        tmp_path / "policy.json",
    )
    output_df = read_latest(spark, f"{tmp_path}/out/capped_ages")
    assert collect_sorted_rows(output_df.selectExpr("max(age_capped)")) == [(2,)]


def test_follow_command_processes_available_data(awkward_tables, run, capsys):
    run("follow", "promise_follow_up", "--tables", awkward_tables, "--show", 1)
    assert "followed_up_on" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("policy", "message"),
    [
        ('{"lo_amount": 1}', "unknown settings: lo_amount"),
        ('{"low_amount": 1e9}', "below high_amount"),
        ('{"statuses": "Inactivo"}', 'statuses must look like ["Activo Normal"'),
        ("{", "cannot read"),
    ],
)
def test_rejects_invalid_settings(tmp_path, run, capsys, policy, message):
    (tmp_path / "policy.json").write_text(policy)
    with pytest.raises(SystemExit):
        run("daily", "--tables", tmp_path, "--settings", tmp_path / "policy.json")
    assert message in capsys.readouterr().err


def test_list_command_prints_job_descriptions(capsys):
    cli.main(["list"])
    assert "Run the whole daily job" in capsys.readouterr().out


def test_all_jobs_are_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in catalog.jobs() if f"`{name}`" not in job_docs] == []
