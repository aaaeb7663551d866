"""End-to-end tests for the daily job: output rows, settings, reruns and failure recovery."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duewatch import DateMode, Settings, schemas
from duewatch.operators.columns import SchemaError
from duewatch.plans import backfill, report
from duewatch.plans.ledger import LedgerTable
from duewatch.plans.report import ReportInputs
from duewatch.sources import outputs
from duewatch.sources.tables import Tables
from tests import worked_example as example
from tests.awkward import generate_edge_case_rows
from tests.building import TODAY, account, attempt, newly_delinquent, write_tables
from tests.by_hand import july
from tests.comparing import sort_rows, collect_sorted_rows

SETTINGS = Settings(run_date=TODAY)


@pytest.fixture(scope="module")
def example_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **example.TABLES)


def build(spark, tables_dir, settings=SETTINGS):
    return report.build_report(
        report.load_current_inputs(Tables(spark, tables_dir), settings), settings
    )


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (report.daily_report, example.EXPECTED_CALENDAR_MODE),
        (report.daily_report_text_dates, example.EXPECTED_TEXT_MODE),
    ],
)
def test_report_matches_worked_example(spark, example_tables, job, expected):
    result = job(spark, example_tables)
    assert len(result.columns) == 54
    assert result.schema == schemas.REPORT
    assert collect_sorted_rows(result, *example.CHECKED_COLUMNS) == example.report_rows(
        expected
    )


def test_restart_between_ledger_and_report_writes_is_idempotent(
    spark, example_tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report, "build_report", stop)
        report.daily_report(spark, example_tables, SETTINGS, str(tmp_path))
    ledger = LedgerTable(
        spark, str(tmp_path), Tables(spark, example_tables).read("ledger")
    )
    unassigned = [(3, "MORA 0 CR", None), (4, "MORA 0 CR", 0)]
    assert (
        collect_sorted_rows(ledger.rows(), "member_id", "campaign", "age_initial")
        == unassigned
    )

    result = report.daily_report(spark, example_tables, SETTINGS, str(tmp_path))
    assert collect_sorted_rows(result, *example.CHECKED_COLUMNS) == example.report_rows(
        example.EXPECTED_CALENDAR_MODE
    )
    assert (
        collect_sorted_rows(ledger.rows(), "member_id", "campaign", "age_initial")
        == unassigned
    )


def test_rerun_overwrites_only_its_report_date(spark, example_tables, tmp_path):
    tomorrow = date(2025, 7, 16)
    for settings in (
        Settings(tomorrow),
        SETTINGS,
        Settings(TODAY, report_campaigns=("REG CALI",)),
    ):
        report.daily_report(spark, example_tables, settings, str(tmp_path))
    published = report.get_report_outputs(spark, str(tmp_path)).latest()
    assert collect_sorted_rows(published.groupBy("report_date").count()) == [
        (TODAY, 2),
        (tomorrow, 5),
    ]


def test_report_applies_policy_from_settings(spark, example_tables):
    policy = {
        "statuses": ["Retirado"],
        "one_bill_assignee": "O'Hara",
        "low_amount": 1,
        "high_amount": 150000,
    }
    result = build(spark, example_tables, Settings.from_mapping(TODAY, policy))
    expected = [
        (3, "O'Hara", "Monto Alto"),
        (4, "assignee_2", "Monto Medio"),
        (7, None, None),
    ]
    assert (
        collect_sorted_rows(result, "member_id", "assignee", "amount_band") == expected
    )


def test_rows_are_deduplicated_before_profile_join_fans_out(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        portfolio=[account(7, cut_text="5"), account(7, cut_text="5"), account(8)],
        cut_calendar=[(5, 6), (5, 6)],
        segment_risk=[(None, None, TODAY), (None, "Riesgo bajo", TODAY)],
        contacts=[
            attempt("7"),
            attempt("007", response=""),
            attempt("8", response="A"),
            attempt("08", response="B"),
        ],
        profiles=[("7", "P", TODAY), ("7.0", "P", TODAY), ("7", "P", TODAY)],
    )
    expected = [*[(7, "SIN_GESTION", "P")] * 3, (8, "A", None), (8, "B", None)]
    assert (
        collect_sorted_rows(
            build(spark, tables_dir), "member_id", "response", "profile_group"
        )
        == expected
    )


def test_input_duplicates_are_ignored_except_in_profiles_and_response_map(
    spark, tmp_path
):
    rows = generate_edge_case_rows(seed=4)
    copies = {"profiles": 1, "response_map": 1}
    duplicated_rows = {
        name: table[::-1] * copies.get(name, 2) for name, table in rows.items()
    }
    baseline_df = build(spark, write_tables(tmp_path / "once", **rows))
    result_df = build(spark, write_tables(tmp_path / "twice", **duplicated_rows))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(baseline_df)


def test_id_joins_are_null_safe_unless_disabled(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        portfolio=[account(None)],
        contacts=[attempt("SIN DATO", response="A")],
        list_acr=[(None, TODAY)],
        enrolment=[("?", datetime(2025, 6, 1))],
        profiles=[("", "P", TODAY)],
    )
    columns = ("response", "in_acr", "tenure_months", "profile_group")
    assert collect_sorted_rows(build(spark, tables_dir), *columns) == [
        ("A", "SI", 1, "P")
    ]
    strict_df = build(spark, tables_dir, Settings(TODAY, match_null_ids=False))
    assert collect_sorted_rows(strict_df, *columns) == [
        ("SIN_GESTION", "NO", None, None)
    ]


def test_extra_calendar_columns_pass_through(spark, example_tables):
    inputs = report.load_current_inputs(Tables(spark, example_tables), SETTINGS)
    inputs = replace(
        inputs,
        cut_calendar=inputs.cut_calendar.selectExpr("*", "cut_day * 2 AS `grace days`"),
    )
    result = report.build_report(inputs, SETTINGS)
    assert result.columns[25:28] == ["cut_day", "grace days", "cut_passed"]
    assert collect_sorted_rows(result.filter("member_id = 1"), "grace days") == [(10,)]


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: df.drop("zone"), "portfolio has no column zone"),
        (
            lambda df: df.withColumn("age_today", F.lit("1")),
            "age_today is string, expected int",
        ),
    ],
)
def test_invalid_schema_raises(spark, example_tables, tmp_path, spoil, message):
    location = str(tmp_path / "spoilt")
    spoil(Tables(spark, example_tables).read("portfolio")).write.parquet(location)
    with pytest.raises(SchemaError, match=message):
        ReportInputs.from_tables(Tables(spark, example_tables, {"portfolio": location}))


@pytest.mark.parametrize("mode", DateMode)
def test_backfill_matches_point_in_time_daily_runs(spark, tmp_path, mode):
    days = [date(2025, 5, 20), date(2025, 6, 30), TODAY]
    rows = generate_edge_case_rows(seed=5)
    rows["portfolio"] = [
        row for row in rows["portfolio"] if row["snapshot_date"] in days
    ]
    inputs = ReportInputs.from_tables(Tables(spark, write_tables(tmp_path, **rows)))

    for day in days:
        snapshots_as_of = {
            name: getattr(inputs, name).filter(f"snapshot_date <= '{day}'")
            for name in ("portfolio", *report.DELIVERED_LOOKUPS)
        }
        contacts_as_of = inputs.contacts.filter(f"date(logged_at) <= '{day}'")
        inputs_as_of = replace(
            inputs, contacts=contacts_as_of, **snapshots_as_of
        ).current()
        report.run_daily_job(inputs_as_of, f"{tmp_path}/daily", Settings(day, mode))

    backfilled = backfill.run_backfill(
        inputs, f"{tmp_path}/backfill", Settings(TODAY, mode)
    )
    assert collect_sorted_rows(backfilled) == collect_sorted_rows(
        report.get_report_outputs(spark, f"{tmp_path}/daily").latest()
    )


def test_backfill_resumes_with_missing_days(spark, tmp_path, monkeypatch):
    first, second, third = (date(2025, 7, day) for day in (1, 2, 3))
    snapshots = [
        account(9, status="Retirado", snapshot_date=first),
        newly_delinquent(1, snapshot_date=second),
        account(2, snapshot_date=third),
    ]
    contacts = [attempt("1", "01/07/2025", logged_at=datetime(2025, 7, 3))]
    inputs = ReportInputs.from_tables(
        Tables(spark, write_tables(tmp_path, portfolio=snapshots, contacts=contacts))
    )
    inputs_by_day = backfill.inputs_by_day
    batches = []

    def fail_on_second_batch(inputs, aggregates, days, settings):
        batches.append(days)
        return (
            stop()
            if len(batches) == 2
            else inputs_by_day(inputs, aggregates, days, settings)
        )

    monkeypatch.setattr(backfill, "inputs_by_day", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        backfill.run_backfill(inputs, str(tmp_path / "out"), SETTINGS, days_per_job=2)
    reports = backfill.run_backfill(
        inputs, str(tmp_path / "out"), SETTINGS, days_per_job=2
    )

    assert batches == [(first, second), (third,), (third,)]
    expected = [(second, 1, None), (third, 1, 1), (third, 2, None)]
    assert (
        collect_sorted_rows(reports, "report_date", "member_id", "contact_count")
        == expected
    )


def make_report_inputs(spark, tables_dir, snapshots):
    return ReportInputs.from_tables(
        Tables(spark, write_tables(tables_dir, portfolio=snapshots))
    )


def test_backfill_batches_reuse_aggregates_without_rereading_contact_log(
    spark, tmp_path, monkeypatch
):
    snapshots = [account(1, snapshot_date=july(day)) for day in (1, 2, 3)]
    contacts = [
        attempt("1", f"0{day}/07/2025", logged_at=datetime(2025, 7, day))
        for day in (1, 3, 4)
    ]
    tables = Tables(
        spark, write_tables(tmp_path, portfolio=snapshots, contacts=contacts)
    )
    input_files = []

    def build_and_record_input_files(inputs, settings):
        input_files.extend(
            inputs.contacts.inputFiles() + inputs.contact_summary.inputFiles()
        )
        return report.build_report(inputs, settings)

    monkeypatch.setattr(backfill, "build_report", build_and_record_input_files)
    inputs = ReportInputs.from_tables(tables)
    reports = backfill.run_backfill(inputs, f"{tmp_path}/out", SETTINGS, days_per_job=1)
    assert collect_sorted_rows(reports, "report_date", "contact_count") == [
        (july(1), 1),
        (july(2), 1),
        (july(3), 2),
    ]
    assert input_files and not any("contacts.parquet" in file for file in input_files)


def test_late_snapshot_updates_later_reports_after_failure_between_commit_markers(
    spark, tmp_path, monkeypatch
):
    on_time = [account(9, snapshot_date=july(day)) for day in (1, 3)]
    backfill.run_backfill(
        make_report_inputs(spark, tmp_path, on_time), f"{tmp_path}/out", SETTINGS
    )
    inputs = make_report_inputs(
        spark, tmp_path, [newly_delinquent(1, snapshot_date=july(2))]
    )
    create_marker = outputs.create_marker

    def create_marker_or_fail(spark, path):
        return (
            stop()
            if "07-03" in path and "_SUCCESS" in path
            else create_marker(spark, path)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "create_marker", create_marker_or_fail)
        backfill.run_backfill(inputs, f"{tmp_path}/out", SETTINGS)
    reports = backfill.run_backfill(inputs, f"{tmp_path}/out", SETTINGS)
    expected = [(july(1), 9), (july(2), 1), (july(3), 1), (july(3), 9)]
    assert collect_sorted_rows(reports, "report_date", "member_id") == expected


def test_backfill_after_daily_run_includes_cohort_from_missed_day(spark, tmp_path):
    snapshots = [
        newly_delinquent(1, snapshot_date=july(14)),
        newly_delinquent(1, age_today=2),
    ]
    snapshots += [
        account(member_id, snapshot_date=july(14)) for member_id in range(10, 60)
    ]
    inputs = make_report_inputs(spark, tmp_path, snapshots)
    report.run_daily_job(inputs.current(), f"{tmp_path}/out", SETTINGS)
    reports = backfill.run_backfill(inputs, f"{tmp_path}/out", SETTINGS)
    member_history = collect_sorted_rows(
        reports.filter("member_id = 1"), "report_date", "age_today"
    )
    assert member_history == [(july(14), 1), (TODAY, 1)]
    assert len(reports.inputFiles()) == 2


def test_snapshot_later_than_run_date_is_rejected(spark, tmp_path):
    tables_dir = write_tables(tmp_path, portfolio=[newly_delinquent(1)])
    with pytest.raises(ValueError, match="later than the run date"):
        report.daily_report(spark, tables_dir, Settings(july(14)), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_export_round_trips_through_spark_and_python_csv(spark, tmp_path):
    # Synthetic names covering CSV quoting, escaping and encoding edge cases.
    names = [
        " a ",
        '"',
        '""',
        'a"b,c',
        "\\",
        '\\"',
        "l1\nl2",
        "l1\r\nl2\r",
        "\n",
        " ",
        "#x",
        "null",
        "ñ😀" * 40_000,
        "\ufeffb",
        "\tz\0",
    ]
    rows = [
        account(2**63 - 1 - n, member_name=name, collected=0.1 * 7**n)
        for n, name in enumerate(names)
    ]
    report_df = build(
        spark,
        write_tables(
            tmp_path, portfolio=[*rows, account(1, member_name=""), account(None)]
        ),
    )
    report.export_report(report_df, str(tmp_path), SETTINGS)
    exported_df = report.export_report(report_df, str(tmp_path), SETTINGS)

    expected = sort_rows(
        ("report-15-07-2025", *(None if v == "" else v for v in row))
        for row in collect_sorted_rows(report_df)
    )
    assert collect_sorted_rows(exported_df) == expected

    manifest = Path(
        report.export_manifest_path(spark, str(tmp_path), SETTINGS).removeprefix(
            "file:"
        )
    )
    records = []
    for path in map(Path, manifest.read_text().replace("file:", "").splitlines()):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    assert sorted(record["NOMBRE ASOCIADO"] for record in records) == sorted(
        [*names, "", ""]
    )
    headers = list(records[0])
    assert (len(headers), headers[19], headers[-1]) == (
        54,
        "TELÉFONO  OFICINA",
        "strAgrupacionPerfil",
    )
