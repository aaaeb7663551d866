"""Tests for running the daily job without an initial ledger. The corrupt files are synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from duewatch import Settings
from duewatch.plans.backfill import report_backfill
from duewatch.plans.ledger import ledger_update
from duewatch.plans.opening import first_run_without_ledger
from duewatch.plans.population import working_population
from duewatch.plans.report import ReportInputs, daily_report, get_report_outputs
from duewatch.sources.tables import Tables
from duewatch.streaming.snapshots import stream_ledger
from tests.building import attempt, append_table_file, newly_delinquent, write_tables
from tests.by_hand import july
from tests.comparing import collect_sorted_rows


def set_up_site(base_dir: Path, **tables: list) -> str:
    tables_dir = write_tables(base_dir, **tables)
    shutil.rmtree(base_dir / "ledger.parquet")
    return tables_dir


def make_delinquent_row(member_id: int | None, day: int, **overrides: object) -> dict:
    return newly_delinquent(member_id, snapshot_date=july(day), **overrides)


def test_second_day_uses_ledger_persisted_on_first_day(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        ledger=[newly_delinquent(1), newly_delinquent(8)],
        portfolio=[
            make_delinquent_row(9, 11),
            make_delinquent_row(1, 14),
            make_delinquent_row(1, 15, age_today=2),
            *[make_delinquent_row(2, 15)] * 2,
        ]
        + [make_delinquent_row(None, 14), make_delinquent_row(None, 15, age_today=3)],
        profiles=[
            ("1", "A", july(14)),
            ("1", "B", july(15)),
            ("01", "C", july(15)),
            ("1", "D", july(16)),
        ],
        contacts=[
            attempt("1", logged_at=datetime(2025, 7, day, 23)) for day in (14, 15, 16)
        ],
    )
    for _ in range(2):
        ledger = first_run_without_ledger(
            spark, tables_dir, output_dir=f"{tmp_path}/out"
        )
        assert collect_sorted_rows(
            ledger, "member_id", "age_today", "campaign", "first_seen", "report_rows"
        ) == [
            (1, 1, "MORA 0 CR", july(14), 2),
            *[(2, 1, "MORA 0 CR", july(15), 1)] * 2,
            (None, 1, "MORA 0 CR", july(14), 1),
        ]
        reports = (
            get_report_outputs(spark, f"{tmp_path}/out")
            .latest()
            .filter("member_id IS NOT NULL")
        )
        assert collect_sorted_rows(
            reports, "report_date", "member_id", "profile_group", "contact_count"
        ) == [
            (july(14), 1, "A", 1),
            (july(15), 1, "B", 2),
            (july(15), 1, "C", 2),
            (july(15), 2, None, None),
        ]


def test_ledger_is_created_when_first_cohort_is_empty(spark, tmp_path):
    tables_dir = set_up_site(
        tmp_path,
        portfolio=[make_delinquent_row(1, 14, age_today=0), make_delinquent_row(1, 15)],
    )
    ledger = first_run_without_ledger(spark, tables_dir)
    assert collect_sorted_rows(ledger, "member_id", "first_seen", "report_rows") == [
        (1, july(15), 1)
    ]


@pytest.mark.parametrize(
    "job", [daily_report, report_backfill, working_population, stream_ledger]
)
def test_jobs_run_without_ledger_table(spark, tmp_path, job):
    assert collect_sorted_rows(
        job(spark, set_up_site(tmp_path, portfolio=[make_delinquent_row(1, 15)])),
        "member_id",
    ) == [(1,)]


def test_existing_or_configured_initial_ledger_must_be_readable(spark, tmp_path):
    tables_dir = set_up_site(tmp_path)
    with pytest.raises(FileNotFoundError, match="no ledger table"):
        ReportInputs.from_tables(
            Tables(spark, tables_dir, {"ledger": f"{tmp_path}/misspelt"})
        )
    (tmp_path / "ledger.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match="no ledger table"):
        daily_report(spark, tables_dir)
    (tmp_path / "ledger.parquet" / "part.parquet").write_bytes(b"cut off")
    with pytest.raises(Py4JJavaError, match="ledger.parquet"):
        daily_report(spark, tables_dir)


def test_corrupt_persisted_ledger_is_not_treated_as_empty(spark, tmp_path, configure):
    tables_dir = set_up_site(tmp_path)
    ledger_dir = tmp_path / "out" / "ledger"

    def run_update(day: int) -> list[tuple]:
        append_table_file(tables_dir, "portfolio", [make_delinquent_row(day, day)])
        return collect_sorted_rows(
            ledger_update(
                spark, tables_dir, Settings(july(day)), str(ledger_dir.parent)
            ),
            "member_id",
        )

    assert [run_update(14), run_update(15)] == [[(14,)], [(14,), (15,)]]
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    min(ledger_dir.glob("*/*/*.parquet")).write_bytes(b"cut off")
    with pytest.raises(Py4JJavaError, match="added_on=2025-07-14"):
        run_update(16)
    (ledger_dir / "copied.parquet").touch()
    with pytest.raises(ValueError, match="other than editions"):
        run_update(16)
    min(ledger_dir.glob("*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError, match="edition 1 of"):
        run_update(16)
