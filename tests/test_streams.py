"""Test that streaming jobs match batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from duewatch import Settings
from duewatch.sources.outputs import OutputTable
from duewatch.sources.tables import Tables
from duewatch.streaming import contacts, snapshots
from duewatch.streaming import duckdb_sql as sql
from duewatch.streaming.arrivals import WorkbookIngestionJob
from tests.awkward import SNAPSHOT_DATES, generate_edge_case_rows
from tests.building import (
    TODAY,
    attempt,
    append_table_file,
    newly_delinquent,
    write_tables,
)
from tests.by_hand import july
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.spreadsheets import make_contact_sheet, make_workbook_row

ROWS = generate_edge_case_rows(seed=2)
INPUT_BATCHES = {
    "contacts": [ROWS["contacts"][start::3] for start in range(3)],
    "portfolio": [
        [row for row in ROWS["portfolio"] if row["snapshot_date"] in days]
        for days in (SNAPSHOT_DATES[:1], SNAPSHOT_DATES[1:4], SNAPSHOT_DATES[4:])
    ],
}


def crash_before_batch_commit(job, monkeypatch):
    """Run the job and fail it after one output is written but before the micro-batch commits."""
    original_publish = OutputTable.publish

    def publish_and_raise(*args):
        original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(OutputTable, "publish", publish_and_raise)
        job.catch_up()


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(kind, statement, id=kind.name)
        for kind, statement in [
            (contacts.ContactDedupJob, sql.STREAM_CONTACT_DEDUP),
            (contacts.ContactSummaryJob, sql.STREAM_CONTACT_SUMMARY),
            (contacts.DailyActivityJob, sql.STREAM_DAILY_ACTIVITY),
            (contacts.AgentSessionsJob, sql.STREAM_AGENT_SESSIONS),
            (contacts.PromiseFollowUpJob, sql.STREAM_PROMISE_FOLLOW_UP),
            (snapshots.LedgerUpdateJob, sql.STREAM_LEDGER),
            (snapshots.DeteriorationAlertsJob, sql.STREAM_DETERIORATION_ALERTS),
        ]
    ],
)
def test_stream_matches_sql_after_restart_and_replay(
    spark, tmp_path, monkeypatch, kind, statement
):
    def create_job():
        tables = Tables(spark, str(tmp_path))
        file_limit = None if kind.needs_date_order else 1
        return kind(
            tables, output_dir=str(tmp_path / "out"), files_per_batch=file_limit
        )

    first_batch, *later_batches = INPUT_BATCHES[kind.source]
    initial_tables = {
        "response_map": ROWS["response_map"],
        "ledger": ROWS["ledger"],
        kind.source: first_batch,
    }
    for table, rows in initial_tables.items():
        append_table_file(tmp_path, table, rows)
    create_job().catch_up()
    for rows in later_batches:
        append_table_file(tmp_path, kind.source, rows)
    # The deduplication job relies on Spark's built-in file sink to handle replays.
    if kind is not contacts.ContactDedupJob:
        crash_before_batch_commit(create_job(), monkeypatch)
    assert_matches_sql(create_job().catch_up(), statement, str(tmp_path))


def process_files_incrementally(spark, tables_dir, job_class, files):
    """Run the job after appending each file of (member ID, day of July, age) rows."""
    for rows in files:
        portfolio_rows = [
            newly_delinquent(m, snapshot_date=july(day), age_today=age)
            for m, day, age in rows
        ]
        append_table_file(tables_dir, "portfolio", portfolio_rows)
        result_df = job_class(
            Tables(spark, str(tables_dir)), output_dir=str(tables_dir / "out")
        ).catch_up()
    return result_df


@pytest.mark.parametrize("in_parts", [False, True])
def test_ledger_appends_all_first_seen_rows_regardless_of_batching(
    spark, tmp_path, in_parts
):
    append_table_file(tmp_path, "ledger", [newly_delinquent(9)])
    files = [
        [(1, 1, 1), (2, 1, 0), (9, 1, 1)],
        [(1, 1, 1), (1, 1, 2), (1, 2, 3), (2, 2, 1), (None, 2, 1)],
    ]
    added_df = process_files_incrementally(
        spark,
        tmp_path,
        snapshots.LedgerUpdateJob,
        files if in_parts else [sum(files, [])],
    )
    expected = [(1, 1, 1), (1, 1, 1), (1, 1, 2), (2, 2, 1), (None, 2, 1)]
    assert (
        collect_sorted_rows(
            added_df.selectExpr("member_id", "day(first_seen)", "age_today")
        )
        == expected
    )


@pytest.mark.parametrize("in_parts", [False, True])
def test_alerts_compare_full_snapshots_regardless_of_batching(
    spark, tmp_path, in_parts
):
    files = [
        [
            (1, 1, 3),
            (2, 1, 1),
            (1, 2, 0),
            (1, 3, 1),
            (2, 3, None),
            (1, 4, 2),
            (3, 4, 1),
        ],
        [(1, 4, 4), (3, 4, 2), (2, 4, 2), (1, 5, 4)],
    ]
    alerts_df = process_files_incrementally(
        spark,
        tmp_path,
        snapshots.DeteriorationAlertsJob,
        files if in_parts else [sum(files, [])],
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, july(3), july(2), 0, 1, False),
        (1, july(4), july(3), 1, 4, True),
        (2, july(4), july(1), 1, 2, True),
    ]
    assert snapshots.list_obsolete_states(spark, str(tmp_path / "out")) == []


def test_snapshot_streams_reject_files_per_batch(spark, empty_tables):
    with pytest.raises(ValueError, match="whole snapshots"):
        snapshots.LedgerUpdateJob(Tables(spark, empty_tables), files_per_batch=1)


@pytest.mark.parametrize(
    "kind", [contacts.ContactDedupJob, contacts.PromiseFollowUpJob]
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, kind):
    (tmp_path / "contacts.parquet").mkdir()
    job = kind(Tables(spark, str(tmp_path)))
    assert job.catch_up().count() == 0
    append_table_file(
        tmp_path, "contacts", [attempt("1", promise_date="12/07/2025")] * 2
    )
    assert job.catch_up().count() == 1


def test_running_stream_picks_up_new_files(spark, tmp_path):
    append_table_file(tmp_path, "contacts", [attempt("1")] * 25_000)
    job = contacts.ContactDedupJob(Tables(spark, str(tmp_path)))
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, "contacts", [attempt("1"), attempt("2")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "member_id") == [(1,), (2,)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    session_start = datetime(2025, 7, 1, 9)
    midpoint = session_start + timedelta(minutes=30)
    session_end = session_start + timedelta(minutes=60)
    after_timeout = session_end + timedelta(minutes=30, microseconds=1)
    append_table_file(
        tmp_path,
        "contacts",
        [
            attempt("1", agent="a", logged_at=ts)
            for ts in (session_start, session_end, after_timeout)
        ],
    )
    job = contacts.AgentSessionsJob(Tables(spark, str(tmp_path)))
    assert job.catch_up().count() == 3

    append_table_file(
        tmp_path, "contacts", [attempt("1", agent="a", logged_at=midpoint)]
    )
    assert collect_sorted_rows(job.catch_up()) == [
        ("a", session_start, session_end, 3, 0),
        ("a", after_timeout, after_timeout, 1, 0),
    ]


def test_follow_ups_match_for_every_due_date_in_bucket(spark, tmp_path):
    rows, expected = [], []
    for member in range(65 * 5):
        due_date = date(2025, 3, 1) + timedelta(days=member // 5)
        contact_date = due_date + timedelta(days=member % 5)
        rows += [
            attempt(str(member), f"{contact_date:%d/%m/%Y}"),
            attempt(str(member), None, promise_date=f"{due_date:%d-%m-%Y}"),
        ]
        expected.append(
            (member, due_date, contact_date, "done")
            if 1 <= member % 5 <= 3
            else (member, due_date, None, "missed")
        )
    result_df = contacts.stream_promise_follow_up(
        spark, write_tables(tmp_path, contacts=rows)
    )
    assert collect_sorted_rows(result_df) == expected


def test_follow_up_status_uses_run_date_at_read_time(spark, tmp_path):
    rows = [
        attempt("1", "16/07/2025", promise_date="14/07/2025"),
        attempt("2", promise_date="12/07/2025"),
    ]
    tables_dir = write_tables(tmp_path, contacts=rows)
    output_dir = str(tmp_path / "out")
    today_df = contacts.stream_promise_follow_up(
        spark, tables_dir, Settings(TODAY), output_dir
    )
    assert collect_sorted_rows(today_df, "member_id", "follow_up") == [
        (1, "open"),
        (2, "open"),
    ]
    tomorrow_df = contacts.stream_promise_follow_up(
        spark, tables_dir, Settings(date(2025, 7, 16)), output_dir
    )
    assert collect_sorted_rows(tomorrow_df, "member_id", "follow_up") == [
        (1, "done"),
        (2, "missed"),
    ]


def test_overlapping_workbooks_merge_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    def create_job():
        return WorkbookIngestionJob(
            Tables(spark, str(tmp_path)), output_dir=str(tmp_path / "out")
        )

    append_table_file(
        tmp_path,
        "workbooks",
        [
            make_workbook_row(
                "a/contacts/late.xlsx",
                make_contact_sheet(attempt("1"), attempt("1")),
                9,
            )
        ],
    )
    create_job().catch_up()
    early_workbook = make_workbook_row(
        "b/contacts/early.xlsx", make_contact_sheet(attempt("1"), attempt(None)), 7
    )
    other_workbooks = [
        make_workbook_row("b/contacts/cut.xlsx", b""),
        make_workbook_row("b/acr/x.xlsx", make_contact_sheet(attempt("2"))),
    ]
    append_table_file(tmp_path, "workbooks", [early_workbook, *other_workbooks])
    crash_before_batch_commit(create_job(), monkeypatch)

    job = create_job()
    expected = [
        ("1", 3, 2, early_workbook["path"]),
        (None, 1, 1, early_workbook["path"]),
    ]
    assert (
        collect_sorted_rows(
            job.catch_up(), "debtor_id", "copies", "files", "first_path"
        )
        == expected
    )
    assert collect_sorted_rows(job.rejected(), "path", "verdict") == [
        ("b/contacts/cut.xlsx", "damaged")
    ]
