"""Tests for contact log scan and shuffle counts, using Spark stage metrics and synthetic logs."""

from __future__ import annotations

from collections import Counter

import pytest

from duewatch import catalog, schemas
from duewatch.operators.distinct import deduplicate_by_key
from duewatch.plans.attempts import deduplicate_attempts_by_debtor
from duewatch.sources.tables import Tables
from tests.building import account, attempt, make_df, write_tables
from tests.by_hand import RESPONSES
from tests.comparing import sort_rows, collect_sorted_rows
from tests.plans import get_stage_row_counts

JOBS = catalog.jobs()
DEBTORS = 1000
PER_DEBTOR = 60
ATTEMPTS = 90_000
REPLAYS = 1_000_000
FILES = 8


@pytest.fixture(scope="module")
def replayed_log(spark, tmp_path_factory) -> str:
    """Write tables with a skewed log: one debtor has a third of the attempts, one row has a million duplicates."""
    tables_dir = write_tables(
        tmp_path_factory.mktemp("replayed"),
        portfolio=[account(7), account(None)],
        response_map=RESPONSES,
    )
    column_exprs = {
        "debtor_id": f"if(number % 3 = 0, '999999', string(number % {DEBTORS}))",
        "contact_date": "'10/07/2025'",
        "response": "'TALKS'",
        "note": "string(number)",
        "logged_at": "TIMESTAMP_NTZ '2025-07-10 09:00:00'",
    }
    log_df = spark.range(0, ATTEMPTS + REPLAYS, 1, FILES).selectExpr(
        f"if(id < {ATTEMPTS}, id, 7) AS number"
    )
    columns = (
        f"{column_exprs.get(name, 'string(NULL)')} AS {name}"
        for name in schemas.CONTACTS.names
    )
    log_df.selectExpr(*columns).write.mode("append").parquet(
        f"{tables_dir}/contacts.parquet"
    )
    return tables_dir


@pytest.mark.parametrize(
    "job",
    [
        "contact_summary",
        "best_attempts",
        "account_contacts",
        "contact_follow_up",
        "campaign_scorecard",
        "daily_report",
        "report_backfill",
    ],
)
def test_log_is_scanned_once_and_deduplicated_before_single_shuffle(
    spark, replayed_log, job
):
    stages = get_stage_row_counts(
        spark, lambda: JOBS[job](spark, replayed_log).collect()
    )
    sample_shuffle_records, scan_shuffle_records = sorted(
        shuffled for read, shuffled in stages if read >= ATTEMPTS
    )
    assert sample_shuffle_records < 2 * DEBTORS
    # Each task writes one shuffle record per non-skewed debtor and one per distinct row of a hot key.
    min_records = DEBTORS - 1 + ATTEMPTS // 3 + PER_DEBTOR
    assert min_records <= scan_shuffle_records <= min_records + FILES
    assert sorted(shuffled for _, shuffled in stages)[-2] < 2 * DEBTORS


def test_only_hot_keys_are_salted_and_each_attempt_counts_once(spark, replayed_log):
    attempts = deduplicate_attempts_by_debtor(
        Tables(spark, replayed_log).read("contacts")
    )
    salt_counts = Counter(
        debtor
        for debtor, _ in collect_sorted_rows(
            attempts.select("debtor_id", "_piece").distinct()
        )
    )
    assert (
        salt_counts.pop("999999") == ATTEMPTS // 3
        and salt_counts.pop("7") == PER_DEBTOR
    )
    assert set(salt_counts.values()) == {1}
    counts = dict(
        collect_sorted_rows(
            JOBS["contact_summary"](spark, replayed_log), "debtor_id", "contact_count"
        )
    )
    assert counts.pop("999999") == ATTEMPTS // 3 and set(counts.values()) == {
        PER_DEBTOR
    }


@pytest.mark.parametrize("hot_rows", [0, 10_000])
def test_deduplication_keeps_distinct_rows_on_hash_collision(spark, hot_rows):
    # Nulls do not affect the hash, so each key's first two rows get the same salt even for a hot key.
    rows = [
        (key, *values)
        for key in ("a", "", None)
        for values in [("x", None), (None, "x"), ("", None)]
    ]
    df = make_df(
        spark, "key STRING, one STRING, `other one` STRING", rows * 500
    ).repartition(3)
    assert collect_sorted_rows(
        deduplicate_by_key(df, "key", hot_rows).drop("_piece")
    ) == sort_rows(rows)


def test_join_of_null_ids_to_unparseable_debtor_ids_is_spread_across_tasks(
    spark, configure, tmp_path
):
    contacts = [
        attempt("1"),
        attempt("01"),
        *(attempt(f"x{number}") for number in range(400)),
    ]
    accounts = [account(None)] * 50 + [account(1), account(2)]
    tables_dir = write_tables(tmp_path, portfolio=accounts, contacts=contacts)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined = JOBS["account_contacts"](spark, tables_dir)
    rows = collect_sorted_rows(
        joined.selectExpr("member_id", "debtor_id", "spark_partition_id()")
    )
    expected = [
        (1, "1"),
        (1, "01"),
        (2, None),
        *((None, row["debtor_id"]) for row in contacts[2:] * 50),
    ]
    assert [row[:2] for row in rows] == sort_rows(expected)
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3
