"""Tests for the persisted first-seen ledger."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duewatch import Settings
from duewatch.operators.columns import SchemaError
from duewatch.plans.ledger import LedgerTable, ledger_backfill, select_cohort
from duewatch.sources.tables import Tables
from tests.awkward import SNAPSHOT_DATES
from tests.building import account, make_df, newly_delinquent
from tests.comparing import collect_sorted_rows

LEDGER_START_DATE = date(2025, 1, 10)
MONDAY = date(2025, 7, 14)
TUESDAY = date(2025, 7, 15)


@pytest.fixture
def ledger(spark, tmp_path):
    return LedgerTable(
        spark, str(tmp_path), make_df(spark, "ledger", [newly_delinquent(1)])
    )


def cohort(spark, day, *rows):
    return select_cohort(make_df(spark, "portfolio", rows), Settings(day))


def test_members_are_inserted_once_and_never_updated(spark, ledger):
    ledger.add(
        cohort(
            spark,
            MONDAY,
            newly_delinquent(1, age_today=5),
            *[newly_delinquent(2)] * 2,
            account(3),
        )
    )
    tuesday_cohort = cohort(
        spark, TUESDAY, newly_delinquent(2, age_today=5), newly_delinquent(None)
    )
    for batch_df in (tuesday_cohort, tuesday_cohort, tuesday_cohort.limit(0)):
        ledger.add(batch_df)

    expected = [
        (1, 1, LEDGER_START_DATE),
        (2, 1, MONDAY),
        (2, 1, MONDAY),
        (None, 1, TUESDAY),
    ]
    assert (
        collect_sorted_rows(ledger.rows(), "member_id", "age_today", "first_seen")
        == expected
    )
    assert collect_sorted_rows(ledger.rows(MONDAY), "member_id") == [(1,), (2,), (2,)]


def test_ledger_is_partitioned_by_date_added(spark, ledger, tmp_path):
    ledger.add(cohort(spark, MONDAY, newly_delinquent(2)))
    [partition_dir] = tmp_path.glob(f"ledger/*/added_on={MONDAY}")
    assert collect_sorted_rows(spark.read.parquet(str(partition_dir)), "member_id") == [
        (2,)
    ]


def test_failed_write_causes_no_data_loss(spark, ledger):
    ledger.add(cohort(spark, MONDAY, newly_delinquent(2)))
    tuesday_cohort = cohort(spark, TUESDAY, newly_delinquent(3))
    with pytest.raises(PySparkException, match="stopped"):
        ledger.add(
            tuesday_cohort.repartition(2).withColumn(
                "zone", F.expr("string(raise_error('stopped' || member_id))")
            )
        )
    assert collect_sorted_rows(ledger.rows(), "member_id") == [(1,), (2,)]
    ledger.add(tuesday_cohort)
    assert collect_sorted_rows(ledger.rows(), "member_id") == [(1,), (2,), (3,)]


def test_string_member_id_is_rejected(spark, ledger):
    with pytest.raises(SchemaError, match="member_id is string"):
        ledger.add(cohort(spark, MONDAY).withColumn("member_id", F.lit("2")))


def test_backfill_matches_daily_updates(spark, awkward_tables, tmp_path):
    tables = Tables(spark, awkward_tables)
    daily_ledger = LedgerTable(spark, str(tmp_path), tables.read("ledger"))
    for day in SNAPSHOT_DATES:
        daily_ledger.add(
            select_cohort(
                tables.read("portfolio").filter(F.col("snapshot_date") == day),
                Settings(day),
            )
        )
    expected = collect_sorted_rows(daily_ledger.rows())
    assert collect_sorted_rows(ledger_backfill(spark, awkward_tables)) == expected
    assert (
        collect_sorted_rows(
            ledger_backfill(spark, awkward_tables, output_dir=str(tmp_path))
        )
        == expected
    )
