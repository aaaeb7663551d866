"""Test how often reports shuffle wide rows, using Spark stage metrics. All member data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from duewatch import catalog
from duewatch.operators.joins import repartition_by_key, lookup_join
from duewatch.plans import duckdb_sql
from duewatch.session import sized_shuffle_partitions
from tests.building import account, attempt, make_df, write_tables
from tests.by_hand import july
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.plans import get_stage_metrics

JOBS = catalog.jobs()
MEMBERS = range(300)
NAME_LENGTH = 10_000
DAYS = (july(11), july(14), july(15))
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def wide_accounts(tmp_path_factory) -> str:
    """Write tables whose size is dominated by random member names, with two hot keys among the IDs."""
    rng = Random(0)
    wide_rows = [
        account(
            member, snapshot_date=day, member_name=rng.randbytes(NAME_LENGTH // 2).hex()
        )
        for member in MEMBERS
        for day in DAYS
    ]
    null_id_rows = [
        account(None, snapshot_date=day, member_age=n // 2)
        for n in range(250)
        for day in DAYS
    ]
    raw_ids = [*map(str, MEMBERS), "07", "unreadable"]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        portfolio=wide_rows + null_id_rows,
        contacts=[
            attempt(raw_id, logged_at=datetime(2025, 7, day))
            for raw_id in raw_ids
            for day in (10, 15)
        ],
        cut_calendar=[(5, 10)],
        segment_risk=[(None, "Riesgo Alto", july(14))],
        list_revesta=[(member, july(14)) for member in (None, *MEMBERS[::2])],
        list_acr=[(member, july(1)) for member in MEMBERS[::3]],
        enrolment=[(raw_id, datetime(2020, 1, 1)) for raw_id in raw_ids],
        profiles=[
            (raw_id, str(day), july(day))
            for raw_id in raw_ids + ["6"] * 250
            for day in (1, 15)
        ],
    )


@pytest.mark.parametrize(
    ("job", "days"), [("report_backfill", len(DAYS)), ("daily_report", 1)]
)
def test_accounts_are_shuffled_once(spark, configure, wide_accounts, job, days):
    configure(NO_BROADCAST_CONFIG)
    reports = []
    stages = get_stage_metrics(
        spark, lambda: reports.append(JOBS[job](spark, wide_accounts))
    )
    name_bytes = len(MEMBERS) * days * NAME_LENGTH
    assert (
        0.9 * name_bytes
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < 1.5 * name_bytes
    )
    assert_matches_sql(reports[0], getattr(duckdb_sql, job.upper()), wide_accounts)


def test_repartitioned_lookup_join_uses_all_keys_and_distinguishes_null_from_zero(
    spark, configure
):
    configure(NO_BROADCAST_CONFIG)
    keys = [(member, kind) for member in (None, 0, 1) for kind in (None, "", "a")]
    lookup_rows = [(*key, number) for number, key in enumerate(keys)]
    left_df = repartition_by_key(
        make_df(spark, "member BIGINT, kind STRING", [*keys, (2, "a"), (1, "b")]),
        "member",
    )
    lookup_df = make_df(spark, "member BIGINT, kind STRING, number INT", lookup_rows)
    joined_rows = collect_sorted_rows(
        lookup_join(left_df, lookup_df, ["member", "kind"]), "member", "kind", "number"
    )
    assert Counter(joined_rows) == Counter(
        [*lookup_rows, (2, "a", None), (1, "b", None)]
    )


def test_shuffle_partitions_scale_with_row_count_and_reset_on_exit(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for row_count, expected_partitions in (
        (0, "8"),
        (15_000_000, "100"),
        (150_000_000, "1000"),
    ):
        with sized_shuffle_partitions(spark, row_count):
            assert spark.conf.get(config_key) == expected_partitions
        assert spark.conf.get(config_key, None) is None
