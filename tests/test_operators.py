"""Tests for the relational operators, checked against brute-force results on small datasets."""

from __future__ import annotations

import random
from datetime import date
from itertools import accumulate, product

import numpy as np
import pytest

from duewatch.functions.expressions import aliased_columns
from duewatch.operators import asof, columns, deliveries, joins, ordering
from duewatch.operators.components import connected_components
from duewatch.operators.ordering import ascending, descending
from duewatch.operators.quantiles import cumulative_counts, quantiles
from tests.building import make_df
from tests.comparing import assert_same_rows, sort_rows, collect_sorted_rows


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so that even small groups span several range partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def ids(spark, *values):
    return make_df(spark, "id long", zip(values))


def test_lookup_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    lookup = make_df(
        spark, "id long, label string", [(1, "a"), (1, "b"), (None, "n"), (0, "zero")]
    )
    joined = joins.lookup_join(ids(spark, 1, 2, None), lookup, ["id"])
    assert collect_sorted_rows(joined) == [(1, "a"), (1, "b"), (2, None), (None, "n")]


def test_compacted_lookup_join_preserves_duplicate_counts(spark):
    copies = {(1, "a"): 20_001, (1, None): 2, (None, "n"): 10_000, (9, "unused"): 5}
    lookup = make_df(
        spark,
        "id long, label string",
        [row for row, n in copies.items() for _ in range(n)],
    )
    joined = joins.lookup_join_compacted(ids(spark, 1, 1, 2, None), lookup, ["id"])
    expected = [(1, "a", 40_002), (1, None, 4), (2, None, 1), (None, "n", 10_000)]
    assert collect_sorted_rows(joined.groupBy("id", "label").count()) == expected


def test_anti_join_is_null_safe_and_keeps_duplicates(spark):
    unmatched_df = joins.anti_join(
        ids(spark, 1, 2, 2, None), ids(spark, 1, 1, None), ["id"]
    )
    assert collect_sorted_rows(unmatched_df) == [(2,), (2,)]


def test_membership_flags_are_non_null_and_preserve_row_count(spark):
    lookups = {"first": ids(spark, 1, 1, None), "empty": ids(spark)}
    flagged = joins.add_membership_flags(
        ids(spark, 1, 2, 2, None), lookups, ["id"], ("SI", "NO")
    )
    assert collect_sorted_rows(flagged) == [
        (1, "SI", "NO"),
        (2, "NO", "NO"),
        (2, "NO", "NO"),
        (None, "SI", "NO"),
    ]


def test_append_by_name_aligns_columns_and_rejects_incompatible_types(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "c string, b long", [("x", 3)])
    assert collect_sorted_rows(columns.append_by_name(first_df, second_df)) == [
        (1, 2, None),
        (None, 3, "x"),
    ]
    with pytest.raises(columns.SchemaError, match="kinds: b"):
        columns.append_by_name(first_df, make_df(spark, "b string", [("3",)]))


def test_projection_reports_all_missing_columns(spark):
    df = make_df(spark, "a int, b int, c int", [])
    assert columns.move_columns_to_end(df, ["b", "a"]).columns == ["c", "b", "a"]
    with pytest.raises(columns.SchemaError, match="x, y"):
        columns.project(df, ["a", "x", "y"])


def test_selects_latest_previous_and_as_of_snapshots(spark):
    may, june, july = (date(2025, month, 1) for month in (5, 6, 7))
    df = make_df(
        spark, "id long, snapshot_date date", [(1, june), (2, july), (3, july)]
    )
    assert collect_sorted_rows(deliveries.get_latest_snapshot(df), "id") == [(2,), (3,)]
    assert collect_sorted_rows(deliveries.get_previous_snapshot(df), "id") == [(1,)]
    assert (
        collect_sorted_rows(deliveries.get_previous_snapshot(df.filter("id > 1"))) == []
    )
    as_of_df = deliveries.get_snapshots_as_of(df, [may, date(2025, 6, 30), july])
    assert collect_sorted_rows(as_of_df, "report_date", "id") == [
        (date(2025, 6, 30), 1),
        (july, 2),
        (july, 3),
    ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", ["", "\0", "a", "a\0", "ab", "b", "é", "￿", "😀"]),
        ("int", [-(2**31), -1, 0, 2**31 - 1]),
        ("double", [-1.5, 0.0, 2.5]),
        ("date", [date(1, 1, 1), date(1970, 1, 1), date(2025, 7, 15)]),
    ],
)
def test_sort_key_struct_matches_nulls_last_ordering(spark, kind, values):
    df = make_df(spark, f"down {kind}, up {kind}", product([None, *values], repeat=2))
    sort_key = ordering.sort_key_struct(df, [*descending("down"), *ascending("up")])
    result = (
        df.selectExpr("*", f"{sort_key} AS key").orderBy("key").drop("key").collect()
    )
    assert list(map(tuple, result)) == list(
        product([*reversed(values), None], [*values, None])
    )


def make_skewed_rows(num_rows=600):
    """Generate (group, value) rows, with about a third of them in the null group."""
    rng = random.Random(3)
    return [
        (rng.choice([None, None, "a", "b", "c", f"g{n}"]), rng.randrange(200))
        for n in range(num_rows)
    ]


def group_sorted_values(rows):
    return {
        group: sorted(v for g, v in rows if g == group)
        for group in {group for group, _ in rows}
    }


def test_group_aggregates_spread_hot_key_across_partitions_without_aqe(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = make_skewed_rows()
    result = joins.with_group_aggregates(
        make_df(spark, "g string, v int", rows), ["g"], total="sum(v)"
    )
    groups = group_sorted_values(rows)
    assert collect_sorted_rows(result) == sort_rows(
        (g, v, sum(groups[g])) for g, v in rows
    )
    partition_assignments = collect_sorted_rows(
        result.selectExpr("g", "total", "spark_partition_id()")
    )
    assert (
        len(
            {
                partition_id
                for group, _, partition_id in partition_assignments
                if group is None
            }
        )
        >= 4
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    rows = make_skewed_rows()
    sort_order = [*ascending("g"), *descending("v")]
    numbered = ordering.add_global_row_number(
        make_df(spark, "g string, v int", rows), sort_order, "n"
    )
    expected = [
        (n, g, -v) for n, (g, v) in enumerate(sort_rows((g, -v) for g, v in rows), 1)
    ]
    assert collect_sorted_rows(numbered, "n", "g", "v") == expected


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    rows = sort_rows(make_skewed_rows())
    df = make_df(spark, "g string, v int", rows)
    totals = ordering.add_running_totals(df, ascending("g", "v"), n="1", total="v")
    expected_totals = accumulate(value for _, value in rows)
    assert collect_sorted_rows(totals) == [
        (*row, n, next(expected_totals)) for n, row in enumerate(rows, 1)
    ]


def test_quantiles_are_exact(spark, many_ranges):
    rows = [(group, value / 7) for group, value in make_skewed_rows()]
    levels = {"least": 0.0, "low": 0.25, "odd": 0.613, "most": 1.0}
    counts = cumulative_counts(
        make_df(spark, "g string, v double", [*rows, ("a", None)]), ["g"], "v"
    )
    expected = [
        (g, *np.quantile(vs, list(levels.values())).tolist())
        for g, vs in group_sorted_values(rows).items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            counts.groupBy("g").agg(*aliased_columns(**quantiles("v", levels)))
        ),
        expected,
    )


def test_asof_joins_match_same_day_backward_only(spark):
    days = [date(2025, 7, day) for day in range(1, 6)]
    history = make_df(
        spark,
        "member_id long, snapshot_date date",
        [(1, days[1]), (1, days[3]), (2, days[0])],
    )
    events = make_df(spark, "member_id long, day date", [(1, day) for day in days])
    joined = asof.asof_join_forward(
        asof.asof_join_backward(events, history, "day", "before"),
        history,
        "day",
        "after",
    )
    matched_days = joined.selectExpr(
        "day(day)", "day(before.snapshot_date)", "day(after.snapshot_date)"
    )
    assert collect_sorted_rows(matched_days) == [
        (1, None, 2),
        (2, 2, 4),
        (3, 2, 4),
        (4, 4, None),
        (5, 4, None),
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges = make_df(
        spark, "node long, other long", [*chain, *star, *cycle, (5000, 5000)]
    )
    components = group_sorted_values(
        [
            (component, node)
            for node, component in collect_sorted_rows(connected_components(edges))
        ]
    )
    assert sorted(components.values()) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1000, 1200)),
        [5000],
    ]
