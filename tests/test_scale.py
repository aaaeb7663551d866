"""Test the query plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from duewatch import Settings, catalog
from duewatch.plans import report
from duewatch.sources.tables import Tables
from tests.building import TODAY, account, attempt, make_df, write_tables
from tests.comparing import collect_sorted_rows, get_sample_tables_dir

SETTINGS = Settings(TODAY)
JOBS = catalog.jobs()

# Lower the thresholds so Spark treats the sample tables as large tables.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def build_todays_report(tables):
    return report.build_report(report.load_current_inputs(tables, SETTINGS), SETTINGS)


def test_report_plan_has_no_python_udfs_windows_or_cross_joins(spark):
    plan = get_final_plan(
        build_todays_report(Tables(spark, get_sample_tables_dir("sf0.001")))
    )
    assert not re.search(
        "Python|Arrow|Window|Cartesian|NestedLoop|rangepartitioning", plan
    )


def test_report_splits_skewed_partitions_in_every_member_join(
    spark, configure, tmp_path
):
    source = Tables(spark, get_sample_tables_dir("sf0.01"))
    other_columns = [
        name for name in source.read("portfolio").columns if name != "member_id"
    ]
    skewed_key_expr = "if(pmod(hash(member_id), 3) = 0, NULL, member_id) AS member_id"
    source.current("portfolio").selectExpr(
        skewed_key_expr, *other_columns
    ).write.parquet(str(tmp_path / "hot"))
    tables = Tables(
        spark, get_sample_tables_dir("sf0.01"), {"portfolio": str(tmp_path / "hot")}
    )
    expected = collect_sorted_rows(build_todays_report(tables))

    configure(LARGE_SCALE_CONFIG)
    result_df = build_todays_report(tables)
    skew_flags = re.findall(
        r"SortMergeJoin(\S*) \[coalesce\(member_id.*LeftOuter",
        get_final_plan(result_df),
    )
    assert skew_flags == ["(skew=true)"] * 4
    assert collect_sorted_rows(result_df) == expected


def test_join_with_skewed_right_side_is_distributed_across_tasks(
    spark, configure, tmp_path
):
    tables_dir = write_tables(
        tmp_path,
        portfolio=[account(None), account(1)],
        contacts=[attempt(f"x{n}", response=str(n)) for n in range(200)],
        profiles=[("?", str(n), TODAY) for n in range(200)],
    )
    configure(LARGE_SCALE_CONFIG)
    result_df = build_todays_report(Tables(spark, tables_dir))
    rows = collect_sorted_rows(
        result_df.selectExpr("response", "profile_group", "spark_partition_id()")
    )
    assert len({row[:2] for row in rows}) == len(rows) == 200 * 200 + 1
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_table_read_preserves_session_config_and_nulls_invalid_ids(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    members_df = make_df(
        spark,
        "member_id DOUBLE, snapshot_date DATE",
        [(n, TODAY) for n in (7.5, 8.0, 1e30)],
    )
    members_df.write.parquet(str(tmp_path / "list_acr.parquet"))
    assert collect_sorted_rows(
        Tables(new_session, str(tmp_path)).read("list_acr"), "member_id"
    ) == [(8,), (None,), (None,)]
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_scans_use_predicate_pushdown_and_column_pruning(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    tables_dir = get_sample_tables_dir("sf0.001")
    population_plan = get_final_plan(JOBS["working_population"](spark, tables_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(snapshot_date.*In\(campaign", population_plan
    )
    tenure_plan = get_final_plan(JOBS["member_tenure"](spark, tables_dir))
    assert "ReadSchema: struct<member_id:bigint,snapshot_date:date>" in tenure_plan
    assert "content" not in get_final_plan(
        JOBS["newest_workbook_per_folder"](spark, tables_dir)
    )


def test_partitioned_table_is_pruned_to_latest_snapshot(
    spark, awkward_tables, tmp_path
):
    portfolio_df = Tables(spark, awkward_tables).read("portfolio")
    portfolio_df.write.partitionBy("snapshot_date").parquet(
        str(tmp_path / "portfolio.parquet")
    )
    current_df = Tables(spark, str(tmp_path)).current("portfolio")
    assert re.search(
        r"PartitionFilters: \[[^\]]*snapshot_date#\d+ = ", get_final_plan(current_df)
    )
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        portfolio_df.filter(f"snapshot_date = '{TODAY}'")
    )


@pytest.mark.parametrize("name", ["assignee_worklist", "contact_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_tables, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(JOBS[name](spark, awkward_tables))
    )
