"""Approximate monitoring metrics from mergeable sketches, which shuffle kilobytes per task instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.expressions import literal, sql_literals, aliased_columns
from duewatch.plans.attempts import add_parsed_columns
from duewatch.sources.tables import Tables

# 2 ** 15 registers give a standard error of 0.6%, so a 5% error is extremely unlikely.
_HLL_LG_CONFIG_K = 15
_SKETCH_MERGE_PARTITIONS = 256


def estimate_distinct_debtors(contacts: DataFrame) -> DataFrame:
    """Estimate distinct debtors per channel by day, month and overall, from daily HyperLogLog sketches."""
    periods = "stack(3, 'day', contact_day, 'month', trunc(contact_day, 'month'), 'all', NULL)"
    return (
        add_parsed_columns(contacts, "member_id", "contact_day")
        .filter("member_id IS NOT NULL AND contact_day IS NOT NULL")
        .groupBy("contact_day", "action")
        .agg(*aliased_columns(sketch=f"hll_sketch_agg(member_id, {_HLL_LG_CONFIG_K})"))
        .selectExpr(f"{periods} AS (grain, period_start)", "action", "sketch")
        .groupBy("grain", "period_start", "action")
        .agg(*aliased_columns(debtors="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def estimate_overdue_quantiles(
    portfolio: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate overdue amount quantiles per snapshot and campaign, within a relative rank error."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    accuracy = math.ceil(1 / rank_error)
    estimates = f"percentile_approx(overdue_period, array({sql_literals(quantiles.values())}), {accuracy})"
    return (
        portfolio.filter("overdue_period > 0")
        .groupBy("snapshot_date", "campaign")
        .agg(*aliased_columns(accounts="count(*)", estimates=estimates))
        .selectExpr(
            "*",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
        .drop("estimates")
    )


def estimate_frequent_ids(contacts: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Find heavy hitters: every ID in more than ``min_share`` of the rows, and none in under half of that.

    A frequent-items sketch with k counters has an error below 3.5 / k of the row count. It is sized
    for an error of ``min_share / 4``, and IDs with an estimated share of at least ``0.75 * min_share``
    are kept. Partial sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    max_candidates = math.ceil(2 / min_share)
    return (
        contacts.filter("debtor_id IS NOT NULL")
        .selectExpr(
            "debtor_id", f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS} AS merger"
        )
        .groupBy("merger")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(debtor_id, {num_counters})",
                n="count(*)",
            )
        )
        # Group by a constant: without a grouping key, Spark fails on tasks that have no sketch to combine.
        .groupBy(*aliased_columns(scope="'whole log'"))
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_combine(sketch, {num_counters})", n="sum(n)"
            )
        )
        .selectExpr(
            "n",
            f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (debtor_id, attempts)",
        )
        .filter(f"attempts >= {literal(0.75 * min_share)} * n")
        .drop("n")
    )


def approx_debtors_attempted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the approximate count of distinct debtors attempted per channel by day, month and overall."""
    return estimate_distinct_debtors(Tables(spark, tables_dir).read("contacts"))


def approx_overdue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report approximate quantiles of overdue amounts per snapshot and campaign."""
    return estimate_overdue_quantiles(Tables(spark, tables_dir).read("portfolio"))


def approx_most_contacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the catch-all and placeholder IDs that account for a large share of the contact log."""
    return estimate_frequent_ids(Tables(spark, tables_dir).read("contacts"))
