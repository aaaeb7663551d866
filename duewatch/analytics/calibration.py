"""Calibrate the priority rules' manually set inputs from data: segment risks and amount thresholds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal, aliased_columns, sql_in
from duewatch.functions.scalars import fill_null, first_match
from duewatch.operators.columns import append_by_name
from duewatch.operators.deliveries import (
    IS_MONTH_END,
    get_latest_snapshot,
    list_snapshot_dates,
    get_previous_snapshot,
)
from duewatch.operators.distinct import deduplicate_and_select
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import ascending, descending, add_global_row_number
from duewatch.operators.quantiles import cumulative_counts, quantiles
from duewatch.plans.accounts import add_risk
from duewatch.sources.files import new_scratch_path
from duewatch.sources.outputs import OutputSet
from duewatch.sources.tables import Tables


def calibrate_thresholds(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Compute each snapshot's exact amount quartiles and shares in the configured low and high bands."""
    overdue_accounts = portfolio.filter("overdue_period > 0")
    amounts = deduplicate_and_select(
        overdue_accounts, "snapshot_date", "overdue_period"
    )
    band = rules.amount_band(
        "overdue_period", settings.low_amount, settings.high_amount
    )

    def band_share_sql(label: str) -> str:
        return f"sum(if(band = {literal(label)}, frequency, 0)) / sum(frequency)"

    return (
        cumulative_counts(amounts, ["snapshot_date"], "overdue_period")
        .withColumn("band", band)
        .groupBy("snapshot_date")
        .agg(
            *aliased_columns(
                accounts="sum(frequency)",
                **quantiles(
                    "overdue_period", {"low": 0.25, "middle": 0.5, "high": 0.75}
                ),
                low_share=band_share_sql(rules.LOW_AMOUNT),
                high_share=band_share_sql(rules.HIGH_AMOUNT),
            )
        )
    )


def rate_segments(portfolio: DataFrame, current_risks: DataFrame) -> DataFrame:
    """Assign segments to risk terciles by the share of accounts that worsened in month-end snapshots."""
    month_end_accounts = portfolio.filter(IS_MONTH_END).dropna(
        subset=["segment", "age_initial", "age_today"]
    )
    segment_stats = (
        deduplicate_and_select(
            month_end_accounts, "segment", "age_initial", "age_today"
        )
        .groupBy("segment")
        .agg(
            *aliased_columns(
                accounts="count(*)", worsened="count_if(age_today > age_initial)"
            )
        )
        .selectExpr("*", "worsened / accounts AS worsened_share")
    )
    risk_order = [*descending("worsened_share"), *ascending("segment")]
    ranked_segments = add_global_row_number(segment_stats, risk_order, "rank")
    tercile_rules = [
        ("3 * rank <= n", rules.HIGH_RISK),
        ("3 * rank <= 2 * n", rules.MEDIUM_RISK),
    ]
    ratings = (
        ranked_segments.withColumn("n", ranked_segments.selectExpr("count(*)").scalar())
        .withColumn("risk", first_match(tercile_rules, rules.LOW_RISK))
        .drop("rank", "n")
    )
    previous_risks = current_risks.groupBy("segment").agg(
        *aliased_columns(previous_risk="min(risk)")
    )
    return lookup_join(ratings, previous_risks, ["segment"]).withColumn(
        "previous_risk", fill_null("previous_risk", rules.LOW_RISK)
    )


def publish_segment_risks(
    ratings: DataFrame, risk_history: DataFrame, snapshot_date: date, output_dir: str
) -> OutputSet:
    """Publish ratings as the ``snapshot_date`` partition and backfill unpublished risk snapshots."""
    new_snapshot = ratings.selectExpr("*", f"{literal(snapshot_date)} AS snapshot_date")
    risk_output = OutputSet(
        ratings.sparkSession,
        f"{output_dir}/segment_risk",
        new_snapshot.schema,
        "snapshot_date",
    )
    excluded_dates = {str(snapshot_date), *risk_output.published()}
    backfill_dates = [
        day
        for day in list_snapshot_dates(risk_history)
        if str(day) not in excluded_dates
    ]
    output_df = append_by_name(
        new_snapshot, risk_history.filter(sql_in("snapshot_date", backfill_dates))
    )
    risk_output.publish(output_df, [*backfill_dates, snapshot_date])
    return risk_output


def compare_risk_tables(
    snapshot: DataFrame, old_risks: DataFrame, new_risks: DataFrame, settings: Settings
) -> DataFrame:
    """Total the accounts and overdue amounts whose work priority differs between two risk tables.

    Priority depends only on segment and amount band, so accounts are pre-aggregated by these keys.
    """
    band = rules.amount_band(
        "overdue_period", settings.low_amount, settings.high_amount
    )
    totals = (
        deduplicate_and_select(snapshot, "segment", "overdue_period")
        .groupBy("segment", band.alias("amount_band"))
        .agg(
            *aliased_columns(
                accounts="count(*)", overdue_period="coalesce(sum(overdue_period), 0)"
            )
        )
    )
    for priority_col, risks in {
        "old_priority": old_risks,
        "new_priority": new_risks,
    }.items():
        passthrough_aggs = {
            column: f"any_value({column})" for column in totals.columns[2:]
        }
        totals = (
            add_risk(totals, risks)
            .groupBy("segment", "amount_band")
            .agg(
                *aliased_columns(
                    **passthrough_aggs, **{priority_col: "min(work_priority)"}
                )
            )
        )
    return (
        totals.filter("old_priority IS DISTINCT FROM new_priority")
        .groupBy("segment", "old_priority", "new_priority")
        .agg(
            *aliased_columns(
                accounts="sum(accounts)", overdue_period="sum(overdue_period)"
            )
        )
    )


def amount_threshold_calibration(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute amount-band thresholds from each snapshot's exact quartiles."""
    return calibrate_thresholds(Tables(spark, tables_dir).read("portfolio"), settings)


def segment_risk_refresh(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return next month's segment risks, based on observed deterioration."""
    tables = Tables(spark, tables_dir)
    risk_history = tables.read("segment_risk")
    ratings = rate_segments(tables.read("portfolio"), get_latest_snapshot(risk_history))
    next_month = (settings.month_start + timedelta(days=31)).replace(day=1)
    risk_output = publish_segment_risks(
        ratings, risk_history, next_month, output_dir or new_scratch_path(spark, "risk")
    )
    return risk_output.table(next_month).latest()


def risk_change_impact(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count accounts whose work priority changed between the previous and latest risk snapshots."""
    tables = Tables(spark, tables_dir)
    risks = tables.read("segment_risk")
    snapshot = tables.current("portfolio")
    return compare_risk_tables(
        snapshot, get_previous_snapshot(risks), get_latest_snapshot(risks), settings
    )
