"""Evaluate the collection strategy: call trial results and backtests of priorities and the cut calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import aliased_columns
from duewatch.functions.parsing import cut_day
from duewatch.functions.scalars import cap_value, first_match
from duewatch.operators.columns import move_columns_to_end
from duewatch.operators.deliveries import (
    IS_MONTH_END,
    list_snapshot_dates,
    get_snapshots_as_of,
)
from duewatch.operators.distinct import deduplicate_and_select
from duewatch.operators.joins import lookup_join
from duewatch.plans.accounts import add_risk
from duewatch.plans.attempts import attempts_per_day
from duewatch.sources.tables import Tables


def estimate_trial_effects(
    trial: DataFrame, portfolio: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the extra call's effect on the cure rate by month and arrears age.

    Each observation is a member-month assigned to exactly one arm, with a known month-end age.
    ``omitted`` holds the grouping ID that identifies subtotal rows. A large ``balance_z`` indicates a
    sample ratio mismatch: the arm sizes differ by more than random assignment would explain.
    """
    assignments = (
        trial.filter("arm IN ('EXTRA', 'CONTROL')")
        .groupBy("member_id", *aliased_columns(snapshot_date="last_day(drawn_on)"))
        .agg(
            *aliased_columns(
                is_called="bool_or(arm = 'EXTRA')",
                is_control="bool_or(arm = 'CONTROL')",
            )
        )
        .filter("is_called <> is_control")
    )
    outcomes = (
        portfolio.filter(IS_MONTH_END)
        .groupBy("member_id", "snapshot_date")
        .agg(
            *aliased_columns(
                age_initial="max(age_initial)", is_cured="max(age_today) = 0"
            )
        )
        .filter("is_cured IS NOT NULL")
        .withColumn("age_capped", cap_value("age_initial", settings.age_cap))
        .selectExpr("*", "trunc(snapshot_date, 'month') AS month_start")
    )
    count_exprs = {
        "called": "count_if(is_called)",
        "controls": "count_if(is_control)",
        "called_cured": "count_if(is_called AND is_cured)",
        "controls_cured": "count_if(is_control AND is_cured)",
    }
    p1 = "try_divide(called_cured, called)"
    p0 = "try_divide(controls_cured, controls)"
    variance = f"try_divide({p1} * (1 - {p1}), called) + try_divide({p0} * (1 - {p0}), controls)"
    return (
        assignments.join(outcomes, ["member_id", "snapshot_date"])
        .cube("month_start", "age_capped")
        .agg(*aliased_columns(omitted="int(grouping_id())", **count_exprs))
        .selectExpr(
            "omitted",
            "month_start",
            "age_capped",
            *count_exprs,
            f"{p1} - {p0} AS effect",
            f"sqrt({variance}) AS std_error",
            "(called - controls) / sqrt(called + controls) AS balance_z",
        )
    )


def backtest_priorities(
    portfolio: DataFrame,
    segment_risk: DataFrame,
    contacts: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate attempts and outcomes by closed month and work priority, using point-in-time segment risk."""
    month_ends = portfolio.filter(
        f"{IS_MONTH_END} AND age_initial > 0 AND age_today IS NOT NULL"
    )
    band_expr = rules.amount_band(
        "overdue_period", settings.low_amount, settings.high_amount
    )
    account_cols = (
        "member_id",
        "segment",
        "age_initial",
        "age_today",
        "collected",
        "overdue_period",
    )
    accounts = (
        deduplicate_and_select(month_ends, "snapshot_date", *account_cols)
        .withColumnRenamed("snapshot_date", "report_date")
        .withColumn("amount_band", band_expr)
    )
    join_keys = ["report_date", "segment", "amount_band"]
    risks = get_snapshots_as_of(segment_risk, list_snapshot_dates(month_ends))
    priorities = (
        add_risk(accounts.select(*join_keys).distinct(), risks)
        .groupBy(*join_keys)
        .agg(*aliased_columns(work_priority="min(work_priority)"))
    )
    counts = {
        "accounts": "count(*)",
        "cured": "count_if(age_today = 0)",
        "worsened": "count_if(age_today > age_initial)",
    }
    member_outcomes = (
        lookup_join(accounts, priorities, join_keys)
        .groupBy(
            *aliased_columns(close_date="report_date"), "work_priority", "member_id"
        )
        .agg(
            *aliased_columns(
                **counts,
                collected="coalesce(sum(collected), 0)",
                due="sum(overdue_period)",
            )
        )
    )
    monthly_attempts = (
        attempts_per_day(contacts)
        .groupBy("member_id", *aliased_columns(close_date="last_day(contact_day)"))
        .agg(*aliased_columns(tries="sum(attempts)"))
    )
    return (
        lookup_join(member_outcomes, monthly_attempts, ["member_id", "close_date"])
        .groupBy("close_date", "work_priority")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in counts},
                members="count(member_id)",
                attempts="coalesce(sum(tries), 0)",
                members_attempted="count(tries)",
                recovery_rate="if(sum(due) > 0, sum(collected) / sum(due), NULL)",
            )
        )
    )


def backtest_cuts(portfolio: DataFrame, cut_calendar: DataFrame) -> DataFrame:
    """Compare the cut calendar with observed account aging for each snapshot, cut day and fall day.

    A cut is ``seen_passed`` once at least 10% of its accounts have aged. ``relabelled`` counts the
    accounts whose roll state would change if it were derived from that flag instead of the calendar.
    """
    age_cols = "age_initial", "age_today"
    valid_accounts = portfolio.filter(
        "age_initial IS NOT NULL AND age_today IS NOT NULL"
    )
    account_counts = (
        deduplicate_and_select(valid_accounts, "snapshot_date", "cut_text", *age_cols)
        .groupBy("snapshot_date", cut_day("cut_text").alias("cut_day"), *age_cols)
        .agg(*aliased_columns(alike="count(*)"))
    )
    joined = lookup_join(
        account_counts,
        cut_calendar.select("cut_day", "fall_day").distinct(),
        ["cut_day"],
    )
    scenarios = {"as_listed": "cut_passed", "if_passed": "true", "if_pending": "false"}

    def count_accounts_sql(condition: str) -> str:
        return f"sum(if({condition}, alike, 0))"

    seen_passed = f"10 * {count_accounts_sql('age_today > age_initial')} >= sum(alike)"
    mismatch_counts = (
        count_accounts_sql(f"NOT as_listed <=> {name}")
        for name in ("if_passed", "if_pending")
    )
    verdict_cases = [
        ("fall_day IS NULL", "unlisted"),
        ("cut_passed = seen_passed", "agrees"),
        ("seen_passed", "calendar_late"),
    ]
    cuts = (
        joined.withColumn("cut_passed", rules.cut_passed("fall_day", "snapshot_date"))
        .withColumns(
            {
                name: rules.roll_state(passed, *age_cols)
                for name, passed in scenarios.items()
            }
        )
        .groupBy("snapshot_date", "cut_day", "fall_day")
        .agg(
            *aliased_columns(
                accounts="sum(alike)",
                aged=count_accounts_sql("age_today > age_initial"),
                cut_passed="max(cut_passed)",
                seen_passed=seen_passed,
                relabelled=f"if({seen_passed}, {', '.join(mismatch_counts)})",
            )
        )
    )
    return move_columns_to_end(
        cuts.withColumn("verdict", first_match(verdict_cases, "calendar_early")),
        ["relabelled"],
    )


def call_trial_readout(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the randomised extra call's effect on the cure rate, its standard error and arm balance."""
    tables = Tables(spark, tables_dir)
    return estimate_trial_effects(
        tables.read("call_trial"), tables.read("portfolio"), settings
    )


def priority_backtest(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report contact attempts and account outcomes by work priority for each closed month."""
    inputs = Tables(spark, tables_dir).read_many(
        ["portfolio", "segment_risk", "contacts"]
    )
    return backtest_priorities(**inputs, settings=settings)


def cut_calendar_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each cut's accounts had actually aged when the calendar marked it as passed."""
    return backtest_cuts(
        **Tables(spark, tables_dir).read_many(["portfolio", "cut_calendar"])
    )
