"""Attribution analyses that join contact attempts and payment promises to portfolio snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns
from duewatch.functions.scalars import first_match
from duewatch.operators.asof import asof_join_forward, asof_join_backward
from duewatch.operators.distinct import deduplicate_and_select
from duewatch.operators.joins import null_safe_join, lookup_join
from duewatch.operators.ordering import ascending, sort_key_struct, descending
from duewatch.plans.attempts import attempts_per_day, add_parsed_columns
from duewatch.sources.tables import Tables

_BEST_CONTACT_ORDER = [
    *ascending("response_rank"),
    *descending("contact_day"),
    *ascending("agent", "action"),
]


def evaluate_promise_outcomes(contacts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Compare the balance as of each promise's creation with the first one after its due date."""
    promises = _extract_promises(contacts).drop("agent").distinct()
    balances = (
        portfolio.filter("member_id IS NOT NULL AND overdue_today IS NOT NULL")
        .groupBy("member_id", "snapshot_date")
        .agg(*aliased_columns(balance="max(overdue_today)"))
    )
    with_prior_balance = asof_join_backward(promises, balances, "made_on", "before")
    outcome_rules = [
        ("overdue_after < overdue_before", "reduced"),
        ("overdue_after >= overdue_before", "not_reduced"),
    ]
    return (
        asof_join_forward(with_prior_balance, balances, "due_on", "after")
        .selectExpr(
            *promises.columns,
            "before.snapshot_date AS before_date",
            "before.balance AS overdue_before",
            "after.snapshot_date AS after_date",
            "after.balance AS overdue_after",
        )
        .withColumn("outcome", first_match(outcome_rules, "unknown"))
    )


def compute_collector_reliability(
    contacts: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Compute each collector's share of promises with a known outcome that reduced the balance.

    ``reliability`` is the lower bound of the share's 95% Wilson score interval, which keeps
    collectors with small samples from ranking first by chance.
    """
    agent_promises = _extract_promises(contacts.filter("agent IS NOT NULL")).distinct()
    outcomes = evaluate_promise_outcomes(contacts, portfolio)
    z = 1.96
    margin_sql = f"{z} * sqrt(reduced * (1 - reduced_share) + {z * z / 4}D)"
    return (
        lookup_join(agent_promises, outcomes, ["member_id", "made_on", "due_on"])
        .groupBy("agent")
        .agg(
            *aliased_columns(
                promises="count(*)",
                checked="count_if(outcome <> 'unknown')",
                reduced="count_if(outcome = 'reduced')",
            )
        )
        .selectExpr("*", "try_divide(reduced, checked) AS reduced_share")
        .selectExpr(
            "*",
            f"(reduced + {z * z / 2}D - {margin_sql}) / (checked + {z * z}D) AS reliability",
        )
    )


def compute_period_payments(portfolio: DataFrame) -> DataFrame:
    """Compute each member's payments (``receipt``) per period from ``first_day`` to ``last_day``.

    ``collected`` is a month-to-date total, so ``receipt`` is the change since its previous
    non-null snapshot in the same month. Refunds and corrections produce negative values.
    """
    valid_rows = portfolio.filter("member_id IS NOT NULL AND collected IS NOT NULL")
    totals = (
        deduplicate_and_select(valid_rows, "member_id", "snapshot_date", "collected")
        .groupBy(
            "member_id",
            *aliased_columns(
                month_start="trunc(snapshot_date, 'month')", last_day="snapshot_date"
            ),
        )
        .agg(*aliased_columns(total="sum(collected)"))
    )
    month_window = "OVER (PARTITION BY member_id, month_start ORDER BY last_day)"
    return totals.selectExpr(
        "member_id",
        "month_start",
        f"coalesce(date_add(lag(last_day) {month_window}, 1), month_start) AS first_day",
        "last_day",
        f"total - lag(total, 1, 0D) {month_window} AS receipt",
    )


def attribute_payments(
    portfolio: DataFrame, contacts: DataFrame, response_map: DataFrame
) -> DataFrame:
    """Aggregate monthly payments by the collector and channel of each period's best contact, if any.

    Only attempts that reached someone count. They are pre-aggregated to the best contact per
    member and day, so each period joins to at most a month of daily rows, even for skewed keys.
    """
    contacted_responses = response_map.filter("contacted = 1")
    response_ranks = contacted_responses.groupBy("response").agg(
        *aliased_columns(response_rank="min(response_rank)")
    )
    ranked_contacts = add_parsed_columns(
        null_safe_join(contacts, response_ranks, ["response"], "inner"),
        "member_id",
        "contact_day",
    )
    best_daily_contacts = (
        ranked_contacts.filter("member_id IS NOT NULL AND contact_day IS NOT NULL")
        .groupBy(*aliased_columns(debtor="member_id", day="contact_day"))
        .agg(
            *aliased_columns(
                best=f"min({sort_key_struct(ranked_contacts, _BEST_CONTACT_ORDER)})"
            )
        )
    )
    same_member_month = "debtor = member_id AND trunc(day, 'month') = month_start"
    attribution_cols = aliased_columns(
        attributed="best IS NOT NULL", agent="best.agent", action="best.action"
    )
    return (
        compute_period_payments(portfolio)
        .join(
            best_daily_contacts,
            F.expr(f"{same_member_month} AND day BETWEEN first_day AND last_day"),
            "left",
        )
        .groupBy("member_id", "month_start", "last_day")
        .agg(*aliased_columns(best="min(best)", receipt="min(receipt)"))
        .groupBy("month_start", *attribution_cols)
        .agg(
            *aliased_columns(
                periods="count(*)",
                members="count(DISTINCT member_id)",
                amount="sum(receipt)",
            )
        )
    )


def _extract_promises(contacts: DataFrame) -> DataFrame:
    return (
        add_parsed_columns(contacts.filter("promise_date IS NOT NULL"))
        .selectExpr(
            "member_id", "contact_day AS made_on", "promise_day AS due_on", "agent"
        )
        .filter("member_id IS NOT NULL AND due_on >= made_on")
    )


def attribute_effort(contacts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Aggregate contact attempts by month and the member's campaign as of the attempt date."""
    campaigns = (
        portfolio.filter("member_id IS NOT NULL")
        .groupBy("member_id", "snapshot_date")
        .agg(*aliased_columns(campaign="min(campaign)"))
    )
    group_cols = aliased_columns(
        month_start="trunc(contact_day, 'month')",
        in_portfolio="seen IS NOT NULL",
        campaign="seen.campaign",
    )
    return (
        asof_join_backward(attempts_per_day(contacts), campaigns, "contact_day", "seen")
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                attempts="sum(attempts)",
                members="count(DISTINCT member_id)",
                promises="sum(promises)",
            )
        )
    )


def promise_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether the overdue balance fell by the first snapshot after each promise was due."""
    tables = Tables(spark, tables_dir)
    return evaluate_promise_outcomes(tables.read("contacts"), tables.read("portfolio"))


def collector_promise_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score collectors by promise-to-payment conversion, since raw counts reward unpaid promises."""
    tables = Tables(spark, tables_dir)
    return compute_collector_reliability(
        tables.read("contacts"), tables.read("portfolio")
    )


def contact_effort_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count attempts per month and campaign, using the member's campaign as of each attempt."""
    tables = Tables(spark, tables_dir)
    return attribute_effort(tables.read("contacts"), tables.read("portfolio"))


def recovery_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute payments between snapshots to the collector and channel of the best contact."""
    return attribute_payments(
        **Tables(spark, tables_dir).read_many(["portfolio", "contacts", "response_map"])
    )
