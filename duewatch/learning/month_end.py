"""Predict month-end account outcomes from features available at the start of the month.

Models train on earlier month-end snapshots. The last month end before the run date is held
out and scored together with the current snapshot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal
from duewatch.learning.linear import FeatureSpec, predict_chance, predict_mean
from duewatch.operators.deliveries import IS_MONTH_END, latest_snapshot_date
from duewatch.operators.distinct import deduplicate_and_select
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

MONTH_START_COLUMNS = (
    "age_initial",
    "overdue_period",
    "segment",
    "auto_debit",
    "member_age",
    "stated_tenure",
    "region",
    "client_type",
)

# Numeric features are roughly centred, so a missing value behaves like a typical one.
ACCOUNT_FEATURES = FeatureSpec(
    numeric={
        "amount": "ln(overdue_period) - 12",
        "years_old": "if(member_age BETWEEN 14 AND 105, (member_age - 40) / 10, NULL)",
        "tenure": "log1p(stated_tenure) - 1.5",
    },
    categorical={
        "bills": "if(age_initial > 8, 8, age_initial)",
        "segment": "upper(trim(segment))",
        "auto_debit": "upper(trim(auto_debit))",
        "region": "upper(trim(region))",
        "client_type": "upper(trim(client_type))",
    },
)


def predict_cure_probability(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Predict the probability that an account in arrears at month start cures by month end."""
    examples_df = _build_examples(portfolio, "age_initial > 0", "age_today", settings)
    scored_df = predict_chance(
        examples_df, "if(is_training, age_today = 0, NULL)", "score"
    )
    return scored_df.filter("is_scored").selectExpr(
        "snapshot_date",
        "member_id",
        "age_initial",
        "if(is_held_out, age_today = 0, NULL) AS cured",
        "score",
    )


def forecast_balances(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Forecast the month-end overdue balance by modelling the relative change in the amount due."""
    examples_df = _build_examples(
        portfolio, "overdue_period > 0", "overdue_today", settings
    )
    relative_change = "if(is_training, overdue_today / overdue_period - 1, NULL)"
    scored_df = predict_mean(
        examples_df, relative_change, "change", weight="overdue_period"
    )
    return scored_df.filter("is_scored").selectExpr(
        "snapshot_date",
        "member_id",
        "overdue_period",
        "if(is_held_out, overdue_today, NULL) AS actual",
        "overdue_period * greatest(1 + change, 0) AS predicted",
    )


def _build_examples(
    portfolio: DataFrame, condition: str, outcome_col: str, settings: Settings
) -> DataFrame:
    holdout_date = literal(settings.month_start - timedelta(days=1))
    filtered_df = (
        portfolio.withColumn("latest", latest_snapshot_date(portfolio))
        .selectExpr(
            "*",
            f"{IS_MONTH_END} AND snapshot_date < {holdout_date} AS is_training",
            f"snapshot_date = {holdout_date} AS is_held_out",
            "is_held_out OR snapshot_date = latest AS is_scored",
        )
        .drop("latest")
        .filter(f"{condition} AND (is_training OR is_scored)")
    )
    split_cols = ("is_training", "is_held_out", "is_scored")
    accounts_df = deduplicate_and_select(
        filtered_df,
        "snapshot_date",
        "member_id",
        *MONTH_START_COLUMNS,
        outcome_col,
        *split_cols,
    )
    return ACCOUNT_FEATURES.add_to(materialize(accounts_df))


def learn_cure_propensity(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict cure probability per delinquent account, as an alternative to the priority matrix."""
    return predict_cure_probability(
        Tables(spark, tables_dir).read("portfolio"), settings
    )


def learn_month_end_overdue(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each account's overdue balance at month end."""
    return forecast_balances(Tables(spark, tables_dir).read("portfolio"), settings)
