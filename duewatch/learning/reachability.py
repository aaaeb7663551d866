"""Model the probability that a contact attempt reaches the debtor directly.

This is an empirical-Bayes logistic model with a per-debtor effect. It has one parameter per
member, so it is fitted with aggregations and applied with joins, and is never collected to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.operators.joins import lookup_join
from duewatch.plans.attempts import (
    deduplicate_attempts,
    flag_outcomes,
    add_parsed_columns,
)
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

# Number of attempts at which a channel's or channel-hour's observed rate gets 50% of the weight.
_CHANNEL_PRIOR_WEIGHT = 10
_HOUR_PRIOR_WEIGHT = 100
# Prior precision (inverse variance) of the per-debtor log-odds.
_DEBTOR_PRIOR_WEIGHT = 1.5


def score_attempts(
    contacts: DataFrame, response_map: DataFrame, settings: Settings
) -> DataFrame:
    """Score this month's contact attempts with a model trained on earlier attempts."""

    def prepare_attempts(condition: str) -> DataFrame:
        attempts_df = add_parsed_columns(
            deduplicate_attempts(contacts.filter(condition)), "member_id"
        )
        return flag_outcomes(attempts_df, response_map).selectExpr(
            "*", "hour(logged_at) AS hour"
        )

    is_training = f"logged_at < TIMESTAMP_NTZ {literal(str(settings.month_start))}"
    history_df = materialize(
        prepare_attempts(is_training)
        .groupBy("member_id", "action", "hour")
        .agg(*aliased_columns(tries="count(*)", hits="count_if(is_direct)"))
    )
    # Materialize so Spark knows this table's size and can broadcast it without shuffling the log.
    rates_df = materialize(
        history_df.groupBy("action", "hour").agg(
            *aliased_columns(tries="sum(tries)", hits="sum(hits)")
        )
    )
    holdout_df = _add_baseline_rate(prepare_attempts(f"NOT {is_training}"), rates_df)
    odds = "baseline / (1 - baseline) * coalesce(odds_ratio, 1)"
    return lookup_join(
        holdout_df, _estimate_debtor_effects(history_df, rates_df), ["member_id"]
    ).selectExpr(
        "debtor_id",
        "logged_at",
        "action",
        "is_direct",
        f"1 - 1 / (1 + {odds}) AS score",
    )


def _estimate_debtor_effects(history_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Estimate each debtor's Mantel-Haenszel odds ratio against the baseline, shrunk towards 1."""
    numerator = f"sum(hits * (1 - baseline)) + {_DEBTOR_PRIOR_WEIGHT}"
    denominator = f"sum((tries - hits) * baseline) + {_DEBTOR_PRIOR_WEIGHT}"
    return (
        _add_baseline_rate(history_df.filter("member_id IS NOT NULL"), rates_df)
        .groupBy("member_id")
        .agg(*aliased_columns(odds_ratio=f"({numerator}) / ({denominator})"))
    )


def _add_baseline_rate(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the channel-hour rate, shrunk towards the channel rate and in turn the overall rate."""
    overall_rate_df = rates_df.selectExpr(
        "(coalesce(sum(hits), 0) + 1) / (coalesce(sum(tries), 0) + 2)"
    )
    df = df.withColumn("baseline", overall_rate_df.scalar())
    for keys, prior_weight in (
        (["action"], _CHANNEL_PRIOR_WEIGHT),
        (["action", "hour"], _HOUR_PRIOR_WEIGHT),
    ):
        counts_df = rates_df.groupBy(*keys).agg(
            *aliased_columns(seen_tries="sum(tries)", seen_hits="sum(hits)")
        )
        smoothed_rate = f"coalesce((seen_hits + {prior_weight} * baseline) / (seen_tries + {prior_weight}), baseline)"
        df = lookup_join(df, counts_df, keys).withColumn(
            "baseline", F.expr(smoothed_rate)
        )
        df = df.drop("seen_tries", "seen_hits")
    return df


def learn_direct_contact(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability of direct contact by debtor, channel and hour."""
    tables = Tables(spark, tables_dir)
    return score_attempts(
        tables.read("contacts"), tables.read("response_map"), settings
    )
