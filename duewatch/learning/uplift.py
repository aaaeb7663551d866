"""Estimate the uplift in a member's cure probability from one additional contact attempt.

Collectors attempt difficult cases most often, so attempts and cures are negatively correlated in
the raw data. Whether an attempt connects, however, is largely random. The job therefore compares
members with the same number of attempts who were reached more or less often than expected, and
estimates uplift as the probability of a conversation times the effect of one.

The estimator is an R-learner (Nie and Wager, Biometrika 2021): it predicts both cure and reach,
then learns the treatment effect from the two residuals. Every model is cross-fitted on two folds
of members. The predicted effect is only used to split members into a more and a less responsive
group, whose effects are then estimated with a standard error (Chernozhukov et al., 2018).
If members who intend to pay are also more likely to answer, the effect is overestimated, so
validate its magnitude with a randomised trial, as ``call_trial_readout`` does.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.learning.linear import FeatureSpec, predict_chance, predict_mean
from duewatch.learning.month_end import ACCOUNT_FEATURES, MONTH_START_COLUMNS
from duewatch.operators.deliveries import IS_MONTH_END, latest_snapshot_date
from duewatch.operators.joins import lookup_join
from duewatch.plans.attempts import (
    deduplicate_attempts,
    flag_outcomes,
    add_parsed_columns,
)
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

_UPLIFT_FEATURES = FeatureSpec(
    numeric={
        **ACCOUNT_FEATURES.numeric,
        "effort": "ln(greatest(expected_attempts, 1))",
        "earlier_effort": "log1p(earlier_attempts)",
        "earlier_reach": "log1p(earlier_direct)",
    },
    categorical=ACCOUNT_FEATURES.categorical,
)
# Effect heterogeneity between members is weak, so regularise strongly towards the mean.
_EFFECT_REG_PARAM = 1.0


def estimate_uplift(
    portfolio: DataFrame,
    contacts: DataFrame,
    response_map: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Estimate the reach probability and uplift of one attempt for each member in arrears today.

    The treatment is the share of the month's attempts that connected, so a single conversation
    has less weight when more attempts are expected by month end. ``std_error`` is the standard
    error of ``uplift``. Both are null if there are no closed months to train on.
    """
    member_months = _build_member_months(portfolio, contacts, response_map, settings)
    df = materialize(_UPLIFT_FEATURES.add_to(member_months))
    df = _cross_fit(df, predict_chance, "cured", "expected_cure")
    df = _cross_fit(
        df, predict_mean, "if(cured IS NULL, NULL, reach)", "expected_reach"
    )
    df = df.selectExpr(
        "*", "int(cured) - expected_cure AS surprise", "reach - expected_reach AS luck"
    )
    df = _cross_fit(
        df,
        predict_mean,
        "try_divide(surprise, luck)",
        "promise",
        "luck * luck",
        _EFFECT_REG_PARAM,
    )
    fold_means = df.groupBy("half").agg(*aliased_columns(typical="avg(promise)"))
    df = lookup_join(df, fold_means, ["half"]).selectExpr(
        "*", "promise > typical AS is_responsive"
    )
    return lookup_join(
        df.filter("is_open"), _estimate_group_effects(df), ["is_responsive"]
    ).selectExpr(
        "member_id",
        "attempts AS attempts_this_month",
        "expected_attempts",
        "least(1, greatest(0, expected_reach)) AS reach_chance",
        "reach_chance * effect / (expected_attempts + 1) AS uplift",
        "reach_chance * effect_error / (expected_attempts + 1) AS std_error",
    )


def _cross_fit(
    df: DataFrame, predict: Callable[..., DataFrame], target: str, *predict_args: object
) -> DataFrame:
    """Add out-of-fold predictions, scoring each fold (``half``) with a model trained on the other."""
    first_fold, second_fold = (
        predict(df, f"if(half = {fold}, NULL, {target})", *predict_args).filter(
            f"half = {fold}"
        )
        for fold in (0, 1)
    )
    return materialize(first_fold.union(second_fold))


def _estimate_group_effects(df: DataFrame) -> DataFrame:
    """Regress the cure residual (``surprise``) on the reach residual (``luck``) in each group.

    Returns the slope, clipped to [-1, 1], and its heteroscedasticity-robust standard error.
    """
    slope = "try_divide(sum(surprise * luck), sum(luck * luck))"
    weighted_rss = f"""sum(pow(surprise * luck, 2)) - 2 * {slope} * sum(surprise * pow(luck, 3))
        + pow({slope}, 2) * sum(pow(luck, 4))"""
    return (
        df.filter("cured IS NOT NULL")
        .groupBy("is_responsive")
        .agg(
            *aliased_columns(
                effect=f"if(abs({slope}) > 1, sign({slope}), {slope})",
                effect_error=f"try_divide(sqrt(greatest({weighted_rss}, 0)), sum(luck * luck))",
            )
        )
    )


def _build_member_months(
    portfolio: DataFrame,
    contacts: DataFrame,
    response_map: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the member-month rows to score (``is_open``) and to train on (labelled by ``cured``)."""
    first_logged_month = contacts.selectExpr("trunc(date(min(logged_at)), 'month')")
    members = (
        portfolio.withColumn("latest", latest_snapshot_date(portfolio))
        .filter(f"member_id IS NOT NULL AND ({IS_MONTH_END} OR snapshot_date = latest)")
        .groupBy(
            "member_id",
            *aliased_columns(
                month="trunc(snapshot_date, 'month')",
                is_current="snapshot_date = latest",
            ),
        )
        .agg(
            *aliased_columns(
                **{name: f"max({name})" for name in (*MONTH_START_COLUMNS, "age_today")}
            )
        )
        .withColumn("first_month", first_logged_month.scalar())
        .filter(
            "if(is_current, age_today > 0, age_initial > 0 AND month >= first_month)"
        )
    )
    monthly_attempts = _aggregate_monthly_attempts(contacts, response_map, settings)
    today = settings.run_date
    remaining_fraction = (
        f"if(is_current, {1 - today.day / monthrange(today.year, today.month)[1]}D, 0)"
    )
    return lookup_join(members, monthly_attempts, ["member_id", "month"]).selectExpr(
        "member_id",
        *MONTH_START_COLUMNS,
        "pmod(xxhash64(member_id), 2) AS half",
        "coalesce(attempts, 0) AS attempts",
        f"coalesce(attempts, 0) + coalesce(earlier_attempts, 0) * {remaining_fraction} AS expected_attempts",
        "if(month > first_month, coalesce(earlier_attempts, 0), NULL) AS earlier_attempts",
        "if(month > first_month, coalesce(earlier_direct, 0), NULL) AS earlier_direct",
        "try_divide(direct, attempts) AS reach",
        "is_current AS is_open",
        "if(NOT is_current AND attempts > 0, age_today = 0, NULL) AS cured",
    )


def _aggregate_monthly_attempts(
    contacts: DataFrame, response_map: DataFrame, settings: Settings
) -> DataFrame:
    """Count attempts up to the run date per member and month, along with the prior month's counts."""
    attempts = add_parsed_columns(
        deduplicate_attempts(contacts), "member_id", "contact_day"
    )
    return (
        flag_outcomes(attempts, response_map)
        .filter(
            f"member_id IS NOT NULL AND contact_day <= {literal(settings.run_date)}"
        )
        .selectExpr("*", "explode(array(0, 1)) AS lag")
        .groupBy(
            "member_id",
            *aliased_columns(month="add_months(trunc(contact_day, 'month'), lag)"),
        )
        .agg(
            *aliased_columns(
                attempts="count_if(lag = 0)",
                direct="count_if(lag = 0 AND is_direct)",
                earlier_attempts="count_if(lag = 1)",
                earlier_direct="count_if(lag = 1 AND is_direct)",
            )
        )
    )


def learn_contact_uplift(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the input tables and estimate contact uplift for currently delinquent members."""
    tables = Tables(spark, tables_dir)
    return estimate_uplift(
        tables.read("portfolio"),
        tables.read("contacts"),
        tables.read("response_map"),
        settings,
    )
