"""Monthly roll rates between arrears ages, with projections and cure probabilities derived from them.

The portfolio is aggregated into one small monthly transition matrix per segment, stored in one row.
The Markov chain calculations use array functions on that row, so all segments run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import aliased_columns, sql_in
from duewatch.functions.rules import LAST_CAMPAIGN_AGE
from duewatch.operators.deliveries import (
    IS_MONTH_END,
    list_snapshot_dates,
    latest_snapshot_date,
)
from duewatch.operators.distinct import deduplicate_and_select
from duewatch.sources.tables import Tables


def count_age_transitions(
    portfolio: DataFrame, group_cols: list[str], age_cap: int
) -> DataFrame:
    """Count distinct accounts and sum their overdue amounts by month-start age and snapshot age."""
    valid_accounts = portfolio.filter("age_initial >= 0 AND age_today >= 0")
    ages = aliased_columns(
        from_age=f"least(age_initial, {age_cap})", to_age=f"least(age_today, {age_cap})"
    )
    return (
        deduplicate_and_select(
            valid_accounts, *group_cols, "age_initial", "age_today", "overdue_period"
        )
        .groupBy(*group_cols, *ages)
        .agg(
            *aliased_columns(
                accounts="count(*)", overdue_period="coalesce(sum(overdue_period), 0)"
            )
        )
    )


def compute_monthly_roll_rates(portfolio: DataFrame, age_cap: int) -> DataFrame:
    """Compute roll rates from each month's last snapshot, including incomplete months."""
    close_dates = {(day.year, day.month): day for day in list_snapshot_dates(portfolio)}
    closing_snapshots = portfolio.filter(sql_in("snapshot_date", close_dates.values()))
    from_age_total = "sum(accounts) OVER (PARTITION BY close_date, from_age)"
    return (
        count_age_transitions(closing_snapshots, ["snapshot_date"], age_cap)
        .withColumnRenamed("snapshot_date", "close_date")
        .selectExpr("*", f"accounts / {from_age_total} AS roll_rate")
    )


def project_arrears(portfolio: DataFrame, age_cap: int, months: int = 12) -> DataFrame:
    """Project expected account counts by segment and age for each month from the latest month end."""
    month_ends = portfolio.filter(IS_MONTH_END)
    transitions = (
        count_age_transitions(month_ends, ["segment", "snapshot_date"], age_cap)
        .withColumn("latest", latest_snapshot_date(month_ends))
        .groupBy("segment", "from_age", "to_age")
        .agg(
            *aliased_columns(
                accounts="sum(accounts)",
                current="sum(if(snapshot_date = latest, accounts, 0))",
            )
        )
    )
    ages = f"sequence(0, {age_cap})"
    accounts_at_age = _array_sum_sql(
        "transform(cells, cell -> if(cell.to_age = age, cell.current, 0))"
    )
    initial_state = f"transform({ages}, age -> {accounts_at_age})"
    inflow = _array_sum_sql(
        "zip_with(element_at(path, -1), chances, (held, row) -> held * row[age])"
    )
    projection = f"""aggregate(array_repeat(0, {months}), array(start),
        (path, month) -> array_append(path, transform({ages}, age -> {inflow})))"""
    return (
        _build_transition_matrices(transitions, age_cap)
        .selectExpr("segment", "chances", f"{initial_state} AS start")
        .filter("array_max(start) > 0")
        .selectExpr("segment", f"posexplode({projection}) AS (months_ahead, expected)")
        .selectExpr(
            "segment",
            "months_ahead",
            "posexplode(expected) AS (arrears_age, expected_accounts)",
        )
    )


def solve_cure_probabilities(
    portfolio: DataFrame, loss_age: int = LAST_CAMPAIGN_AGE + 1
) -> DataFrame:
    """Compute the probability of reaching age 0 before ``loss_age``, per segment and age.

    Uses state elimination: each intermediate age is removed in turn and its inflow is redistributed
    over its outgoing transitions, or sent to ``loss_age`` if it has none. No subtraction is needed,
    so an unreachable cure has a probability of exactly 0 and closed cycles need no special handling.
    """
    transitions = count_age_transitions(
        portfolio.filter(IS_MONTH_END), ["segment"], loss_age
    )
    outflow = _array_sum_sql(
        "transform(matrix[age], (chance, other) -> if(other = age, 0, chance))"
    )
    exit_probability = f"coalesce(try_divide(matrix[age][target], {outflow}), double(target = {loss_age}))"
    reduced_matrix = f"""aggregate(sequence(1, {loss_age - 1}), chances, (matrix, age) ->
        transform(matrix, row -> transform(row, (direct, target) ->
            if(target = age, 0, direct + row[age] * {exit_probability}))))"""
    return (
        _build_transition_matrices(transitions, loss_age)
        .selectExpr(
            "segment", "counts", f"posexplode({reduced_matrix}) AS (arrears_age, fates)"
        )
        .selectExpr(
            "segment",
            "arrears_age",
            f"bigint({_array_sum_sql('counts[arrears_age]')}) AS moves",
            "least(fates[0], 1) AS cure_probability",
        )
        .filter(f"arrears_age BETWEEN 1 AND {loss_age - 1} AND moves > 0")
    )


def _build_transition_matrices(transitions: DataFrame, age_cap: int) -> DataFrame:
    """Build each segment's transition count (``counts``) and probability (``chances``) matrices.

    Both are indexed by ``[from_age][to_age]``. An age with no observed outgoing transitions is absorbing.
    """
    cell_count = "get(filter(cells, c -> c.from_age = a AND c.to_age = b), 0).accounts"
    ages = f"sequence(0, {age_cap})"
    counts = (
        f"transform({ages}, a -> transform({ages}, b -> coalesce({cell_count}, 0)))"
    )
    probabilities = f"""transform(counts, (row, a) ->
        transform(row, (n, b) -> coalesce(try_divide(n, {_array_sum_sql("row")}), double(a = b))))"""
    return (
        # Ages are capped, so collect_list holds at most (age_cap + 1) ** 2 cells per segment.
        transitions.groupBy("segment")
        .agg(*aliased_columns(cells="collect_list(struct(*))"))
        .selectExpr("*", f"{counts} AS counts")
        .selectExpr("*", f"{probabilities} AS chances")
    )


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"


def roll_rate_matrix(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how accounts and overdue amounts moved between arrears ages at each monthly close."""
    return compute_monthly_roll_rates(
        Tables(spark, tables_dir).read("portfolio"), settings.age_cap
    )


def arrears_projection(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each segment's accounts by arrears age over twelve months, assuming constant roll rates."""
    return project_arrears(
        Tables(spark, tables_dir).read("portfolio"), settings.age_cap
    )


def eventual_cure_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the probability that an account cures before it ages beyond the last campaign."""
    return solve_cure_probabilities(Tables(spark, tables_dir).read("portfolio"))
