"""Test each classification rule at, below and above its thresholds, and on null input."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import pytest

from duewatch import DateMode
from duewatch.functions import rules, scalars
from duewatch.plans.contacts import add_promise_status
from tests.building import TODAY, make_df

AS_OF = "DATE '2025-07-15'"


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression's value for each input row."""

    def assert_values(column, schema, expected):
        expected = {
            key if isinstance(key, tuple) else (key,): value
            for key, value in expected.items()
        }
        rows = make_df(spark, schema, expected).withColumn("result", column).collect()
        assert {row[:-1]: row.result for row in rows} == expected

    return assert_values


def get_expected_roll_state(cut_passed, initial_age, current_age):
    if cut_passed and current_age == 0:
        return "NORMALIZA"
    if None in (cut_passed, initial_age, current_age):
        return None
    if current_age > initial_age:
        return "DETERIORA"
    if cut_passed:
        return "MANTIENE" if current_age == initial_age else "MEJORA"
    if 0 <= current_age <= initial_age <= 7:
        return {0: "POR VENCER", 1: "MANTIENE"}.get(initial_age - current_age, "MEJORA")
    return None


def test_roll_state_for_every_pair_of_ages(check):
    ages = [None, -(2**31), *range(-1, 10), 2**31 - 1]
    expected = {
        case: get_expected_roll_state(*case)
        for case in product([True, False, None], ages, ages)
    }
    check(
        rules.roll_state("passed", "initial", "today"),
        "passed boolean, initial int, today int",
        expected,
    )


def test_cut_passed_includes_boundary_day(check):
    check(
        rules.cut_passed("day", AS_OF),
        "day int",
        {14: True, 15: True, 16: False, None: None},
    )


def test_amount_band_thresholds_belong_to_outer_bands(check):
    expected = {
        **dict.fromkeys([-1.0, 149767.5], "Monto Bajo"),
        **dict.fromkeys([149767.51, 222666.0, 416234.99], "Monto Medio"),
        416235.0: "Monto Alto",
        None: None,
    }
    check(rules.amount_band("amount", 149767.5, 416235.0), "amount double", expected)


def test_work_priority_for_every_risk_and_amount_band(check):
    bands = ["Monto Alto", "Monto Medio", "Monto Bajo", None]
    priority_matrix = {
        "Riesgo Alto": "112-",
        "Riesgo medio": "123-",
        "Riesgo bajo": "233-",
        "Riesgo alto": "----",
        None: "----",
    }
    expected = {
        (risk, band): None if level == "-" else f"Prioridad {level}"
        for risk, levels in priority_matrix.items()
        for band, level in zip(bands, levels, strict=True)
    }
    check(rules.work_priority("risk", "band"), "risk string, band string", expected)


@pytest.mark.parametrize(
    ("mode", "statuses"),
    [
        (
            DateMode.CALENDAR,
            ["Promesa rota", "Promesa Hoy", "Promesa Hoy", "Promesa pendiente", None],
        ),
        (
            DateMode.TEXT,
            [
                "Promesa pendiente",
                "Promesa pendiente",
                "Promesa Hoy",
                "Promesa rota",
                "Promesa rota",
            ],
        ),
    ],
)
def test_promise_status(spark, mode, statuses):
    promise_dates = ["30/06/2025", "15/07/2025", "15-07-2025", "01/08/2025", "", None]
    result_df = add_promise_status(
        make_df(spark, "promise_date string", zip(promise_dates)), mode, AS_OF
    )
    assert dict(result_df.collect()) == dict(
        zip(promise_dates, [*statuses, "Sin promesa"], strict=True)
    )


def test_promise_with_null_roll_state_counts_as_kept(check):
    expected = {
        **dict.fromkeys([(1, "MEJORA"), (1, None)], 1),
        **dict.fromkeys(
            [(1, "DETERIORA"), (1, "POR VENCER"), (0, "MEJORA"), (None, "MEJORA")], 0
        ),
    }
    check(
        rules.promise_kept("effective", "state"),
        "effective int, state string",
        expected,
    )


def test_contacts_stay_recent_for_four_days(check):
    expected = {
        **dict.fromkeys([date(2025, 7, 11), date(2025, 7, 20)], "GESTIONADO"),
        **dict.fromkeys([date(2025, 7, 10), None], "SIN_GESTION"),
    }
    check(rules.recent_contact("day", AS_OF, 4), "day date", expected)


def test_small_balance_applies_only_to_positive_amounts(check):
    expected = {
        0.01: "SI",
        3000.0: "SI",
        3000.01: "NO",
        0.0: None,
        -5.0: None,
        None: None,
    }
    check(rules.small_balance("owed", 3000.0), "owed double", expected)


def test_null_or_empty_response_is_treated_as_missing(check):
    check(
        rules.worked_flag("response"),
        "response string",
        {None: 0, "": 0, "SIN_GESTION": 0, " ": 1, "X": 1},
    )
    check(
        scalars.fill_blank("response", "none"),
        "response string",
        {None: "none", "": "none", " ": " "},
    )


def test_tenure_months_rounds_down_to_30_day_periods(check):
    days_to_months = {-1: -1, 0: 0, 29: 0, 30: 1, 209: 6, 210: 7}
    expected = {
        TODAY - timedelta(days=days): months for days, months in days_to_months.items()
    }
    check(rules.tenure_months("joined", AS_OF), "joined date", {**expected, None: None})


def test_tenure_band_defaults_to_longest_tenure(check):
    expected = {
        **dict.fromkeys([1, 6], "0 - 6 meses"),
        **dict.fromkeys([7, 12], "6 meses - 1 año"),
        **dict.fromkeys([13, 36], "1 año - 3 años"),
        **dict.fromkeys([37, 60], "3 años - 5 años"),
        **dict.fromkeys([61, 0, -1, None], "Mas de 5 Años"),
    }
    check(rules.tenure_band("months"), "months int", expected)


def test_cap_value_and_if_else_propagate_null(check):
    check(scalars.cap_value("age", 4), "age int", {3: 3, 4: 4, 5: 4, None: None})
    check(
        scalars.if_else("age = 1", "one", "other"),
        "age int",
        {1: "one", 2: "other", None: None},
    )


def test_first_match_evaluates_rules_in_order(check):
    column = scalars.first_match([("n > 5", "large"), ("n > 0", "small")], "none")
    check(column, "n int", {9: "large", 1: "small", 0: "none", None: "none"})
