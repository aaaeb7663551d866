"""Tests for recovery attribution and the cut calendar backtest, using hand-computed expected results."""

from __future__ import annotations

from datetime import date

from duewatch.analytics.attribution import recovery_attribution
from duewatch.analytics.evaluation import cut_calendar_backtest
from tests.building import account, attempt
from tests.by_hand import JUNE_END, RESPONSES, july, format_july_date


def test_each_payment_is_attributed_to_best_contact_in_its_period(expect):
    def make_snapshot_row(member_id, day, collected, **overrides):
        return account(member_id, snapshot_date=day, collected=collected, **overrides)

    portfolio = [
        make_snapshot_row(1, JUNE_END, 900.0),
        *[make_snapshot_row(1, july(4), 100.0)] * 2,
        make_snapshot_row(1, july(4), 20.0, zone="second account"),
        make_snapshot_row(1, july(10), None),
        make_snapshot_row(1, july(14), 500.0),
        make_snapshot_row(1, july(15), 450.0),
        make_snapshot_row(2, july(10), 0.0),
        make_snapshot_row(2, july(15), 7.0),
        make_snapshot_row(None, july(15), 1000.0),
    ]
    contacts = [
        attempt(
            "01", format_july_date(4), response="RELATIVE", agent="ana", action="call"
        ),
        attempt(
            "1", format_july_date(2), response="RELATIVE", agent="abe", action="call"
        ),
        attempt("1", format_july_date(5), response="PAYS", agent="bea", action="visit"),
        attempt("1", format_july_date(5), response="PAYS", agent=None, action="call"),
        attempt(
            "1", format_july_date(14), response="TALKS", agent="abe", action="call"
        ),
        attempt(
            "1", format_july_date(15), response="SILENCE", agent="abe", action="call"
        ),
        attempt("1", format_july_date(16), response="PAYS", agent="abe", action="call"),
        *(attempt("2", format_july_date(day), response=None) for day in (1, 11)),
        attempt("x", format_july_date(15), response="PAYS", agent="abe", action="call"),
    ]
    expected = [
        (date(2025, 6, 1), False, None, None, 1, 1, 900.0),
        (july(1), True, "ana", "call", 1, 1, 120.0),
        (july(1), True, "bea", "visit", 1, 1, 380.0),
        (july(1), False, None, None, 1, 1, -50.0),
        (july(1), True, None, None, 2, 1, 7.0),
    ]
    responses = [*RESPONSES, (None, None, 1, 0, 0), ("TALKS", 0, 0, 0, 0)]
    expect(
        recovery_attribution,
        expected,
        portfolio=portfolio,
        contacts=contacts,
        response_map=responses,
    )


def test_backtest_compares_cut_calendar_with_observed_aging(expect):
    def make_cut_accounts(cut_text, unchanged_count, aged_count, day=july(15)):
        ages = [1] * unchanged_count + [2] * aged_count
        return [
            account(n, cut_text=cut_text, age_today=age, snapshot_date=day)
            for n, age in enumerate(ages)
        ]

    portfolio = [
        *make_cut_accounts("Del 06 Al 05 del Mes", 9, 1) * 2,
        *make_cut_accounts("10", 10, 1),
        *make_cut_accounts("30", 2, 1, JUNE_END),
        *make_cut_accounts("never", 1, 1),
        account(None, cut_text="25", age_initial=9, age_today=8),
        account(99, cut_text="10", age_today=None),
    ]
    expected = [
        (july(15), 5, 6, 10, 1, True, True, "agrees", 0),
        (july(15), 5, 16, 10, 1, False, True, "calendar_late", 9),
        (july(15), 10, 15, 11, 1, True, False, "calendar_early", 10),
        (JUNE_END, 30, 31, 3, 1, False, True, "calendar_late", 2),
        (july(15), None, None, 2, 1, None, True, "unlisted", 2),
        (july(15), 25, None, 1, 0, None, False, "unlisted", 0),
    ]
    calendar = [(5, 6), (5, 6), (5, 16), (10, 15), (30, 31), (25, None)]
    expect(cut_calendar_backtest, expected, portfolio=portfolio, cut_calendar=calendar)
