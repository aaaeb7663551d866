"""Test contact and snapshot analytics and streaming jobs against hand-computed rows."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from duewatch.analytics import attribution, handover, outreach
from duewatch.plans.contacts import contact_history_ranked
from duewatch.steps.values import contact_ages
from duewatch.streaming.contacts import stream_daily_activity
from tests.building import TODAY, account, attempt, newly_delinquent
from tests.by_hand import JUNE_END, RESPONSES, july, format_july_date


def make_balance_rows(*rows: tuple) -> list[dict]:
    return [
        account(m, snapshot_date=july(day), overdue_today=amount)
        for m, day, amount in rows
    ]


def test_contact_history_ranked(expect):
    expect(
        contact_history_ranked,
        [
            (1, "10", 1, 1, july(1), "PAYS", None, None, None, 4, july(9)),
            (2, "10", 2, 4, july(3), "SILENCE", "CALL", None, None, 4, july(9)),
            (3, "10", 3, 4, july(2), "SILENCE", None, None, None, 4, july(9)),
            (4, "10", 4, None, july(9), "?", None, None, None, 4, july(9)),
            (5, "9", 1, None, july(5), None, None, None, None, 2, None),
            (6, "9", 2, None, None, None, None, None, None, 2, None),
            (7, None, 1, None, july(10), None, None, None, None, 1, july(10)),
        ],
        contacts=[
            *(
                attempt(None),
                attempt("9", None),
                attempt("9", format_july_date(5)),
                attempt("9", format_july_date(5)),
            ),
            attempt("10", format_july_date(9), response="?"),
            attempt("10", format_july_date(2), response="SILENCE"),
            attempt("10", format_july_date(3), response="SILENCE", action="CALL"),
            attempt("10", format_july_date(1), response="PAYS"),
        ],
        response_map=RESPONSES,
    )


def test_channel_effectiveness(expect):
    expect(
        outreach.channel_effectiveness,
        [
            (july(7), "CALL", 4, 3, 2, 1, 1, 0.5, 0.5),
            (july(14), "CALL", 1, 0, 0, 0, 0, 0.0, None),
            (None, None, 1, 0, 0, 0, 0, 0.0, None),
        ],
        contacts=[
            *[
                attempt(
                    "1",
                    format_july_date(7),
                    action="CALL",
                    response="PAYS",
                    promise_date=format_july_date(20),
                )
            ]
            * 2,
            *(
                attempt(None, format_july_date(13), action="CALL", response=r)
                for r in ("TALKS", "RELATIVE", "?")
            ),
            attempt("1", format_july_date(14), action="CALL", promise_date="soon"),
            attempt("1", "45843"),
        ],
        response_map=RESPONSES * 2,
    )


def test_top_nonpayment_reasons(expect):
    reasons = [
        (1, 1, "a"),
        (1, 2, "d"),
        (2, 1, "d"),
        (2, 2, ""),
        (3, 1, "c"),
        (3, 1, "e"),
    ]
    reasons += [(4, 1, "b"), (5, 1, "a"), (6, 1, "a")]
    expect(
        outreach.top_nonpayment_reasons,
        [
            ("P", 1, "d", 2, 0.4),
            ("P", 2, "a", 1, 0.2),
            ("P", 3, "b", 1, 0.2),
            (None, 1, "a", 1, 1.0),
        ],
        contacts=[
            attempt(str(m), format_july_date(day), reason=reason)
            for m, day, reason in reasons
        ],
        profiles=[
            *((str(m), "P", TODAY) for m in (1, 1, 2, 3, 4, 5)),
            ("6", "P", JUNE_END),
        ],
    )


def test_promise_outcomes(expect):
    promises = [
        ("1", 1, 4),
        ("01", 1, 4),
        ("1", 2, 3),
        ("1", 9, 9),
        ("1", 5, 4),
        ("x", 1, 4),
    ]
    expect(
        attribution.promise_outcomes,
        [
            (1, july(1), july(4), july(1), 100.0, july(9), 99.0, "reduced"),
            (1, july(2), july(3), july(1), 100.0, july(4), 100.0, "not_reduced"),
            (1, july(9), july(9), july(9), 99.0, None, None, "unknown"),
        ],
        contacts=[
            attempt(m, format_july_date(day), promise_date=format_july_date(due_day))
            for m, day, due_day in promises
        ],
        portfolio=make_balance_rows(
            (1, 1, 100.0), (1, 4, 100.0), (1, 4, 1.0), (1, 6, None), (1, 9, 99.0)
        ),
    )


def test_collector_promise_reliability(expect):
    promises = [
        ("1", "a"),
        ("1", "a"),
        ("2", "a"),
        ("3", "a"),
        ("1", "b"),
        ("3", "c"),
        ("1", None),
    ]
    z = 1.96
    expect(
        attribution.collector_promise_reliability,
        [
            ("a", 3, 2, 1, 0.5, 0.5 - z / 2 / (2 + z * z) ** 0.5),
            ("b", 1, 1, 1, 1.0, 1 / (1 + z * z)),
            ("c", 1, 0, 0, None, None),
        ],
        contacts=[
            attempt(
                m, format_july_date(2), promise_date=format_july_date(3), agent=agent
            )
            for m, agent in promises
        ],
        portfolio=make_balance_rows((1, 1, 9.0), (1, 4, 8.0), (2, 1, 9.0), (2, 4, 9.0)),
    )


def test_contact_effort_by_campaign(expect):
    assignments = [(1, 2, "B"), (1, 2, "A"), (1, 9, None), (2, 2, "A")]
    expect(
        attribution.contact_effort_by_campaign,
        [
            (july(1), False, None, 1, 1, 0),
            (july(1), True, "A", 3, 2, 1),
            (date(2025, 8, 1), True, None, 1, 1, 0),
        ],
        portfolio=[
            account(m, snapshot_date=july(day), campaign=c) for m, day, c in assignments
        ],
        contacts=[
            *(
                attempt("1", day)
                for day in (
                    format_july_date(1),
                    format_july_date(2),
                    format_july_date(2),
                    format_july_date(8),
                    "1/8/2025",
                    None,
                )
            ),
            attempt("2", format_july_date(20), promise_date=format_july_date(21)),
        ],
    )


def test_unanswered_streaks(expect):
    # One character per day from July 1: "." is unanswered, "A" is answered, " " is no attempt.
    timelines = {"1": "......A... ..  A", "2": ".......A....", "3": "....."}
    expect(
        outreach.unanswered_streaks,
        [(1, 12, 5, 6, july(7)), (3, 5, 5, 5, None)],
        contacts=[
            attempt(debtor_id, format_july_date(day), response=response)
            for debtor_id, timeline in timelines.items()
            for day, symbol in enumerate(timeline, 1)
            for response in {
                ".": ["SILENCE", "?"],
                "A": ["SILENCE", "RELATIVE"],
                " ": [],
            }[symbol]
        ],
        response_map=RESPONSES,
    )


def test_contact_pressure(expect):
    daily_counts = [
        ("1", 1, 4),
        ("01", 7, 4),
        ("1", 8, 4),
        ("2", 1, 4),
        ("2", 8, 4),
        ("3", 1, 7),
    ]
    attempts = [
        attempt(m, format_july_date(day), note=str(n))
        for m, day, count in daily_counts
        for n in range(count)
    ]
    expect(outreach.contact_pressure, [(1, 8, july(7), 2, 12)], contacts=attempts * 2)


def test_ledger_response_times(expect):
    attempts = [
        ("1", 3, "TALKS"),
        ("1", 4, "SILENCE"),
        ("1", 6, "TALKS"),
        ("2", 16, "TALKS"),
    ]
    expect(
        handover.ledger_response_times,
        [(1, july(4), 11, 0, 2), (2, TODAY, 0, None, None)],
        portfolio=[
            newly_delinquent(1, snapshot_date=july(4)),
            *map(newly_delinquent, (1, 2, 3, None)),
        ],
        ledger=[newly_delinquent(3)],
        contacts=[
            attempt(m, format_july_date(day), response=response)
            for m, day, response in attempts
        ],
        response_map=RESPONSES,
    )


def test_daily_activity(expect):
    midnight = datetime(2025, 7, 11)
    expect(
        stream_daily_activity,
        [(july(10), "a", 2, 1, 1, 1), (None, None, 1, 0, 0, 0)],
        contacts=[
            *[
                attempt(
                    "1", agent="a", response="TALKS", promise_date=format_july_date(12)
                )
            ]
            * 2,
            attempt(
                "2",
                agent="a",
                response="RELATIVE",
                promise_date="?",
                logged_at=midnight,
            ),
            attempt("3", None),
        ],
        response_map=RESPONSES * 2,
    )


def test_contact_ages_from_yesterday(expect):
    expect(
        partial(contact_ages, shift=1),
        [("1", JUNE_END, 14), ("1", july(14), 0), ("1", TODAY, -1), ("1", None, None)],
        contacts=[
            attempt("1", day)
            for day in (
                "30/6/2025",
                format_july_date(14),
                format_july_date(15),
                "31/6/2025",
            )
        ],
    )
