"""Tests for the contact summary, using hand-written cases."""

from __future__ import annotations

from datetime import date

import pytest

from duewatch import DateMode, Settings
from duewatch.plans.contacts import summarise_contacts
from tests.building import TODAY, attempt, make_df
from tests.comparing import collect_sorted_rows

RESPONSES = [
    ("GOOD", 1, 1, 1, 1),
    ("POOR", 5, 0, 0, 0),
    ("TWICE", 3, 1, 1, 0),
    ("TWICE", 3, 1, 0, 0),
]


def collect_contact_summary(spark, attempts, *columns, mode=DateMode.CALENDAR):
    input_dfs = make_df(spark, "contacts", attempts), make_df(
        spark, "response_map", RESPONSES
    )
    return collect_sorted_rows(
        summarise_contacts(*input_dfs, Settings(TODAY, mode)), "debtor_id", *columns
    )


def test_selects_best_attempt_by_rank_then_date_then_text_columns(spark):
    attempts = [
        attempt("by rank", "14/07/2025", response="UNMAPPED"),
        attempt("by rank", "01/07/2025", response="POOR", reason="best"),
        attempt("by day", "unreadable"),
        attempt("by day", "30/06/2025"),
        attempt("by day", "2/7/2025", reason="best"),
        attempt("by text", action=None),
        attempt("by text", action="a"),
        attempt("by text", action="Z", reason="best"),
    ]
    assert [
        reason for _, reason in collect_contact_summary(spark, attempts, "reason")
    ] == ["best"] * 3


@pytest.mark.parametrize(
    ("mode", "despite_unreadable"),
    [(DateMode.CALENDAR, date(2025, 7, 10)), (DateMode.TEXT, None)],
)
def test_null_date_makes_last_contact_null(spark, mode, despite_unreadable):
    attempts = [attempt("1"), attempt("1", None), attempt("2"), attempt("2", "45843")]
    assert collect_contact_summary(spark, attempts, "last_contact", mode=mode) == [
        ("1", None),
        ("2", despite_unreadable),
    ]


def test_response_with_two_mappings_counts_twice(spark):
    attempts = [attempt("1", response="TWICE")] * 3
    assert collect_contact_summary(
        spark, attempts, "contact_count", "direct_contact"
    ) == [("1", 2, 0)]


def test_deduplication_compares_full_note_text(spark):
    notes = [None, "", "x" * 25_000, "x" * 25_000, "x" * 24_999 + "y"]
    attempts = [attempt("1", note=note) for note in notes]
    assert collect_contact_summary(spark, attempts, "contact_count") == [("1", 4)]


def test_groups_by_raw_debtor_id(spark):
    expected = [("007", 7), ("7", 7), ("?", None), (None, None)]
    assert (
        collect_contact_summary(
            spark, [attempt(debtor_id) for debtor_id, _ in expected], "member_id"
        )
        == expected
    )
