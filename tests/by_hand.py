"""Shared constants and helpers for tests with manually computed expected rows."""

from __future__ import annotations

from datetime import date

CAMPAIGN = "CSS MORA 2"
MAY_END = date(2025, 5, 31)
JUNE_END = date(2025, 6, 30)
# In order: promise to pay, direct contact, third-party contact, no answer.
RESPONSES = [
    ("PAYS", 1, 1, 1, 1),
    ("TALKS", 2, 1, 1, 0),
    ("RELATIVE", 3, 1, 0, 0),
    ("SILENCE", 4, 0, 0, 0),
]


def july(day: int) -> date:
    return date(2025, 7, day)


def format_july_date(day: int) -> str:
    """Format a day in July 2025 as dd/MM/yyyy, the format agents enter."""
    return f"{day:02d}/07/2025"
