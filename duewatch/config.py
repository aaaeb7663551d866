"""Run date and business policy settings shared by all jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from enum import StrEnum
from typing import Any

# Client types and membership statuses in scope for collections, as spelled in the portfolio.
CLIENT_TYPES = ("Mixto (Asociado/Cliente)", "Solo Asociado")
STATUSES = ("Activo Normal", "Activo Cobranza Interna", "Inactivo", "Receso")

# Campaigns included in the contact centre's daily report.
REPORT_CAMPAIGNS = (
    "CSS MORA 2",
    "CSS MORA 3",
    "CSS MORA 4",
    "CSS MORA 5",
    "CSS MORA 6",
    "CSS MORA 7",
    "CSSMORA1CORTE5",
    "CSSMORA1CORTE10",
    "CSSMORA1CORTE15",
    "CSSMORA1CORTE20",
    "CSSMORA1CORTE25",
    "CSSMORA1CORTE30",
    "REG BOGOTA",
    "REG CALI",
    "REG CARIBE",
    "REG EJECAFETERO",
    "REG MEDELLIN",
    "REG PALMIRA",
    "CSSCUOTA0HASTA6",
)

# Campaigns in the working population that are excluded from the daily report.
UNREPORTED_CAMPAIGNS = (
    "CARTERA CASTIGO",
    "CSSALTAPRIORID",
    "CSSBAJAPRIORID",
    "MORA 1 CR",
    "MORA 2 - 3 CR",
    "MORA >= 4 CR",
)


class DateMode(StrEnum):
    """Comparison mode for the day/month/year strings in the contact log.

    ``TEXT`` compares them lexicographically, so 30 June sorts after 12 July. It exists to
    reproduce and reconcile reports that were published that way.
    """

    CALENDAR = "calendar"
    TEXT = "text"


@dataclass(frozen=True)
class Settings:
    """All parameters that affect job results. Jobs use ``run_date``, never the system clock."""

    run_date: date
    date_mode: DateMode = DateMode.CALENDAR
    # Whether to use null-safe joins on id, so an account with a null id matches the contacts,
    # offers, enrolment date and profiles whose id is missing or unparseable.
    match_null_ids: bool = True

    client_types: tuple[str, ...] = CLIENT_TYPES
    statuses: tuple[str, ...] = STATUSES
    report_campaigns: tuple[str, ...] = REPORT_CAMPAIGNS
    unreported_campaigns: tuple[str, ...] = UNREPORTED_CAMPAIGNS

    # Cohort filter for the first-seen ledger, and the assignments for accounts with exactly
    # one overdue bill versus any other number.
    cohort_campaign: str = "MORA 0 CR"
    cohort_portfolio_type: str = "M"
    ledger_team: str = "CSS"
    one_bill_campaign: str = "CSSMORA1CORTE5"
    one_bill_assignee: str = "assignee_1"
    other_bills_campaign: str = "CSS MORA 2"
    other_bills_assignee: str = "assignee_2"

    low_amount: float = 149767.5
    high_amount: float = 416235.0
    small_balance_limit: float = 3000.0
    recent_contact_days: int = 4
    age_cap: int = 4

    # Organisation name as it appears in the worksheet header for ``stated_tenure``.
    organisation: str = "LA ENTIDAD"
    export_prefix: str = "report-"

    def __post_init__(self) -> None:
        object.__setattr__(self, "date_mode", DateMode(self.date_mode))
        if self.low_amount >= self.high_amount:
            raise ValueError("low_amount must be below high_amount")

    @property
    def month_start(self) -> date:
        return self.run_date.replace(day=1)

    @property
    def export_name(self) -> str:
        return f"{self.export_prefix}{self.run_date:%d-%m-%Y}"

    @property
    def working_campaigns(self) -> tuple[str, ...]:
        return (*self.report_campaigns, *self.unreported_campaigns)

    @classmethod
    def from_mapping(cls, run_date: date, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Raise ``ValueError`` on unknown keys or wrong types."""
        defaults = {
            field.name: field.default
            for field in fields(cls)
            if field.name != "run_date"
        }
        unknown_keys = sorted(set(values) - set(defaults))
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        overrides = {
            name: tuple(v) if isinstance(v, list) else v for name, v in values.items()
        }
        for name, value in overrides.items():
            if not isinstance(value, _accepted_types(defaults[name])):
                raise ValueError(f"{name} must look like {json.dumps(defaults[name])}")
        return cls(run_date=run_date, **overrides)


def _accepted_types(default: object) -> tuple[type, ...]:
    if isinstance(default, float):
        return int, float
    return (str,) if isinstance(default, str) else (type(default),)


# Used when a job is called without settings. Scheduled runs pass their own run date.
DEFAULT_SETTINGS = Settings(run_date=date(2025, 7, 15))
