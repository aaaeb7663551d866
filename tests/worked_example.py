"""One day of synthetic input for seven members, with the manually calculated expected report.

Member 2 has two profiles. Member 3 is included via the ledger despite its status, and member 4
retains its existing ledger values. Members 5, 6 and 7 are filtered out by client type, campaign
and status, respectively.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.building import TODAY, account, attempt, newly_delinquent


def _make_arrears_fields(
    age_initial, age_today, cut_day, overdue_period, overdue_today, segment
):
    return {
        "age_initial": age_initial,
        "age_today": age_today,
        "cut_text": f"Al {cut_day:02d} del Mes",
        "overdue_period": overdue_period,
        "overdue_today": overdue_today,
        "segment": segment,
    }


TABLES = {
    "portfolio": [
        *[account(1, **_make_arrears_fields(2, 0, 5, 100000, 0, "S1"))] * 2,
        account(
            2,
            client_type="Mixto (Asociado/Cliente)",
            status="Inactivo",
            campaign="REG CALI",
        )
        | _make_arrears_fields(5, 5, 20, 416235, 3000, "S2"),
        newly_delinquent(
            3, status="Retirado", **_make_arrears_fields(None, 1, 5, 200000, 5000, "S9")
        ),
        newly_delinquent(4, **_make_arrears_fields(0, 3, 5, 900000, 900000, "S1")),
        account(5, client_type="Solo Cliente"),
        account(6, campaign="CARTERA CASTIGO"),
        account(7, status="Retirado"),
    ],
    "ledger": [
        newly_delinquent(4, **_make_arrears_fields(0, 2, 20, 149767.5, 100, "S1"))
    ],
    "cut_calendar": [(5, 6), (20, 21)],
    "segment_risk": [("S1", "Riesgo Alto", TODAY), ("S2", "Riesgo medio", TODAY)],
    "response_map": [("PROMESA", 1, 1, 1, 1), ("NO CONTESTA", 5, 0, 0, 0)],
    "contacts": [
        attempt("1", "30/06/2025", promise_date="10/07/2025", response="PROMESA"),
        *[attempt("1", "12/07/2025", response="NO CONTESTA")] * 2,
        attempt("002", "10/07/2025", promise_date="15/07/2025", response="PROMESA"),
        attempt("4", "11/07/2025", response="OTRA"),
    ],
    "list_revesta": [(1, TODAY), (1, TODAY)],
    "list_acr": [(2, TODAY)],
    "enrolment": [
        ("1", datetime(2015, 1, 1)),
        ("1", datetime(2025, 1, 16)),
        ("2", datetime(2025, 7, 1)),
        ("4", datetime(2023, 7, 15)),
    ],
    "profiles": [("1", "A", TODAY), ("2", "B", TODAY), ("2", "C", TODAY)],
}

# Expected values per column for members 1 to 4.
EXPECTED_CALENDAR_MODE = {
    "member_id": [1, 2, 3, 4],
    "campaign": ["CSS MORA 2", "REG CALI", "CSSMORA1CORTE5", "CSS MORA 2"],
    "assignee": [None, None, "assignee_1", "assignee_2"],
    "cut_passed": [True, False, True, False],
    "roll_state": ["NORMALIZA", "POR VENCER", "DETERIORA", "DETERIORA"],
    "amount_band": ["Monto Bajo", "Monto Alto", "Monto Medio", "Monto Bajo"],
    "risk": ["Riesgo Alto", "Riesgo medio", "Riesgo bajo", "Riesgo Alto"],
    "work_priority": ["Prioridad 2", "Prioridad 1", "Prioridad 3", "Prioridad 2"],
    "last_contact": [date(2025, 7, 12), date(2025, 7, 10), None, date(2025, 7, 11)],
    "promise_status": ["Promesa rota", "Promesa Hoy", None, "Sin promesa"],
    "response": ["PROMESA", "PROMESA", "SIN_GESTION", "OTRA"],
    "contact_count": [2, 1, None, 1],
    "promise_kept": [1, 0, 0, 0],
    "age_capped": [2, 4, 0, 0],
    "in_revesta": ["SI", "NO", "NO", "NO"],
    "in_acr": ["NO", "SI", "NO", "NO"],
    "in_relief": ["NO", "NO", "NO", "NO"],
    "recent_contact": ["GESTIONADO", "SIN_GESTION", "SIN_GESTION", "GESTIONADO"],
    "small_balance": [None, "SI", "NO", "SI"],
    "worked_flag": [1, 1, 0, 1],
    "tenure_months": [6, 0, None, 24],
    "tenure_band": ["0 - 6 meses", "Mas de 5 Años", "Mas de 5 Años", "1 año - 3 años"],
}
EXPECTED_TEXT_MODE = EXPECTED_CALENDAR_MODE | {
    "last_contact": [date(2025, 6, 30), date(2025, 7, 10), None, date(2025, 7, 11)],
    "promise_status": ["Promesa rota", "Promesa pendiente", None, "Sin promesa"],
    "recent_contact": ["SIN_GESTION", "SIN_GESTION", "SIN_GESTION", "GESTIONADO"],
}
CHECKED_COLUMNS = [*EXPECTED_CALENDAR_MODE, "profile_group"]


def report_rows(values_by_column: dict[str, list]) -> list[tuple]:
    """Return the five expected report rows, with columns in ``CHECKED_COLUMNS`` order."""
    profiles_by_member = {1: ["A"], 2: ["B", "C"]}
    member_rows = zip(*values_by_column.values(), strict=True)
    return [
        (*row, group)
        for row in member_rows
        for group in profiles_by_member.get(row[0], [None])
    ]
