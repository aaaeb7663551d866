"""Generate small synthetic test tables that are dirtier than any production data.

Values are sampled from short lists of boundary and deliberately malformed cases, so ties, nulls
and duplicate keys are common. The contact log is skewed: one debtor has a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

SNAPSHOT_DATES = [
    date(2025, 3, 31),
    date(2025, 4, 30),
    date(2025, 5, 20),
    date(2025, 5, 31),
    date(2025, 6, 30),
    date(2025, 7, 14),
    date(2025, 7, 15),
]
MEMBERS = [None, -3, 0, *range(1, 40), 2**63 - 1]

_AGES = [None, -1, 0, 0, 0, 1, 1, 1, 2, 2, 3, 5, 7, 8, 9]
_AMOUNTS = [
    None,
    -5.0,
    0.0,
    0.25,
    3000.0,
    3000.5,
    149767.5,
    149767.75,
    416234.5,
    416235.0,
    9e6,
]
_SEGMENTS = [None, "", "A", "a", "A ", "Ñ", "B", "C"]
_RESPONSES = [
    None,
    "",
    "PROMESA",
    "promesa ",
    "NO CONTESTA",
    "YA PAGÓ",
    "YA PAGÓ",
    "RECLAMO",
]
_PORTFOLIO_VALUES = {
    "member_name": [None, "", " padded ", 'O"Neil, \\ \n😀', "x" * 300],
    "region": [None, "CALI", "CALI ", "BOGOTA"],
    "zone": [None, "Z1", "Z2"],
    "client_type": [
        None,
        "Solo Cliente",
        "Mixto (Asociado/Cliente)",
        *["Solo Asociado"] * 6,
    ],
    "cut_text": [
        None,
        "",
        "15",
        " 20.0",
        "4e9",
        "Al 5 del Mes",
        "Al 05 del Mes",
        "Al 05 del Mes\nAl 20 del Mes",
    ],
    "status": [None, "Retirado", "Inactivo", "Receso", *["Activo Normal"] * 5],
    "age_initial": _AGES,
    "age_today": _AGES,
    "collected": _AMOUNTS,
    "overdue_period": _AMOUNTS,
    "overdue_today": _AMOUNTS,
    "campaign": [
        None,
        "MORA 0 CR",
        "MORA 0 CR",
        "MORA 1 CR",
        "OTRA",
        "REG CALI",
        *["CSS MORA 2"] * 3,
    ],
    "auto_debit": [None, "SI", "NO"],
    "stated_tenure": [None, -2.0, 0.0, 3.5, 40.0],
    "member_age": [None, 0, 25, 60, 130],
    "phone_home": [None, "123456", "7777777", *(f"(555) 01{n:02d}" for n in range(60))],
    "phone_mobile": [None, "", *(f"555-01{n:02d}" for n in range(40, 99))],
    "phone_office": ["5550199"],
    "assignee": [None, "", "ana", "ana", "Ana", "bo"],
    "segment": _SEGMENTS,
    "portfolio_type": [None, "X", "M", "M", "M"],
    "team": [None, "CSS"],
}


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate rows for every input table except ``workbooks``."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_raw_id(member_id: int | None) -> str | None:
        if member_id is None:
            return choice([None, "", "SIN DATO", "12.5", "7\n"])
        return choice(["{}", "{}", "{}", "{:03d}", " {} ", "{}.0"]).format(member_id)

    def make_raw_date() -> str | None:
        day = date(2025, 7, 18) - timedelta(days=int(rng.expovariate(1 / 15)))
        valid_dates = [f"{day:%d/%m/%Y}"] * 20 + [
            f"{day.day}/{day.month}/{day.year} 10:00"
        ]
        return choice(
            [
                *valid_dates,
                f"{day:%d-%m-%Y}",
                choice([None, "", "31/02/2025", "45843", str(day)]),
            ]
        )

    def make_contact_row() -> dict:
        start_time = choice(
            [
                datetime(2025, 4, 30, 22),
                datetime(2025, 6, 30, 20),
                datetime(2025, 7, 14, 8),
            ]
        )
        return {
            "debtor_id": (
                "7"
                if rng.random() < 1 / 3
                else make_raw_id(choice([*MEMBERS, 500, 501]))
            ),
            "contact_date": make_raw_date(),
            "promise_date": choice([None, make_raw_date()]),
            "action": choice([None, "", "LLAMADA", "SMS"]),
            "response": choice([*_RESPONSES, "SIN_GESTION"]),
            "reason": choice([None, None, "", "OLVIDO", "SALUD", "VIAJE", "olvido"]),
            "agent": choice([None, "", "ana", "Ana"]),
            "note": choice([None, "", "sin trabajo 🙂", "n" * 200, "n" * 199 + "m"]),
            "logged_at": start_time
            + timedelta(
                minutes=15 * rng.randrange(180), microseconds=choice([0, 0, 1])
            ),
        }

    def make_delivery_rows(rows_per_date: int, *column_values: list) -> list:
        days = (date(2025, 4, 30), date(2025, 6, 1), date(2025, 7, 20))
        return add_duplicates(
            [
                (*map(choice, column_values), day)
                for day in days
                for _ in range(rows_per_date)
            ]
        )

    def make_member_row(member_id: int | None, **date_columns: date) -> dict:
        sampled_values = {
            name: choice(values) for name, values in _PORTFOLIO_VALUES.items()
        }
        return {**sampled_values, "member_id": member_id, **date_columns}

    enrolment_times = [
        datetime(2025, 7, 15, 23) - timedelta(days=n)
        for n in (-1, 0, 29, 30, 209, 210, 400, 1500, 9000)
    ]
    return {
        "portfolio": add_duplicates(
            [
                make_member_row(choice(MEMBERS), snapshot_date=day)
                for day in SNAPSHOT_DATES
                for _ in range(70)
            ]
        ),
        "ledger": add_duplicates(
            [
                make_member_row(
                    choice([*MEMBERS, 500]),
                    first_seen=choice([date(2025, 1, 9), date(2025, 8, 1)]),
                )
                for _ in range(12)
            ]
        ),
        "contacts": add_duplicates([make_contact_row() for _ in range(900)]),
        "response_map": add_duplicates(
            [
                (
                    choice(_RESPONSES),
                    choice([None, 1, 2, 2]),
                    *rng.choices([None, 0, 0, 1], k=3),
                )
                for _ in range(10)
            ]
        ),
        "cut_calendar": [
            (5, 15),
            (5, 15),
            (15, 16),
            (20, 3),
            (20, 31),
            (20, None),
            (None, 30),
        ],
        "segment_risk": make_delivery_rows(
            8,
            _SEGMENTS,
            [None, "Riesgo Alto", "Riesgo alto", "Riesgo medio", "Riesgo bajo"],
        ),
        "list_revesta": make_delivery_rows(20, [None, None, *MEMBERS]),
        "list_acr": make_delivery_rows(15, MEMBERS[1:]),
        "enrolment": add_duplicates(
            [
                (make_raw_id(choice(MEMBERS)), choice([None, *enrolment_times]))
                for _ in range(50)
            ]
        ),
        "profiles": make_delivery_rows(
            40,
            [make_raw_id(member_id) for member_id in MEMBERS],
            [None, "", "Joven", "JOVEN"],
        ),
    }
