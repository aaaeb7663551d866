"""Classification rules from the collections policy.

Labels match the Spanish values the contact centre uses, including inconsistent capitalisation.
``as_of`` is the run date as a SQL expression: a date literal or the name of a date column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.expressions import literal, sql_in
from duewatch.functions.scalars import first_match

YES, NO = "SI", "NO"

# Roll states: the change in an account's arrears since the start of the month.
CURED = "NORMALIZA"
IMPROVED = "MEJORA"
UNCHANGED = "MANTIENE"
WORSENED = "DETERIORA"
NOT_YET_DUE = "POR VENCER"

# Maximum arrears age with a dedicated campaign.
LAST_CAMPAIGN_AGE = 7

HIGH_AMOUNT = "Monto Alto"
MEDIUM_AMOUNT = "Monto Medio"
LOW_AMOUNT = "Monto Bajo"
HIGH_RISK = "Riesgo Alto"
MEDIUM_RISK = "Riesgo medio"
LOW_RISK = "Riesgo bajo"

# Work priority by risk and amount band; 1 is the highest.
PRIORITY_MATRIX = {
    HIGH_RISK: {HIGH_AMOUNT: 1, MEDIUM_AMOUNT: 1, LOW_AMOUNT: 2},
    MEDIUM_RISK: {HIGH_AMOUNT: 1, MEDIUM_AMOUNT: 2, LOW_AMOUNT: 3},
    LOW_RISK: {HIGH_AMOUNT: 2, MEDIUM_AMOUNT: 3, LOW_AMOUNT: 3},
}

NO_PROMISE = "Sin promesa"
PROMISE_BROKEN = "Promesa rota"
PROMISE_TODAY = "Promesa Hoy"
PROMISE_PENDING = "Promesa pendiente"

WORKED, NOT_WORKED = "GESTIONADO", "SIN_GESTION"

# Tenure bands as (min months, max months, label), with inclusive bounds.
TENURE_BANDS = (
    (1, 6, "0 - 6 meses"),
    (7, 12, "6 meses - 1 año"),
    (13, 36, "1 año - 3 años"),
    (37, 60, "3 años - 5 años"),
)
OLDEST_TENURE_BAND = "Mas de 5 Años"


def cut_passed(cutoff_day: str, as_of: str) -> Column:
    """Check if this month's billing cutoff is reached. Day 31 never is in a 30-day month."""
    return F.expr(f"dayofmonth({as_of}) >= {cutoff_day}")


def roll_state(cutoff_passed: str, age_initial: str, age_today: str) -> Column:
    """Classify the roll state by the number of bills cleared since the start of the month.

    Before the cutoff, one more bill is still to fall due, so clearing one counts as unchanged.
    Until then, accounts above ``LAST_CAMPAIGN_AGE`` have a null state unless they worsen.
    """
    bills_cleared = f"(bigint({age_initial}) - {age_today})"
    before_cutoff = f"NOT {cutoff_passed} AND {age_today} >= 0 AND {age_initial} <= {LAST_CAMPAIGN_AGE}"
    net_cleared = f"CASE WHEN {cutoff_passed} THEN {bills_cleared} WHEN {before_cutoff} THEN {bills_cleared} - 1 END"
    return first_match(
        [
            (f"{cutoff_passed} AND {age_today} = 0", CURED),
            (f"{cutoff_passed} IS NOT NULL AND {bills_cleared} < 0", WORSENED),
            (f"{net_cleared} > 0", IMPROVED),
            (f"{net_cleared} = 0", UNCHANGED),
            (f"{net_cleared} < 0", NOT_YET_DUE),
        ]
    )


def amount_band(amount: str, low: float, high: float) -> Column:
    """Bucket an amount as low (``<= low``), high (``>= high``) or medium (in between)."""
    return first_match(
        [
            (f"{amount} <= {literal(low)}", LOW_AMOUNT),
            (f"{amount} < {literal(high)}", MEDIUM_AMOUNT),
            (f"{amount} IS NOT NULL", HIGH_AMOUNT),
        ]
    )


def work_priority(risk: str, band: str) -> Column:
    """Look up the priority in ``PRIORITY_MATRIX``; null for an unknown risk or amount band."""
    return first_match(
        (
            f"{risk} = {literal(risk_label)} AND {band} = {literal(band_label)}",
            f"Prioridad {level}",
        )
        for risk_label, levels in PRIORITY_MATRIX.items()
        for band_label, level in levels.items()
    )


def promise_status(promise_text: str, due_date: str, today: str) -> Column:
    """Classify a promise to pay. ``due_date`` and ``today`` must both be dates or both strings."""
    return first_match(
        [
            (f"{promise_text} IS NULL", NO_PROMISE),
            (f"{due_date} < {today}", PROMISE_BROKEN),
            (f"{due_date} = {today}", PROMISE_TODAY),
            (f"{due_date} > {today}", PROMISE_PENDING),
        ]
    )


def promise_kept(effective: str, state: str) -> Column:
    """Return 1 if payment was agreed and the roll state is null or consistent with it, else 0."""
    return first_match(
        [(sql_in(state, [WORSENED, NOT_YET_DUE]), 0), (f"{effective} = 1", 1)], 0
    )


def recent_contact(last_contact: str, as_of: str, days: int) -> Column:
    """Flag whether the last contact is at most ``days`` old. Future dates count as recent."""
    return first_match(
        [(f"datediff({as_of}, {last_contact}) <= {days}", WORKED)], NOT_WORKED
    )


def small_balance(overdue: str, limit: float) -> Column:
    """Flag whether an overdue balance is at most ``limit``; null when nothing is owed."""
    return first_match([(f"{overdue} > {literal(limit)}", NO), (f"{overdue} > 0", YES)])


def worked_flag(response: str) -> Column:
    """Return 1 if a response was recorded, else 0."""
    return first_match([(f"NOT {sql_in(response, ['', NOT_WORKED])}", 1)], 0)


def tenure_months(joined_on: str, as_of: str) -> Column:
    """Count complete 30-day periods since enrolment; negative for a future enrolment date."""
    return F.expr(f"int(floor(datediff({as_of}, {joined_on}) / 30))")


def tenure_band(months: str) -> Column:
    """Bucket tenure into bands. By policy, null and out-of-range values go in the oldest band."""
    bands = [
        (f"{months} BETWEEN {lower} AND {upper}", label)
        for lower, upper, label in TENURE_BANDS
    ]
    return first_match(bands, OLDEST_TENURE_BAND)
