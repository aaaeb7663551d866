"""DuckDB reference queries that give the expected result of each step in the tests."""

from __future__ import annotations

from duewatch.audits.duckdb_sql import FUNNEL_OUTCOME
from duewatch.functions.duckdb_sql import (
    RUN_DATE,
    cut_day,
    parse_date_sql,
    parse_id_sql,
    parse_promise_date_sql,
)
from duewatch.plans import duckdb_sql as plans

_ROW_KEY = "snapshot_date, member_id"
_PORTFOLIO_AS_OF_RUN_DATE = plans.with_report_date("portfolio")
_PORTFOLIO_AS_OF_SNAPSHOT_DATE = (
    "(SELECT *, snapshot_date AS report_date FROM portfolio)"
)
_ROLL_STATES = plans.with_roll_state(_PORTFOLIO_AS_OF_SNAPSHOT_DATE)
_PRIORITIES = plans.with_priority(
    _PORTFOLIO_AS_OF_RUN_DATE, plans.latest("segment_risk")
)
_TENURES = plans.with_tenure(_PORTFOLIO_AS_OF_SNAPSHOT_DATE)

WORKABLE_ROWS = f"SELECT * FROM portfolio WHERE {plans.WORKABLE}"

PUBLISHED_WORKABLE_ROWS = WORKABLE_ROWS

COHORT_ROWS = f"SELECT * FROM portfolio WHERE {plans.IN_COHORT}"

ACCOUNT_COLUMNS = f"SELECT {plans.ACCOUNT_LIST} FROM portfolio"

WITHOUT_PERSONAL_DETAILS = """
SELECT * EXCLUDE (member_name, phone_home, phone_mail, phone_family, phone_mobile, phone_office,
    email)
FROM portfolio"""

HEADED_PRIORITIES = f"""
SELECT member_id, segment, overdue_period, amount_band AS PRIORIDAD_MONTO,
    risk AS PRIORIDAD_RIESGO, work_priority AS PRIORIDAD_GESTION
FROM ({plans.WORK_PRIORITIES})"""

ARRANGED_ACCOUNTS = f"""
SELECT * EXCLUDE (portfolio_type, team, snapshot_date, report_date, oldest_concept, fall_day),
    oldest_concept, fall_day
FROM {plans.with_roll_state(_PORTFOLIO_AS_OF_RUN_DATE)}"""

LEDGER_TEAMS = "SELECT member_id, first_seen, 'CSS' AS team FROM ledger"

LEDGER_AND_COHORT = f"""
SELECT * EXCLUDE (snapshot_date) FROM {plans.TODAY} WHERE {plans.IN_COHORT}
UNION ALL BY NAME SELECT * FROM ledger"""

DISTINCT_CONTACTS = "SELECT DISTINCT * FROM contacts"

ACCOUNT_FALL_DAYS = f"SELECT {_ROW_KEY}, cut_day, fall_day FROM {_ROLL_STATES}"

ACCOUNT_RISKS = f"SELECT {_ROW_KEY}, segment, risk FROM {_PRIORITIES}"

RANKED_RESPONSES = """
SELECT c.*, m.* EXCLUDE (response)
FROM contacts c LEFT JOIN response_map m ON c.response IS NOT DISTINCT FROM m.response"""

ACCOUNT_CONTACTS = f"""
SELECT snapshot_date, p.member_id, s.* EXCLUDE (member_id)
FROM portfolio p
LEFT JOIN ({plans.CONTACT_SUMMARY}) s ON p.member_id IS NOT DISTINCT FROM s.member_id"""

ACCOUNT_JOININGS = f"SELECT {_ROW_KEY}, joined_on FROM {_TENURES}"

ACCOUNT_PROFILES = f"""
SELECT {_ROW_KEY}, profile_group FROM {plans.with_profile(_PORTFOLIO_AS_OF_RUN_DATE, plans.latest("profiles"))}"""

ACCOUNT_LISTINGS = f"""
SELECT {_ROW_KEY}, in_revesta, in_acr
FROM {plans.with_offers(_PORTFOLIO_AS_OF_RUN_DATE, plans.latest("list_revesta"), plans.latest("list_acr"))}"""

NEW_LEDGER_ROWS = plans.NEW_LEDGER_ROWS

SAVED_LEDGER_ENTRIES = f"""
SELECT member_id, first_seen, first_seen AS added_on FROM ({plans.BACKFILLED_LEDGER_ROWS})
UNION ALL SELECT member_id, first_seen, NULL FROM ledger"""

ATTEMPTS_WITH_LAST_CONTACT = f"""
SELECT debtor_id, contact_date, CASE WHEN count(contact_date) OVER debtor = count(*) OVER debtor
    THEN max(contact_day) OVER debtor END AS last_contact
FROM {plans.RANKED_ATTEMPTS} WINDOW debtor AS (PARTITION BY debtor_id)"""

ATTEMPTS_WITH_COUNT = f"""
SELECT debtor_id, response, count(*) OVER (PARTITION BY debtor_id) AS contact_count
FROM {plans.RANKED_ATTEMPTS}"""

_TIE_BREAKERS = (
    "response, action, promise_date, reason, contacted, direct_contact, effective"
)
_BEST_ATTEMPT_ORDER = f"response_rank, contact_day DESC NULLS LAST, {_TIE_BREAKERS}"

BEST_ATTEMPTS = f"""
SELECT debtor_id, response_rank, contact_day, {_TIE_BREAKERS} FROM {plans.RANKED_ATTEMPTS}
QUALIFY row_number() OVER (PARTITION BY debtor_id ORDER BY {_BEST_ATTEMPT_ORDER}) = 1"""

SORTED_ATTEMPTS = f"""
SELECT row_number() OVER (ORDER BY debtor_id, {_BEST_ATTEMPT_ORDER}) AS sort_position,
    debtor_id, response_rank, contact_day, {_TIE_BREAKERS}
FROM {plans.RANKED_ATTEMPTS}"""

LATEST_ENROLMENT = plans.LATEST_ENROLMENT

FILLED_AGES = """
SELECT member_id, age_initial, age_today, coalesce(age_initial, 0) AS age_initial_filled,
    coalesce(age_today, 0) AS age_today_filled
FROM ledger"""

FILLED_RESPONSES = """
SELECT debtor_id, response, if(response <> '', response, 'SIN_GESTION') AS shown_response
FROM contacts"""

CUT_DAYS = (
    f"SELECT {_ROW_KEY}, cut_text, {cut_day('cut_text')} AS cut_day FROM portfolio"
)

DEBTOR_IDS = f"SELECT debtor_id, {parse_id_sql('debtor_id')} AS member_id FROM contacts"

CONTACT_DAYS = f"""
SELECT debtor_id, contact_date, {parse_date_sql("contact_date")} AS contact_day,
    promise_date, {parse_promise_date_sql("promise_date")} AS promise_day
FROM contacts"""

JOINING_DAYS = "SELECT *, joined_at::DATE AS joined_on FROM enrolment"

RUN_LABELS = """
SELECT member_id, first_seen, day(first_seen)::INT AS day_of_month,
    strftime(first_seen, '%d-%m-%Y') AS day_label, 'report-' || day_label AS export_name
FROM ledger"""

CONTACT_AGES = f"""
SELECT debtor_id, contact_day, ({RUN_DATE} - contact_day)::INT AS days_ago FROM ({CONTACT_DAYS})"""

CAPPED_AGES = f"""
SELECT {_ROW_KEY}, age_initial, if(age_initial > 4, 4, age_initial) AS age_capped FROM portfolio"""

REASSIGNED_LEDGER = f"""
SELECT * REPLACE ('CSS' AS team) FROM ({plans.reassign_ledger(f"({plans.LEDGER_UPDATE})")})"""

INTAKE_ASSIGNMENTS = f"""
SELECT snapshot_date AS first_seen, member_id, age_today, campaign, assignee
FROM ({plans.reassign_ledger(f"({COHORT_ROWS})")})
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY member_id)"""

ROW_OUTCOMES = f"""
SELECT {_ROW_KEY}, client_type, status, campaign, {FUNNEL_OUTCOME} AS outcome FROM portfolio"""

PASSED_CUTS = f"SELECT {_ROW_KEY}, fall_day, cut_passed FROM {_ROLL_STATES}"

ROLL_STATE_HISTORY = f"""
SELECT {_ROW_KEY}, cut_passed, age_initial, age_today, roll_state FROM {_ROLL_STATES}"""

AMOUNT_BANDS = f"""
SELECT {_ROW_KEY}, segment, overdue_period, {plans.AMOUNT_BAND} AS amount_band FROM portfolio"""

PRIORITY_HISTORY = (
    f"SELECT {_ROW_KEY}, risk, amount_band, work_priority FROM {_PRIORITIES}"
)

PROMISE_STATUSES = f"""
SELECT debtor_id, promise_date, {plans.promise_status("promise_day", RUN_DATE)} AS promise_status
FROM ({CONTACT_DAYS})"""

KEPT_PROMISES = f"""
SELECT member_id, effective, roll_state, promise_kept FROM ({plans.CONTACT_FOLLOW_UP})"""

RECENT_CONTACTS = f"""
SELECT debtor_id, last_contact,
    if(last_contact >= {RUN_DATE} - 4, 'GESTIONADO', 'SIN_GESTION') AS recent_contact
FROM ({plans.CONTACT_SUMMARY})"""

SMALL_BALANCES = f"""
SELECT {_ROW_KEY}, overdue_today, {plans.SMALL_BALANCE} AS small_balance FROM portfolio"""

WORKED_FLAGS = f"""
SELECT debtor_id, response, (shown_response <> 'SIN_GESTION')::INT AS worked_flag
FROM ({FILLED_RESPONSES})"""

TENURE_HISTORY = (
    f"SELECT {_ROW_KEY}, joined_on, tenure_months, tenure_band FROM {_TENURES}"
)

ENROLMENT_MONTHS = f"""
SELECT *, floor(({RUN_DATE} - joined_at::DATE) / 30)::INT AS tenure_months FROM enrolment"""

ENROLMENT_BANDS = (
    f"SELECT *, {plans.TENURE_BAND} AS tenure_band FROM ({ENROLMENT_MONTHS})"
)
