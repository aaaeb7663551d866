"""DuckDB reference queries used to test the daily job and its stages."""

from __future__ import annotations

from duewatch import config, schemas
from duewatch.functions.duckdb_sql import (
    ATTEMPTS,
    RUN_DATE,
    current,
    cut_day,
    parse_date_sql,
    parse_id_sql,
    sql_string_list,
)

TODAY = current("portfolio")
CLIENT_TYPES = sql_string_list(config.CLIENT_TYPES)
STATUSES = sql_string_list(config.STATUSES)
REPORT_CAMPAIGNS = sql_string_list(config.REPORT_CAMPAIGNS)
WORKING_CAMPAIGNS = sql_string_list(
    config.REPORT_CAMPAIGNS + config.UNREPORTED_CAMPAIGNS
)
ACCOUNT_LIST = ", ".join(schemas.ACCOUNT.names)
WORKABLE = f"""client_type IN {CLIENT_TYPES} AND status IN {STATUSES}
    AND campaign IN {WORKING_CAMPAIGNS}"""
IN_COHORT = f"""client_type IN {CLIENT_TYPES} AND campaign = 'MORA 0 CR'
    AND portfolio_type = 'M' AND age_today > 0"""
AMOUNT_BAND = """CASE WHEN overdue_period >= 416235 THEN 'Monto Alto'
    WHEN overdue_period > 149767.5 THEN 'Monto Medio'
    WHEN overdue_period IS NOT NULL THEN 'Monto Bajo' END"""
SMALL_BALANCE = (
    "CASE WHEN overdue_today > 0 THEN if(overdue_today <= 3000, 'SI', 'NO') END"
)
TENURE_BAND = """CASE WHEN coalesce(tenure_months, 0) NOT BETWEEN 1 AND 60 THEN 'Mas de 5 Años'
    WHEN tenure_months <= 6 THEN '0 - 6 meses' WHEN tenure_months <= 12 THEN '6 meses - 1 año'
    WHEN tenure_months <= 36 THEN '1 año - 3 años' ELSE '3 años - 5 años' END"""
_NOT_IN_LEDGER = (
    "NOT EXISTS (FROM ledger l WHERE l.member_id IS NOT DISTINCT FROM p.member_id)"
)

NEW_LEDGER_ROWS = f"""
SELECT * EXCLUDE (snapshot_date), {RUN_DATE} AS first_seen
FROM {TODAY} p WHERE {IN_COHORT} AND {_NOT_IN_LEDGER}"""

LEDGER_UPDATE = f"{NEW_LEDGER_ROWS} UNION ALL BY NAME SELECT * FROM ledger"

BACKFILLED_LEDGER_ROWS = f"""
SELECT * EXCLUDE (snapshot_date), snapshot_date AS first_seen
FROM portfolio p WHERE {IN_COHORT} AND {_NOT_IN_LEDGER}
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY member_id)"""

LEDGER_BACKFILL = f"({BACKFILLED_LEDGER_ROWS}) UNION ALL BY NAME SELECT * FROM ledger"


def reassign_ledger(ledger: str) -> str:
    """Build SQL that sets the early-arrears campaign and assignee on ledger rows."""
    return f"""
    SELECT * REPLACE (
        coalesce(age_initial, 0) AS age_initial, coalesce(age_today, 0) AS age_today,
        if(age_today = 1, 'CSSMORA1CORTE5', 'CSS MORA 2') AS campaign,
        if(age_today = 1, 'assignee_1', 'assignee_2') AS assignee)
    FROM {ledger}"""


WORKING_POPULATION = f"""
SELECT {ACCOUNT_LIST} FROM {TODAY} WHERE {WORKABLE}
UNION ALL SELECT {ACCOUNT_LIST} FROM ({reassign_ledger(f"({LEDGER_UPDATE})")})"""

RANKED_ATTEMPTS = f"""(
    SELECT c.*, m.* EXCLUDE (response)
    FROM {ATTEMPTS} c LEFT JOIN response_map m ON c.response IS NOT DISTINCT FROM m.response)"""


def promise_status(due: str, today: str) -> str:
    """Build SQL for the status of ``promise_date``, comparing two dates or two strings."""
    return f"""CASE WHEN promise_date IS NULL THEN 'Sin promesa'
        WHEN {due} < {today} THEN 'Promesa rota' WHEN {due} = {today} THEN 'Promesa Hoy'
        WHEN {due} > {today} THEN 'Promesa pendiente' END"""


def _summary_query(attempts: str, debtor: str, day: str, due: str, today: str) -> str:
    return f"""
    SELECT {debtor}, member_id,
        CASE WHEN count(contact_date) OVER debtor = count(*) OVER debtor
            THEN max({day}) OVER debtor END AS last_contact,
        promise_date,
        {promise_status(due, today)} AS promise_status,
        action, response, reason, contacted, direct_contact, effective,
        count(*) OVER debtor AS contact_count
    FROM {attempts}
    WINDOW debtor AS (PARTITION BY {debtor})
    QUALIFY row_number() OVER (PARTITION BY {debtor} ORDER BY response_rank, {day} DESC NULLS LAST,
        response, action, promise_date, reason, contacted, direct_contact, effective) = 1"""


CONTACT_SUMMARY = _summary_query(
    RANKED_ATTEMPTS, "debtor_id", "contact_day", "promise_day", RUN_DATE
)

_RUN_DATE_TEXT = f"strftime({RUN_DATE}, '%d-%m-%Y')"
CONTACT_SUMMARY_TEXT_DATES = f"""
SELECT * REPLACE ({parse_date_sql("s.last_contact")} AS last_contact),
    s.last_contact AS last_contact_text
FROM ({_summary_query(RANKED_ATTEMPTS, "debtor_id", "contact_date", "promise_date", _RUN_DATE_TEXT)}) s"""

CONTACT_HISTORY_RANKED = f"""
SELECT sort_position, debtor_id,
    row_number() OVER (PARTITION BY debtor_id ORDER BY sort_position) AS debtor_position,
    response_rank, contact_day, response, action, promise_date, reason,
    count(*) OVER debtor AS contact_count,
    CASE WHEN count(contact_date) OVER debtor = count(*) OVER debtor
        THEN max(contact_day) OVER debtor END AS last_contact
FROM (
    SELECT *, row_number() OVER (ORDER BY debtor_id, response_rank, contact_day DESC NULLS LAST,
        response, action, promise_date, reason) AS sort_position
    FROM {RANKED_ATTEMPTS})
WINDOW debtor AS (PARTITION BY debtor_id)"""


def with_report_date(rows: str) -> str:
    """Build SQL that adds the run date as ``report_date``."""
    return f"(SELECT *, {RUN_DATE} AS report_date FROM {rows})"


def _date_and_key_condition(key: str, right_key: str) -> str:
    return f"a.report_date = b.report_date AND a.{key} IS NOT DISTINCT FROM {right_key}"


def roll_state(passed: str) -> str:
    """Build SQL for the roll state from ``age_initial`` to ``age_today``, given the cutoff flag."""
    return f"""CASE WHEN {passed} THEN
            CASE WHEN age_today = 0 THEN 'NORMALIZA'
                ELSE ['MEJORA', 'MANTIENE', 'DETERIORA'][2 + sign(age_today - age_initial)] END
        WHEN NOT {passed} THEN
            CASE WHEN age_today > age_initial THEN 'DETERIORA'
                WHEN age_today >= 0 AND age_initial <= 7
                THEN ['POR VENCER', 'MANTIENE', 'MEJORA'][1 + least(age_initial - age_today, 2)]
            END
        END"""


def with_roll_state(accounts: str) -> str:
    """Build SQL that adds the billing cutoff and roll state to accounts with a ``report_date``."""
    return f"""(
    SELECT a.*, fall_day, fall_day <= day(report_date) AS cut_passed,
        {roll_state("cut_passed")} AS roll_state,
        if(age_initial > 4, 4, age_initial) AS age_capped
    FROM (SELECT *, {cut_day("cut_text")} AS cut_day FROM {accounts}) a
    LEFT JOIN cut_calendar b ON a.cut_day IS NOT DISTINCT FROM b.cut_day)"""


def priority(risk: str) -> str:
    """Build SQL for the priority: one step lower per risk or amount level below the top, clamped to 1-3."""
    level = f"""list_position(['Riesgo Alto', 'Riesgo medio', 'Riesgo bajo'], {risk})
        + (overdue_period < 416235)::INT + (overdue_period <= 149767.5)::INT"""
    return f"'Prioridad ' || [1, 1, 2, 3, 3][{level}]"


def with_priority(accounts: str, risks: str) -> str:
    """Build SQL that adds the amount band, risk and priority to accounts with a ``report_date``."""
    return f"""(
    SELECT a.*, coalesce(b.risk, 'Riesgo bajo') AS risk,
        {AMOUNT_BAND} AS amount_band,
        {priority("coalesce(b.risk, 'Riesgo bajo')")} AS work_priority
    FROM {accounts} a LEFT JOIN {risks} b ON {_date_and_key_condition("segment", "b.segment")})"""


def with_follow_up(accounts: str, summary: str) -> str:
    """Build SQL that adds the contact summary and flags to accounts with a ``report_date`` and roll state."""
    response = "coalesce(nullif(b.response, ''), 'SIN_GESTION')"
    return f"""(
    SELECT a.*, b.* EXCLUDE (report_date, debtor_id, member_id, response), {response} AS response,
        if(effective = 1 AND coalesce(roll_state, '') NOT IN ('DETERIORA', 'POR VENCER'), 1, 0)
            AS promise_kept,
        if(last_contact >= a.report_date - 4, 'GESTIONADO', 'SIN_GESTION') AS recent_contact,
        ({response} <> 'SIN_GESTION')::INT AS worked_flag
    FROM {accounts} a LEFT JOIN {summary} b ON {_date_and_key_condition("member_id", "b.member_id")})"""


def with_offers(accounts: str, revesta: str, acr: str) -> str:
    """Build SQL that adds relief offer flags to accounts with a ``report_date``."""
    join_condition = _date_and_key_condition("member_id", "b.member_id")
    return f"""(
    SELECT *, if(EXISTS (FROM {revesta} b WHERE {join_condition}), 'SI', 'NO') AS in_revesta,
        if(EXISTS (FROM {acr} b WHERE {join_condition}), 'SI', 'NO') AS in_acr, 'NO' AS in_relief,
        {SMALL_BALANCE} AS small_balance
    FROM {accounts} a)"""


LATEST_ENROLMENT = f"""
SELECT member_id, max(joined_at) AS joined_at, max(joined_at::DATE) AS joined_on,
    count(*) AS source_rows
FROM (SELECT {parse_id_sql("member_id")} AS member_id, joined_at FROM enrolment) GROUP BY 1"""


def with_tenure(accounts: str) -> str:
    """Build SQL that adds the latest enrolment date and tenure to accounts with a ``report_date``."""
    return f"""(
    SELECT a.*, joined_on, floor((report_date - joined_on) / 30)::INT AS tenure_months,
        {TENURE_BAND} AS tenure_band
    FROM {accounts} a
    LEFT JOIN ({LATEST_ENROLMENT}) b ON a.member_id IS NOT DISTINCT FROM b.member_id)"""


def with_profile(accounts: str, profiles: str) -> str:
    """Build SQL that left-joins profiles to accounts with a ``report_date``, one row per match."""
    return f"""(
    SELECT a.*, profile_group FROM {accounts} a
    LEFT JOIN {profiles} b ON {_date_and_key_condition("member_id", parse_id_sql("b.member_id"))})"""


def latest(table: str) -> str:
    """Build SQL for a table's latest snapshot as of the run date."""
    return with_report_date(current(table))


ROLL_STATES = f"""
SELECT member_id, cut_text, age_initial, age_today, cut_day, fall_day, cut_passed, roll_state,
    age_capped
FROM {with_roll_state(with_report_date(TODAY))}"""

WORK_PRIORITIES = f"""
SELECT member_id, segment, overdue_period, amount_band, risk, work_priority
FROM {with_priority(with_report_date(TODAY), latest("segment_risk"))}"""

CONTACT_FOLLOW_UP = f"""
SELECT member_id, roll_state, last_contact, promise_date, promise_status, action, response, reason,
    contacted, direct_contact, effective, contact_count, promise_kept, recent_contact, worked_flag
FROM {with_follow_up(with_roll_state(with_report_date(TODAY)), with_report_date(f"({CONTACT_SUMMARY})"))}"""

OFFER_ELIGIBILITY = f"""
SELECT member_id, overdue_today, in_revesta, in_acr, in_relief, small_balance
FROM {with_offers(with_report_date(TODAY), latest("list_revesta"), latest("list_acr"))}"""

MEMBER_TENURE = f"SELECT member_id, tenure_months, tenure_band FROM {with_tenure(with_report_date(TODAY))}"

_REPORT_COLUMNS = ", ".join(schemas.REPORT.names)


def _report_query(population: str, summary: str, get_snapshot=latest) -> str:
    query = with_roll_state(f"(FROM {population} WHERE campaign IN {REPORT_CAMPAIGNS})")
    query = with_follow_up(with_priority(query, get_snapshot("segment_risk")), summary)
    query = with_tenure(
        with_offers(query, get_snapshot("list_revesta"), get_snapshot("list_acr"))
    )
    return with_profile(f"(SELECT DISTINCT * FROM {query})", get_snapshot("profiles"))


DAILY_REPORT = f"""
SELECT {_REPORT_COLUMNS}
FROM {_report_query(with_report_date(f"({WORKING_POPULATION})"), with_report_date(f"({CONTACT_SUMMARY})"))}"""

DAILY_REPORT_TEXT_DATES = f"""
SELECT {_REPORT_COLUMNS}
FROM {_report_query(with_report_date(f"({WORKING_POPULATION})"), with_report_date(f"({CONTACT_SUMMARY_TEXT_DATES})"))}"""

_BLANKS_AS_NULL = ", ".join(
    f"nullif({f.name}, '') AS {f.name}"
    for f in schemas.REPORT
    if f.dataType == schemas.STRING
)
REPORT_EXPORT = f"""
SELECT 'report-' || {_RUN_DATE_TEXT} AS export_name, * REPLACE ({_BLANKS_AS_NULL})
FROM ({DAILY_REPORT})"""


def _snapshots_as_of(table: str) -> str:
    return f"""(
    FROM {table} JOIN days ON snapshot_date <= report_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY report_date))"""


def _daily_reports_query(ledgers_query: str) -> str:
    return f"""
WITH days AS (SELECT DISTINCT snapshot_date AS report_date FROM portfolio),
ledgers AS ({ledgers_query}),
populations AS (
    SELECT snapshot_date AS report_date, {ACCOUNT_LIST} FROM portfolio WHERE {WORKABLE}
    UNION ALL SELECT report_date, {ACCOUNT_LIST} FROM ({reassign_ledger("ledgers")})),
known AS (FROM {RANKED_ATTEMPTS} JOIN days ON logged_at::DATE <= report_date),
summaries AS (
    {_summary_query("known", "report_date, debtor_id", "contact_day", "promise_day", "report_date")})
SELECT report_date, {_REPORT_COLUMNS} FROM {_report_query("populations", "summaries", _snapshots_as_of)}"""


REPORT_BACKFILL = _daily_reports_query(f"""
    FROM ({BACKFILLED_LEDGER_ROWS}) JOIN days ON first_seen <= report_date
    UNION ALL BY NAME SELECT *, unnest((SELECT list(report_date) FROM days)) AS report_date
    FROM ledger""")

_LAST_TWO_INTAKES = f"""(
    SELECT * EXCLUDE (snapshot_date), snapshot_date AS first_seen FROM portfolio
    WHERE {IN_COHORT}
        AND snapshot_date IN (SELECT DISTINCT snapshot_date FROM portfolio ORDER BY 1 DESC LIMIT 2)
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY member_id))"""

FIRST_RUN_WITHOUT_LEDGER = f"""
SELECT l.*, report_rows FROM {_LAST_TWO_INTAKES} l
LEFT JOIN (
    SELECT member_id, count(*) AS report_rows
    FROM ({_daily_reports_query(f"FROM {_LAST_TWO_INTAKES} JOIN days ON first_seen <= report_date")})
    WHERE report_date = (SELECT max(snapshot_date) FROM portfolio) GROUP BY 1
) r ON l.member_id IS NOT DISTINCT FROM r.member_id"""

NEWEST_WORKBOOK_PER_FOLDER = """
SELECT folder, count(*) FILTER (is_workbook) AS workbook_count,
    first(path ORDER BY modified_at DESC, path) FILTER (is_workbook) AS path,
    max(modified_at) FILTER (is_workbook) AS modified_at
FROM (SELECT *, file_name ILIKE '%.xlsx' AND file_name NOT LIKE '~$%' AS is_workbook FROM workbooks)
GROUP BY folder"""
