"""DuckDB reference queries that compute the expected audit results for the tests."""

from __future__ import annotations

from duewatch.functions.duckdb_sql import (
    ATTEMPTS,
    RUN_DATE,
    current,
    cut_day,
    parse_date_sql,
    parse_id_sql,
    parse_promise_date_sql,
)
from duewatch.plans import duckdb_sql as plans
from duewatch.plans.duckdb_sql import TODAY

_IS_UNMAPPED_RESPONSE = (
    "NOT EXISTS (FROM response_map m WHERE m.response IS NOT DISTINCT FROM c.response)"
)

_VALIDATED_CONTACTS = f"""
SELECT *, concat_ws(',',
    if({parse_id_sql("debtor_id")} IS NULL, 'bad_id', NULL),
    if({parse_date_sql("contact_date")} IS NULL, 'bad_contact_date', NULL),
    if({parse_date_sql("contact_date")} > {RUN_DATE}, 'future_contact', NULL),
    if(promise_date IS NOT NULL AND {parse_promise_date_sql("promise_date")} IS NULL,
        'bad_promise_date', NULL),
    if({parse_promise_date_sql("promise_date")} < {parse_date_sql("contact_date")},
        'promise_before_contact', NULL),
    if({_IS_UNMAPPED_RESPONSE}, 'unknown_response', NULL)) AS faults
FROM (SELECT *, count(*) AS copies FROM contacts GROUP BY ALL) c"""

CONTACT_QUARANTINE = f"SELECT * FROM ({_VALIDATED_CONTACTS}) WHERE faults <> ''"

CONTACT_ID_AUDIT = f"""
SELECT * FROM (
    SELECT member_id, count(*) AS spellings,
        first(debtor_id ORDER BY n DESC, debtor_id) AS main_spelling, sum(n)::BIGINT AS attempts,
        CASE WHEN member_id IN (SELECT member_id FROM {TODAY}) THEN 'current'
            WHEN member_id IN (SELECT member_id FROM ledger) THEN 'ledger'
            WHEN member_id IN (SELECT member_id FROM portfolio) THEN 'former'
            ELSE 'unknown' END AS presence
    FROM (SELECT member_id, debtor_id, count(*) AS n FROM {ATTEMPTS} GROUP BY ALL)
    WHERE member_id IS NOT NULL GROUP BY member_id)
WHERE spellings > 1 OR presence <> 'current'"""

DATE_MODE_RECONCILIATION = f"""
SELECT c.debtor_id,
    c.last_contact AS calendar_last_contact, t.last_contact AS text_last_contact,
    c.response AS calendar_response, t.response AS text_response,
    c.promise_date AS calendar_promise_date, t.promise_date AS text_promise_date,
    c.promise_status AS calendar_promise_status, t.promise_status AS text_promise_status
FROM ({plans.CONTACT_SUMMARY}) c
JOIN ({plans.CONTACT_SUMMARY_TEXT_DATES}) t ON c.debtor_id IS NOT DISTINCT FROM t.debtor_id
WHERE (c.last_contact, c.response, c.promise_date, c.promise_status)
    IS DISTINCT FROM (t.last_contact, t.response, t.promise_date, t.promise_status)"""


def _key_profile_sql(table_name: str, key_expr: str, relation: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_key_rows,
        count(k) AS distinct_keys, count(k) FILTER (n > 1) AS repeated_keys,
        first(k ORDER BY n DESC, k) FILTER (k IS NOT NULL) AS top_key,
        coalesce(max(n) FILTER (k IS NOT NULL), 0) AS top_key_rows
    FROM (SELECT ({key_expr})::VARCHAR AS k, count(*) AS n FROM {relation} GROUP BY 1)"""


JOIN_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_profile_sql("portfolio", "member_id", TODAY),
        _key_profile_sql("ledger", "member_id", "ledger"),
        _key_profile_sql("cut_calendar", "cut_day", "cut_calendar"),
        _key_profile_sql("segment_risk", "segment", current("segment_risk")),
        _key_profile_sql("contacts", parse_id_sql("debtor_id"), "contacts"),
        _key_profile_sql("response_map", "response", "response_map"),
        _key_profile_sql("list_revesta", "member_id", current("list_revesta")),
        _key_profile_sql("list_acr", "member_id", current("list_acr")),
        _key_profile_sql("enrolment", parse_id_sql("member_id"), "enrolment"),
        _key_profile_sql("profiles", parse_id_sql("member_id"), current("profiles")),
    ]
)

UNMAPPED_LOOKUP_VALUES = f"""
SELECT 'cut_calendar' AS lookup, cut_text AS raw_value, count(*) AS row_count FROM {TODAY}
WHERE NOT EXISTS (FROM cut_calendar WHERE cut_day IS NOT DISTINCT FROM {cut_day("cut_text")})
GROUP BY cut_text
UNION ALL
SELECT 'segment_risk', segment, count(*) FROM {TODAY} p
WHERE NOT EXISTS (FROM {current("segment_risk")} r WHERE r.segment IS NOT DISTINCT FROM p.segment)
GROUP BY segment
UNION ALL
SELECT 'response_map', response, count(*) FROM {ATTEMPTS} c WHERE {_IS_UNMAPPED_RESPONSE} GROUP BY response"""

FUNNEL_OUTCOME = f"""
    CASE WHEN coalesce(client_type, '') NOT IN {plans.CLIENT_TYPES} THEN 'client_type'
        WHEN {plans.IN_COHORT} THEN 'cohort'
        WHEN coalesce(status, '') NOT IN {plans.STATUSES} THEN 'status'
        WHEN campaign IN {plans.REPORT_CAMPAIGNS} THEN 'reported'
        WHEN campaign IN {plans.WORKING_CAMPAIGNS} THEN 'working_only'
        ELSE 'campaign' END"""

POPULATION_FUNNEL = f"""
SELECT snapshot_date, {FUNNEL_OUTCOME} AS outcome,
    count(*) AS row_count, count(DISTINCT member_id) AS members,
    sum(coalesce(overdue_today, 0)) AS overdue_total
FROM portfolio GROUP BY 1, 2"""

SNAPSHOT_HEALTH = """
WITH versions AS (
    SELECT snapshot_date, sum(n)::BIGINT AS distinct_rows,
        count(member_id) FILTER (n > 1) AS conflicting_members
    FROM (SELECT snapshot_date, member_id, count(*) AS n FROM (SELECT DISTINCT * FROM portfolio)
        GROUP BY ALL)
    GROUP BY 1)
SELECT snapshot_date, count(*) AS row_count, count(*) - distinct_rows AS repeated_rows,
    count(DISTINCT member_id) AS members, conflicting_members,
    count(*) - count(member_id) AS null_id_rows,
    count(*) FILTER (coalesce(age_initial, -1) < 0 OR coalesce(age_today, -1) < 0) AS bad_age_rows,
    count(*) FILTER (coalesce(overdue_period, -1) < 0 OR coalesce(overdue_today, -1) < 0)
        AS bad_amount_rows,
    count(*) - lag(count(*)) OVER (ORDER BY snapshot_date) AS row_change
FROM portfolio JOIN versions USING (snapshot_date)
GROUP BY snapshot_date, distinct_rows, conflicting_members"""

LEDGER_STALENESS = f"""
SELECT l.member_id, min(first_seen) AS first_seen,
    ({RUN_DATE} - min(first_seen))::INT AS days_in_ledger,
    max(l.age_today) AS ledger_age, max(l.overdue_today) AS ledger_overdue,
    max(p.age_today) AS live_age, max(p.overdue_today) AS live_overdue,
    CASE WHEN count(p.member_id) = 0 THEN 'gone' WHEN live_age = 0 THEN 'cured'
        ELSE coalesce(['better', 'same', 'worse'][2 + sign(live_age - ledger_age)], 'unknown')
    END AS standing
FROM ledger l LEFT JOIN {TODAY} p ON l.member_id = p.member_id
WHERE l.member_id IS NOT NULL GROUP BY l.member_id"""

REPORT_REPEATED_MEMBERS = f"""
WITH population AS (
    SELECT DISTINCT * FROM ({plans.WORKING_POPULATION}) WHERE campaign IN {plans.REPORT_CAMPAIGNS}),
profiled AS (SELECT {parse_id_sql("member_id")} AS member_id FROM {current("profiles")})
SELECT member_id, count(*) AS report_rows,
    (SELECT count(*) FROM population p WHERE p.member_id = r.member_id) AS population_rows,
    (SELECT count(DISTINCT debtor_id) FROM {ATTEMPTS} c WHERE c.member_id = r.member_id)
        AS id_spellings,
    (SELECT count(*) FROM profiled p WHERE p.member_id = r.member_id) AS profile_rows,
    count(DISTINCT [fall_day]) AS fall_days, count(DISTINCT [risk]) AS risks
FROM ({plans.DAILY_REPORT}) r WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1"""

_STATED_TENURES = f"""(
    SELECT member_id, max(stated_tenure) AS stated_tenure
    FROM {TODAY} WHERE member_id IS NOT NULL GROUP BY 1)"""

TENURE_BAND_AUDIT = f"""
SELECT member_id, stated_tenure, joined_on, tenure_months, tenure_band,
    CASE WHEN joined_on IS NULL THEN 'no_joining' WHEN joined_on > {RUN_DATE} THEN 'future_joining'
        WHEN joined_on > {RUN_DATE} - 30 THEN 'first_month'
        WHEN abs(tenure_months * 30 / 365.25 - stated_tenure) > 1 THEN 'differs_from_stated'
    END AS doubt
FROM {plans.with_tenure(plans.with_report_date(_STATED_TENURES))} WHERE doubt IS NOT NULL"""
