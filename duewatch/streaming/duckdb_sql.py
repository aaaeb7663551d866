"""DuckDB reference queries for testing each stream's output once all input is processed."""

from __future__ import annotations

from duewatch.analytics.duckdb_sql import MEMBER_AGES
from duewatch.functions.duckdb_sql import ATTEMPTS, FLAGGED_ATTEMPTS, RUN_DATE
from duewatch.plans.duckdb_sql import BACKFILLED_LEDGER_ROWS, CONTACT_SUMMARY

STREAM_CONTACT_DEDUP = f"SELECT * FROM {ATTEMPTS}"

STREAM_CONTACT_SUMMARY = CONTACT_SUMMARY

STREAM_LEDGER = BACKFILLED_LEDGER_ROWS

STREAM_DAILY_ACTIVITY = f"""
SELECT contact_day, agent, count(*) AS attempts, count(*) FILTER (is_direct) AS reached_directly,
    count(promise_day) AS promises, count(*) FILTER (logged_at::DATE > contact_day) AS logged_late
FROM {FLAGGED_ATTEMPTS} GROUP BY 1, 2"""

STREAM_AGENT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY agent ORDER BY logged_at) AS gap
    FROM {ATTEMPTS} WHERE agent IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
        OVER (PARTITION BY agent ORDER BY logged_at) AS breaks
    FROM gaps)
SELECT agent, min(logged_at) AS session_start, max(logged_at) AS session_end,
    count(*) AS attempts, count(promise_day) AS promises
FROM numbered GROUP BY agent, breaks"""

STREAM_PROMISE_FOLLOW_UP = f"""
SELECT p.member_id, due_on, min(contact_day) AS followed_up_on,
    CASE WHEN followed_up_on IS NOT NULL THEN 'done' WHEN due_on < {RUN_DATE} - 3 THEN 'missed'
        ELSE 'open' END AS follow_up
FROM (SELECT DISTINCT member_id, promise_day AS due_on FROM {ATTEMPTS}) p
LEFT JOIN (SELECT DISTINCT member_id, contact_day FROM {ATTEMPTS} WHERE contact_day <= {RUN_DATE}) c
    ON p.member_id = c.member_id AND contact_day - due_on BETWEEN 1 AND 3
WHERE p.member_id IS NOT NULL AND due_on IS NOT NULL GROUP BY 1, 2"""

STREAM_DETERIORATION_ALERTS = f"""
SELECT n.member_id, n.snapshot_date, max(o.snapshot_date) AS previous_date,
    arg_max(o.age_today, o.snapshot_date) AS previous_age, n.age_today,
    n.age_today > max(o.age_today) AS worst_ever
FROM {MEMBER_AGES} n JOIN {MEMBER_AGES} o
    ON n.member_id = o.member_id AND o.snapshot_date < n.snapshot_date AND o.age_today IS NOT NULL
GROUP BY n.member_id, n.snapshot_date, n.age_today HAVING n.age_today > previous_age"""
