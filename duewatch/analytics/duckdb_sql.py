"""DuckDB reference queries that give the expected test results for the exact analyses."""

from __future__ import annotations

from duewatch.functions.duckdb_sql import (
    ATTEMPTS,
    FLAGGED_ATTEMPTS,
    RUN_DATE,
    current,
    cut_day,
    parse_id_sql,
    parse_promise_date_sql,
)
from duewatch.plans.duckdb_sql import (
    BACKFILLED_LEDGER_ROWS,
    DAILY_REPORT,
    IN_COHORT,
    RANKED_ATTEMPTS,
    REPORT_BACKFILL,
    TODAY,
    priority,
    roll_state,
)

_REPORT = f"(FROM ({DAILY_REPORT}) WHERE member_id IS NOT NULL)"
_ACCOUNTS = "(SELECT DISTINCT * FROM portfolio)"
_MONTH_END_ACCOUNTS = (
    f"(FROM {_ACCOUNTS} WHERE snapshot_date = last_day(snapshot_date))"
)
_CALENDAR = "(SELECT DISTINCT snapshot_date FROM portfolio)"
_DATED_ATTEMPTS = f"""(
    FROM {FLAGGED_ATTEMPTS} WHERE member_id IS NOT NULL AND contact_day IS NOT NULL)"""
MEMBER_AGES = """(
    SELECT member_id, snapshot_date, max(age_today) AS age_today
    FROM portfolio WHERE member_id IS NOT NULL GROUP BY ALL)"""


def _count_members_sql(condition: str) -> str:
    return f"count(DISTINCT member_id) FILTER ({condition})"


def _previous_snapshot_sql(table: str) -> str:
    return f"(FROM {table} QUALIFY dense_rank() OVER (ORDER BY snapshot_date DESC) = 2)"


CAMPAIGN_SCORECARD = f"""
SELECT campaign, assignee, count(DISTINCT member_id) AS members,
    {_count_members_sql("worked_flag = 1")} AS worked,
    {_count_members_sql("recent_contact = 'GESTIONADO'")} AS worked_recently,
    {_count_members_sql("contacted = 1")} AS reached, {_count_members_sql("direct_contact = 1")} AS reached_directly,
    {_count_members_sql("effective = 1")} AS agreed, {_count_members_sql("promise_kept = 1")} AS kept,
    {_count_members_sql("roll_state = 'NORMALIZA'")} AS cured,
    worked / members AS coverage, kept / nullif(agreed, 0) AS kept_rate
FROM {_REPORT} GROUP BY campaign, assignee"""

ASSIGNEE_WORKLIST = f"""
SELECT assignee, row_number() OVER (PARTITION BY assignee
        ORDER BY promise_today DESC, work_priority, overdue_today DESC, member_id)::INT
    AS call_order, member_id, promise_today, work_priority, overdue_today
FROM (
    SELECT assignee, member_id, count(*) FILTER (promise_status = 'Promesa Hoy') > 0
        AS promise_today, min(work_priority) AS work_priority, max(overdue_today) AS overdue_today
    FROM {_REPORT} WHERE overdue_today > 3000
        AND (recent_contact = 'SIN_GESTION' OR promise_status IN ('Promesa Hoy', 'Promesa rota'))
    GROUP BY assignee, member_id)
QUALIFY call_order <= 50"""

PROMISE_AGENDA = f"""
SELECT campaign, due_on, count(*) AS members, sum(at_stake) AS overdue_total,
    sum(sum(at_stake)) OVER (PARTITION BY campaign ORDER BY due_on) AS overdue_to_date
FROM (
    SELECT campaign, {parse_promise_date_sql("promise_date")} AS due_on, member_id,
        coalesce(max(overdue_today), 0) AS at_stake
    FROM {_REPORT} WHERE promise_status IN ('Promesa Hoy', 'Promesa pendiente') GROUP BY 1, 2, 3)
GROUP BY campaign, due_on"""

TENURE_PROFILE_CUBE = f"""
SELECT grouping(tenure_band, profile_group, work_priority)::INT AS omitted,
    tenure_band, profile_group, work_priority, count(DISTINCT member_id) AS members,
    {_count_members_sql("roll_state = 'NORMALIZA'")} AS cured,
    {_count_members_sql("roll_state = 'DETERIORA'")} AS worsened, worsened / members AS worsened_share
FROM {_REPORT} GROUP BY CUBE (tenure_band, profile_group, work_priority) HAVING members > 0"""

SHARED_PHONE_HOUSEHOLDS = f"""
WITH RECURSIVE numbers AS (
    SELECT DISTINCT member_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (SELECT member_id, unnest([phone_home, phone_mail, phone_family, phone_mobile]) AS phone
        FROM {TODAY} WHERE member_id IS NOT NULL)
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''),
reachable AS (
    SELECT member_id, member_id AS other FROM {TODAY} WHERE member_id IS NOT NULL
    UNION
    SELECT r.member_id, b.member_id
    FROM reachable r JOIN numbers a ON a.member_id = r.other JOIN numbers b USING (digits))
SELECT member_id, min(other) AS household_id, count(DISTINCT other) AS household_size
FROM reachable GROUP BY member_id"""

RECOVERY_ROLLUP = f"""
SELECT snapshot_date, (3 - grouping(region) - grouping(zone) - grouping(campaign))::INT AS depth,
    region, zone, campaign, count(*) AS accounts, count(DISTINCT member_id) AS members,
    sum(coalesce(overdue_period, 0)) AS overdue_period, sum(coalesce(collected, 0)) AS collected,
    sum(coalesce(overdue_today, 0)) AS overdue_today,
    if(sum(overdue_period) > 0, sum(coalesce(collected, 0)) / sum(overdue_period), NULL)
        AS recovery_rate
FROM {_ACCOUNTS} GROUP BY snapshot_date, ROLLUP (region, zone, campaign)"""

COHORT_CURE_CURVES = f"""
WITH entries AS (
    SELECT member_id, min(snapshot_date) AS entry_date FROM portfolio
    WHERE member_id IS NOT NULL AND {IN_COHORT} GROUP BY 1),
cures AS (
    SELECT entry_date, (SELECT min(snapshot_date) FROM {MEMBER_AGES} a
        WHERE a.member_id = e.member_id AND snapshot_date > entry_date AND age_today = 0)
        AS cured_on
    FROM entries e)
SELECT entry_date, snapshot_date, (snapshot_date - entry_date)::INT AS days_since_entry,
    count(*) AS members, count(*) FILTER (cured_on <= snapshot_date) AS cured,
    cured / members AS cure_rate
FROM cures JOIN {_CALENDAR} ON snapshot_date >= entry_date GROUP BY 1, 2"""

OFFER_COVERAGE = f"""
SELECT campaign,
    CASE WHEN revesta THEN if(acr, 'both', 'revesta') ELSE if(acr, 'acr', 'none') END AS offers,
    count(DISTINCT member_id) AS members, sum(coalesce(overdue_today, 0)) AS overdue_total,
    {_count_members_sql("direct IS NOT TRUE")} AS never_direct
FROM (
    SELECT DISTINCT *, member_id IN (SELECT member_id FROM {current("list_revesta")}) AS revesta,
        member_id IN (SELECT member_id FROM {current("list_acr")}) AS acr,
        member_id IN (SELECT member_id FROM {FLAGGED_ATTEMPTS} WHERE is_direct) AS direct
    FROM {TODAY} WHERE member_id IS NOT NULL AND age_today > 0)
GROUP BY 1, 2"""

ROLL_RATE_MATRIX = f"""
SELECT *, accounts / sum(accounts) OVER (PARTITION BY close_date, from_age) AS roll_rate
FROM (
    SELECT snapshot_date AS close_date, least(age_initial, 4) AS from_age,
        least(age_today, 4) AS to_age, count(*) AS accounts,
        sum(coalesce(overdue_period, 0)) AS overdue_period
    FROM {_ACCOUNTS}
    WHERE age_initial >= 0 AND age_today >= 0 AND snapshot_date IN (
        SELECT max(snapshot_date) FROM portfolio GROUP BY last_day(snapshot_date))
    GROUP BY 1, 2, 3)"""

AMOUNT_THRESHOLD_CALIBRATION = f"""
SELECT snapshot_date, count(*) AS accounts, quantile_cont(overdue_period, 0.25) AS low,
    quantile_cont(overdue_period, 0.5) AS middle, quantile_cont(overdue_period, 0.75) AS high,
    avg((overdue_period <= 149767.5)::INT) AS low_share,
    avg((overdue_period >= 416235)::INT) AS high_share
FROM {_ACCOUNTS} WHERE overdue_period > 0 GROUP BY snapshot_date"""

SEGMENT_RISK_REFRESH = f"""
SELECT segment, accounts, worsened, worsened_share,
    CASE WHEN 3 * place <= n THEN 'Riesgo Alto' WHEN 3 * place <= 2 * n THEN 'Riesgo medio'
        ELSE 'Riesgo bajo' END AS risk,
    coalesce((SELECT min(r.risk) FROM {current("segment_risk")} r WHERE r.segment = s.segment),
        'Riesgo bajo') AS previous_risk
FROM (
    SELECT segment, count(*) AS accounts, count(*) FILTER (age_today > age_initial) AS worsened,
        worsened / accounts AS worsened_share, count(*) OVER () AS n,
        row_number() OVER (ORDER BY worsened_share DESC, segment) AS place
    FROM {_MONTH_END_ACCOUNTS}
    WHERE segment IS NOT NULL AND age_initial IS NOT NULL AND age_today IS NOT NULL
    GROUP BY segment) s"""


def _priority_sql(risk_table: str) -> str:
    return f"""(
    SELECT account, min({priority("coalesce(risk, 'Riesgo bajo')")}) AS priority
    FROM accounts a LEFT JOIN {risk_table} r ON a.segment IS NOT DISTINCT FROM r.segment GROUP BY 1)"""


RISK_CHANGE_IMPACT = f"""
WITH accounts AS MATERIALIZED (
    SELECT row_number() OVER () AS account, * FROM (SELECT DISTINCT * FROM {TODAY}))
SELECT segment, o.priority AS old_priority, n.priority AS new_priority, count(*) AS accounts,
    sum(coalesce(overdue_period, 0)) AS overdue_period
FROM accounts JOIN {_priority_sql(_previous_snapshot_sql("segment_risk"))} o USING (account)
    JOIN {_priority_sql(current("segment_risk"))} n USING (account)
WHERE o.priority IS DISTINCT FROM n.priority GROUP BY 1, 2, 3"""


def _member_states_sql(snapshot: str) -> str:
    return f"""(
    SELECT member_id, max(age_today) AS age, max(overdue_today) AS overdue,
        list_sort(list(DISTINCT (campaign, status, assignee, age_today, overdue_today))) AS state
    FROM {snapshot} WHERE member_id IS NOT NULL GROUP BY 1)"""


SNAPSHOT_CHANGES = f"""
SELECT member_id,
    CASE WHEN o.state IS NULL THEN 'entered' WHEN n.state IS NULL THEN 'left' ELSE 'changed' END
        AS change_type,
    o.age AS old_age, n.age AS new_age, o.overdue AS old_overdue, n.overdue AS new_overdue
FROM {_member_states_sql(_previous_snapshot_sql("portfolio"))} o
FULL JOIN {_member_states_sql(TODAY)} n USING (member_id)
WHERE o.state IS DISTINCT FROM n.state"""

MEMBER_MASTER_UPSERT = """
SELECT member_id, min(snapshot_date) OVER member AS first_snapshot, snapshot_date AS last_snapshot,
    count(DISTINCT snapshot_date) OVER member AS snapshots,
    snapshot_date = (SELECT max(snapshot_date) FROM portfolio) AS is_current,
    age_today, overdue_today, campaign, status, assignee
FROM portfolio WHERE member_id IS NOT NULL
WINDOW member AS (PARTITION BY member_id)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY snapshot_date DESC,
    age_today DESC NULLS LAST, overdue_today DESC NULLS LAST, campaign, status, assignee) = 1"""

MEMBER_ARREARS_HISTORY = f"""
WITH sightings AS (
    SELECT *, (snapshot_date, age_today) IS DISTINCT FROM lag((next_date, age_today))
        OVER (PARTITION BY member_id ORDER BY snapshot_date) AS starts
    FROM {MEMBER_AGES}
    JOIN (SELECT *, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date FROM {_CALENDAR})
        USING (snapshot_date))
SELECT member_id, valid_from, last(next_date ORDER BY snapshot_date) AS valid_to, age_today,
    count(*) AS snapshots
FROM (
    SELECT *, max(if(starts, snapshot_date, NULL))
        OVER (PARTITION BY member_id ORDER BY snapshot_date) AS valid_from
    FROM sightings)
GROUP BY member_id, valid_from, age_today"""

CHANNEL_EFFECTIVENESS = f"""
SELECT contact_day - (isodow(contact_day) - 1)::INT AS week_start, action, count(*) AS attempts,
    count(*) FILTER (is_reached) AS reached, count(*) FILTER (is_direct) AS reached_directly,
    count(*) FILTER (is_agreed) AS agreed, count(promise_day) AS promises,
    reached_directly / attempts AS direct_rate,
    agreed / nullif(reached_directly, 0) AS agreement_rate
FROM {FLAGGED_ATTEMPTS} GROUP BY 1, 2"""

TOP_NONPAYMENT_REASONS = f"""
WITH latest AS (
    SELECT member_id, first(reason ORDER BY contact_day DESC NULLS LAST, reason) AS reason
    FROM {ATTEMPTS} WHERE member_id IS NOT NULL AND reason <> '' GROUP BY 1),
profiled AS (
    SELECT DISTINCT {parse_id_sql("member_id")} AS member_id, profile_group FROM {current("profiles")})
SELECT profile_group,
    row_number() OVER (PARTITION BY profile_group ORDER BY count(*) DESC, reason)::INT
        AS reason_rank,
    reason, count(*) AS members, count(*) / sum(count(*)) OVER (PARTITION BY profile_group) AS share
FROM latest LEFT JOIN profiled USING (member_id)
GROUP BY profile_group, reason QUALIFY reason_rank <= 3"""

UNANSWERED_STREAKS = f"""
SELECT member_id, contact_days, length(streaks[-1]) AS open_streak,
    length(list_max(streaks)) AS longest_streak, last_answered
FROM (
    SELECT member_id, count(*) AS contact_days, max(contact_day) FILTER (answered) AS last_answered,
        string_split(string_agg(if(answered, '|', 'x'), '' ORDER BY contact_day), '|') AS streaks
    FROM (SELECT member_id, contact_day, bool_or(is_reached) AS answered FROM {_DATED_ATTEMPTS}
        WHERE contact_day <= {RUN_DATE} GROUP BY 1, 2)
    GROUP BY member_id)
WHERE open_streak >= 5"""

CONTACT_PRESSURE = f"""
SELECT member_id, max(week_load) AS peak_load,
    first(contact_day ORDER BY week_load DESC, contact_day) AS peak_day,
    count(DISTINCT contact_day) FILTER (week_load > 7) AS days_over, count(*) AS attempts
FROM (
    SELECT *, count(*) OVER (PARTITION BY member_id ORDER BY contact_day
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week_load
    FROM {_DATED_ATTEMPTS})
GROUP BY member_id HAVING peak_load > 7"""

PROMISE_OUTCOMES = f"""
WITH balances AS (
    SELECT member_id, snapshot_date, max(overdue_today) AS balance
    FROM portfolio WHERE overdue_today IS NOT NULL GROUP BY 1, 2),
promises AS (
    SELECT DISTINCT member_id, contact_day AS made_on, promise_day AS due_on
    FROM {_DATED_ATTEMPTS} WHERE promise_day >= contact_day)
SELECT p.*, b.snapshot_date AS before_date, b.balance AS overdue_before,
    a.snapshot_date AS after_date, a.balance AS overdue_after,
    CASE WHEN a.balance IS NULL OR b.balance IS NULL THEN 'unknown'
        WHEN a.balance < b.balance THEN 'reduced' ELSE 'not_reduced' END AS outcome
FROM promises p
ASOF LEFT JOIN balances b ON p.member_id = b.member_id AND p.made_on >= b.snapshot_date
ASOF LEFT JOIN balances a ON p.member_id = a.member_id AND p.due_on < a.snapshot_date"""

CONTACT_EFFORT_BY_CAMPAIGN = f"""
SELECT date_trunc('month', contact_day)::DATE AS month_start,
    snapshot_date IS NOT NULL AS in_portfolio, campaign, count(*) AS attempts,
    count(DISTINCT c.member_id) AS members, count(promise_day) AS promises
FROM {_DATED_ATTEMPTS} c
ASOF LEFT JOIN (SELECT member_id, snapshot_date, min(campaign) AS campaign FROM portfolio
    GROUP BY 1, 2) p ON c.member_id = p.member_id AND contact_day >= snapshot_date
GROUP BY 1, 2, 3"""

COLLECTOR_PROMISE_RELIABILITY = f"""
SELECT agent, count(*) AS promises, count(*) FILTER (outcome <> 'unknown') AS checked,
    count(*) FILTER (outcome = 'reduced') AS reduced, reduced / nullif(checked, 0) AS reduced_share,
    (reduced_share + 1.96 ** 2 / (2 * checked)
        - 1.96 * sqrt(reduced_share * (1 - reduced_share) / checked + (1.96 / (2 * checked)) ** 2))
        / (1 + 1.96 ** 2 / checked) AS reliability
FROM (SELECT DISTINCT agent, member_id, contact_day AS made_on, promise_day AS due_on
    FROM {ATTEMPTS} WHERE agent IS NOT NULL)
JOIN ({PROMISE_OUTCOMES}) USING (member_id, made_on, due_on) GROUP BY agent"""

LEDGER_RESPONSE_TIMES = f"""
SELECT l.member_id, first_seen, ({RUN_DATE} - first_seen)::INT AS days_in_ledger,
    (min(contact_day) - first_seen)::INT AS days_to_attempt,
    (min(contact_day) FILTER (is_direct) - first_seen)::INT AS days_to_direct
FROM ({BACKFILLED_LEDGER_ROWS}) l LEFT JOIN {FLAGGED_ATTEMPTS} c
    ON l.member_id = c.member_id AND contact_day BETWEEN first_seen AND {RUN_DATE}
WHERE l.member_id IS NOT NULL GROUP BY 1, 2"""

REPORT_CHANGES = f"""
WITH labels AS MATERIALIZED (
    SELECT member_id, field, label,
        (SELECT count(*) FROM {_CALENDAR} WHERE snapshot_date > report_date) AS days_back
    FROM (FROM ({REPORT_BACKFILL}) WHERE member_id IS NOT NULL) UNPIVOT (label FOR field IN (
        campaign, assignee, roll_state, work_priority, promise_status, recent_contact))),
latest AS (SELECT member_id, field, label FROM labels WHERE days_back = 0),
earlier AS (SELECT member_id, field, label FROM labels WHERE days_back = 1)
SELECT *, 'gained' AS change_type FROM (FROM latest EXCEPT FROM earlier)
UNION ALL SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM latest)"""

RECOVERY_ATTRIBUTION = f"""
WITH totals AS (
    SELECT member_id, date_trunc('month', snapshot_date)::DATE AS month_start, snapshot_date,
        sum(collected) AS total
    FROM {_ACCOUNTS} WHERE member_id IS NOT NULL GROUP BY ALL HAVING total IS NOT NULL),
periods AS (
    SELECT t.*, coalesce(p.snapshot_date, t.month_start - 1) AS since,
        t.total - coalesce(p.total, 0) AS receipt
    FROM totals t ASOF LEFT JOIN totals p
        ON t.member_id = p.member_id AND t.month_start = p.month_start
        AND t.snapshot_date > p.snapshot_date),
credited AS (
    SELECT p.*, contact_day IS NOT NULL AS attributed, agent, action
    FROM periods p LEFT JOIN (FROM {RANKED_ATTEMPTS} WHERE contacted = 1) c
        ON p.member_id = c.member_id AND contact_day > since AND contact_day <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY p.member_id, snapshot_date
        ORDER BY response_rank, contact_day DESC, agent, action) = 1)
SELECT month_start, attributed, agent, action, count(*) AS periods,
    count(DISTINCT member_id) AS members, sum(receipt) AS amount
FROM credited GROUP BY ALL"""

CUT_CALENDAR_BACKTEST = f"""
WITH judged AS (
    SELECT a.*, fall_day, fall_day <= day(snapshot_date) AS cut_passed,
        10 * count(*) FILTER (age_today > age_initial) OVER cut >= count(*) OVER cut AS seen_passed
    FROM (SELECT *, {cut_day("cut_text")} AS cut_day FROM {_ACCOUNTS}
        WHERE age_initial IS NOT NULL AND age_today IS NOT NULL) a
    LEFT JOIN (SELECT DISTINCT cut_day, fall_day FROM cut_calendar) c
        ON a.cut_day IS NOT DISTINCT FROM c.cut_day
    WINDOW cut AS (PARTITION BY snapshot_date, a.cut_day, fall_day))
SELECT snapshot_date, cut_day, fall_day, count(*) AS accounts,
    count(*) FILTER (age_today > age_initial) AS aged, cut_passed, seen_passed,
    CASE WHEN fall_day IS NULL THEN 'unlisted' WHEN cut_passed = seen_passed THEN 'agrees'
        WHEN cut_passed THEN 'calendar_early' ELSE 'calendar_late' END AS verdict,
    count(*) FILTER ({roll_state("cut_passed")} IS DISTINCT FROM {roll_state("seen_passed")}) AS relabelled
FROM judged GROUP BY snapshot_date, cut_day, fall_day, cut_passed, seen_passed"""
