"""Reference SQL (DuckDB) for the reports in `gridwatch.plans.reports`.

Each constant states, over views named occurrences, criticality and
occurrence_changes, the rows its report must return at the reporting
instants.  The tests compare the Spark reports with these.
"""

from __future__ import annotations

from gridwatch.functions.sql import (
    CLEAN_CTE,
    CRITICAL_CTE,
    alerts_cte,
    breakdown_cte,
    delta_cte,
    flag_text,
    minutes,
    open_critical_cte,
    open_pred,
    panorama_cte,
    service,
    set_name,
    ts,
    with_ctes,
)

AT = "2024-04-10 18:00:00"
PREV = "2024-04-10 17:00:00"
CUT = "2024-07-01 00:00:00"
STALE_AT = "2024-06-30 00:00:00"
RUN_ID = "20240410180000"

_BASE = (CLEAN_CTE, CRITICAL_CTE)

CLEAN_OCCURRENCES_SQL = with_ctes(CLEAN_CTE) + " SELECT * FROM clean"

REJECTED_OCCURRENCES_SQL = with_ctes(CLEAN_CTE) + """
SELECT occurrence_id, conjunto, regional, abrangencia, ci, opened_at, closed_at_text, sla_minutes, reason
FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT occurrence_id, conjunto, regional, abrangencia, ci, opened_at, closed_at_text, sla_minutes, 'DUP_ID'
FROM usable WHERE n_rows > 1"""

CRITICAL_SETS_SQL = with_ctes(CRITICAL_CTE) + " SELECT conjunto FROM critical"

OPEN_AT_SQL = with_ctes(CLEAN_CTE) + f" SELECT * FROM clean WHERE {open_pred(AT)}"

SERVICE_TIME_SQL = with_ctes(CLEAN_CTE) + f"""
SELECT occurrence_id, conjunto, opened_at, closed_at, sla_minutes, {service(AT)} AS service_minutes FROM clean"""

SLA_STATUS_SQL = with_ctes(CLEAN_CTE) + f"""
SELECT occurrence_id, conjunto, service_minutes, sla_minutes, sla_minutes - service_minutes AS sla_remaining,
       CASE WHEN sla_minutes - service_minutes IS NULL THEN 'UNKNOWN'
            WHEN sla_minutes - service_minutes < 0 THEN 'BREACHED' ELSE 'WITHIN' END AS sla_status
FROM (SELECT *, {service(AT)} AS service_minutes FROM clean)"""

JOIN_CRITICAL_SQL = with_ctes(*_BASE) + " SELECT * FROM clean WHERE conjunto IN (SELECT conjunto FROM critical)"

PANORAMA_SQL = with_ctes(*_BASE, panorama_cte(AT, "pano")) + " SELECT * FROM pano"

IMPACT_BREAKDOWN_SQL = with_ctes(*_BASE, breakdown_cte(AT)) + " SELECT * FROM breakdown"

PANORAMA_DELTA_SQL = with_ctes(*_BASE, delta_cte(PREV, AT)) + " SELECT * FROM delta"

FORMAT_ALERTS_SQL = (
    with_ctes(*_BASE, delta_cte(PREV, AT), breakdown_cte(AT), alerts_cte(RUN_ID)) + " SELECT * FROM alerts"
)

SLA_BREACHES_SQL = with_ctes(*_BASE, open_critical_cte(AT)) + """
SELECT occurrence_id, conjunto, regional, abrangencia, ci, opened_at, service_minutes, sla_minutes,
       service_minutes - sla_minutes AS overdue_minutes
FROM open_crit WHERE sla_remaining < 0"""

STALE_OPEN_OCCURRENCES_SQL = with_ctes(*_BASE) + f"""
SELECT occurrence_id, conjunto, regional, opened_at,
       ((epoch_us({ts(STALE_AT)}) - epoch_us(opened_at)) // 86400000000)::BIGINT AS open_days,
       conjunto IN (SELECT conjunto FROM critical) AS is_critical
FROM clean WHERE {open_pred(STALE_AT)} AND opened_at < {ts(STALE_AT)} - INTERVAL 7 DAY"""

TOP_SETS_BY_CI_SQL = with_ctes(*_BASE, panorama_cte(AT, "pano")) + """
SELECT conjunto, rank::INTEGER AS rank, ci_total, n_open FROM (
  SELECT *, rank() OVER (ORDER BY ci_total DESC) AS rank FROM pano) WHERE rank <= 10"""

REGIONAL_ROLLUP_SQL = with_ctes(*_BASE, open_critical_cte(AT)) + """
SELECT CASE grouping(regional, abrangencia) WHEN 0 THEN 'scope' WHEN 1 THEN 'regional' ELSE 'total' END AS level,
       regional, abrangencia, count(*)::BIGINT AS n_open, sum(coalesce(ci, 0))::BIGINT AS ci_total,
       count(DISTINCT conjunto)::BIGINT AS n_sets
FROM open_crit GROUP BY ROLLUP (regional, abrangencia)"""

CRITICAL_SHARE_BY_REGIONAL_SQL = with_ctes(*_BASE) + f"""
SELECT regional, n_open, n_open_critical, ci_total, ci_critical,
       CASE WHEN ci_total <> 0 THEN ci_critical / ci_total END AS ci_share FROM (
  SELECT regional, count(*)::BIGINT AS n_open, count_if(crit)::BIGINT AS n_open_critical,
         sum(coalesce(ci, 0))::BIGINT AS ci_total, sum(CASE WHEN crit THEN coalesce(ci, 0) ELSE 0 END)::BIGINT AS ci_critical
  FROM (SELECT *, conjunto IN (SELECT conjunto FROM critical) AS crit FROM clean WHERE {open_pred(AT)})
  GROUP BY regional)"""

MATRIX_CONFLICTS_SQL = f"""
SELECT conjunto, count(*)::BIGINT AS n_rows, count_if(crit)::BIGINT AS n_critical_rows,
       count_if(crit) > 0 AND count_if(crit) < count(*) AS conflict,
       list_sort(list_distinct(list(flag) FILTER (WHERE flag IS NOT NULL))) AS flags
FROM (SELECT {set_name('conjunto')} AS conjunto, {flag_text('critico')} AS flag,
             coalesce({flag_text('critico')} IN ('SIM', 'S', 'TRUE', '1'), false) AS crit FROM criticality)
WHERE conjunto IS NOT NULL GROUP BY conjunto HAVING count(*) > 1"""

UNMATCHED_SETS_SQL = with_ctes(*_BASE) + f"""
SELECT conjunto, 'NOT_IN_MATRIX' AS kind, count(*)::BIGINT AS n_occurrences FROM clean
WHERE conjunto NOT IN (SELECT {set_name('conjunto')} FROM criticality WHERE {set_name('conjunto')} IS NOT NULL)
GROUP BY conjunto
UNION ALL
SELECT conjunto, 'NO_OCCURRENCES', 0::BIGINT FROM critical WHERE conjunto NOT IN (SELECT conjunto FROM clean)"""


# Whole-period views, stated by brute force over every tick or pair.

_CRIT_OCC = """
crit_occ AS (SELECT * FROM clean WHERE conjunto IN (SELECT conjunto FROM critical))"""

_HISTORY = f"""
ticks AS (
  SELECT unnest(generate_series({ts('2024-01-01 12:00:00')}, {ts('2024-06-30 12:00:00')}, INTERVAL 12 HOUR)) AS t
),
counts AS (
  SELECT t, conjunto, count(*) AS n FROM ticks JOIN crit_occ
    ON opened_at <= t AND (closed_at IS NULL OR closed_at > t) GROUP BY t, conjunto
),
grid AS (SELECT t, conjunto FROM ticks CROSS JOIN (SELECT DISTINCT conjunto FROM crit_occ)),
filled AS (
  SELECT g.t, g.conjunto, coalesce(c.n, 0)::BIGINT AS n FROM grid g LEFT JOIN counts c ON g.t = c.t AND g.conjunto = c.conjunto
),
hist AS (
  SELECT t AS as_of, conjunto, coalesce(lag(n) OVER (PARTITION BY conjunto ORDER BY t), 0)::BIGINT AS prev_open,
         n AS n_open FROM filled
),
history AS (
  SELECT as_of, conjunto, prev_open, n_open, n_open - prev_open AS delta,
         CASE WHEN prev_open = 0 THEN 'NEW' WHEN n_open = 0 THEN 'CLEARED' WHEN n_open > prev_open THEN 'UP'
              WHEN n_open < prev_open THEN 'DOWN' ELSE 'SAME' END AS trend
  FROM hist WHERE prev_open > 0 OR n_open > 0
)"""

PANORAMA_HISTORY_SQL = with_ctes(*_BASE, _CRIT_OCC, _HISTORY) + " SELECT * FROM history"

TREND_STREAKS_SQL = with_ctes(*_BASE, _CRIT_OCC, _HISTORY) + """,
rising AS (
  SELECT *, (epoch(as_of) // 43200)::BIGINT - row_number() OVER (PARTITION BY conjunto ORDER BY as_of) AS island
  FROM history WHERE delta > 0
)
SELECT conjunto, min(as_of) AS streak_start, max(as_of) AS streak_end, count(*)::BIGINT AS n_ticks,
       sum(delta)::BIGINT AS total_rise, max(n_open)::BIGINT AS peak_open
FROM rising GROUP BY conjunto, island HAVING count(*) >= 3"""

CONCURRENT_PEAK_SQL = with_ctes(*_BASE, _CRIT_OCC) + """,
at_openings AS (
  SELECT a.conjunto, a.opened_at AS t, count(b.occurrence_id) AS n
  FROM (SELECT DISTINCT conjunto, opened_at FROM crit_occ) a
  LEFT JOIN crit_occ b ON a.conjunto = b.conjunto AND b.opened_at <= a.opened_at
       AND (b.closed_at IS NULL OR b.closed_at > a.opened_at)
  GROUP BY a.conjunto, a.opened_at
),
best AS (SELECT conjunto, max(n)::BIGINT AS peak_open FROM at_openings GROUP BY conjunto)
SELECT b.conjunto, b.peak_open,
       CASE WHEN b.peak_open > 0 THEN (SELECT min(t) FROM at_openings x WHERE x.conjunto = b.conjunto AND x.n = b.peak_open) END
FROM best b"""

OUTAGE_EPISODES_SQL = with_ctes(*_BASE, _CRIT_OCC) + """,
ordered AS (
  SELECT *, max(coalesce(closed_at, TIMESTAMP '9999-12-31 23:59:59')) OVER (
           PARTITION BY conjunto ORDER BY opened_at, occurrence_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM crit_occ
),
marked AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR opened_at > reach THEN 1 ELSE 0 END) OVER (
           PARTITION BY conjunto ORDER BY opened_at, occurrence_id ROWS UNBOUNDED PRECEDING) AS episode
  FROM ordered
)
SELECT conjunto, min(opened_at) AS episode_start,
       CASE WHEN count_if(closed_at IS NULL) > 0 THEN NULL ELSE max(closed_at) END AS episode_end,
       count(*)::BIGINT AS n_occurrences, sum(coalesce(ci, 0))::BIGINT AS ci_total, coalesce(max(ci), 0)::BIGINT AS ci_peak
FROM marked GROUP BY conjunto, episode"""

REPEAT_OFFENDERS_SQL = with_ctes(*_BASE, _CRIT_OCC) + """,
windowed AS (
  SELECT a.conjunto, a.occurrence_id, a.opened_at, count(*) AS n
  FROM crit_occ a JOIN crit_occ b ON a.conjunto = b.conjunto AND b.opened_at <= a.opened_at
       AND b.opened_at > a.opened_at - INTERVAL 7 DAY
  GROUP BY a.conjunto, a.occurrence_id, a.opened_at
)
SELECT conjunto, max(n)::BIGINT AS max_in_7_days, min(opened_at) FILTER (WHERE n >= 20) AS first_reached_at
FROM windowed GROUP BY conjunto HAVING max(n) >= 20"""

DAILY_SET_ACTIVITY_SQL = with_ctes(*_BASE) + """,
events AS (
  SELECT conjunto, opened_at::DATE AS day, 1 AS o, 0 AS c, coalesce(ci, 0) AS ci_o FROM clean
  UNION ALL
  SELECT conjunto, closed_at::DATE, 0, 1, 0 FROM clean WHERE closed_at IS NOT NULL
)
SELECT conjunto, day, sum(o)::BIGINT AS n_opened, sum(c)::BIGINT AS n_closed, sum(ci_o)::BIGINT AS ci_opened,
       conjunto IN (SELECT conjunto FROM critical) AS is_critical
FROM events GROUP BY conjunto, day"""

CUSTOMER_MINUTES_INTERRUPTED_SQL = with_ctes(*_BASE, _CRIT_OCC) + f""",
spans AS (
  SELECT conjunto, ci, opened_at, coalesce(closed_at, {ts(CUT)}) AS stop FROM crit_occ
  WHERE coalesce(closed_at, {ts(CUT)}) > opened_at
),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', opened_at), date_trunc('month', stop), INTERVAL 1 MONTH)) AS m
  FROM spans
),
pieces AS (
  SELECT conjunto, m::DATE AS month, ci,
         (epoch_us(least(stop, m + INTERVAL 1 MONTH)) - epoch_us(greatest(opened_at, m))) / 60000000.0 AS minutes
  FROM months
)
SELECT conjunto, month, sum(coalesce(ci, 0) * minutes)::DOUBLE AS cmi, count(*)::BIGINT AS n_occurrences
FROM pieces WHERE minutes > 0 GROUP BY conjunto, month"""

SLA_COMPLIANCE_MONTHLY_SQL = with_ctes(*_BASE, _CRIT_OCC) + f"""
SELECT conjunto, date_trunc('month', closed_at)::DATE AS month, count(*)::BIGINT AS n_closed,
       count_if({minutes('opened_at', 'closed_at')} <= sla_minutes)::BIGINT AS n_within,
       count_if({minutes('opened_at', 'closed_at')} <= sla_minutes) / count(*) AS compliance
FROM crit_occ WHERE closed_at IS NOT NULL AND sla_minutes IS NOT NULL GROUP BY conjunto, month"""

RESTORE_TIME_BY_SET_SQL = with_ctes(*_BASE, _CRIT_OCC) + """
SELECT conjunto, count(*)::BIGINT AS n_closed, avg(m) AS mean_minutes, max(m) AS max_minutes,
       CASE WHEN sum(coalesce(ci, 0)) <> 0 THEN sum(coalesce(ci, 0) * m) / sum(coalesce(ci, 0)) END AS ci_weighted_minutes
FROM (SELECT *, (epoch_us(closed_at) - epoch_us(opened_at)) / 60000000.0 AS m FROM crit_occ WHERE closed_at IS NOT NULL)
GROUP BY conjunto"""

DERIVE_CHANGE_FEED_SQL = with_ctes(CLEAN_CTE) + """
SELECT occurrence_id, conjunto, 1 AS sign, ci, opened_at AS event_ts FROM clean
UNION ALL
SELECT occurrence_id, conjunto, -1, ci, closed_at FROM clean WHERE closed_at IS NOT NULL"""

RECONCILE_FEED_SQL = with_ctes(CLEAN_CTE) + f""",
feed AS (
  SELECT DISTINCT change_id, occurrence_id, {set_name('conjunto')} AS conjunto, sign, ci, event_ts FROM occurrence_changes
),
ids AS (SELECT occurrence_id FROM clean UNION SELECT occurrence_id FROM feed),
per AS (
  SELECT i.occurrence_id, x.occurrence_id IS NOT NULL AS in_extract, x.closed_at IS NOT NULL AS closed_x,
    (SELECT count(*) FROM feed f WHERE f.occurrence_id = i.occurrence_id AND f.sign = 1) AS n_open,
    (SELECT count(*) FROM feed f WHERE f.occurrence_id = i.occurrence_id AND f.sign = -1) AS n_close,
    (SELECT count(*) FROM feed f WHERE f.occurrence_id = i.occurrence_id AND f.sign = 1 AND f.event_ts <> x.opened_at) AS open_diff,
    (SELECT count(*) FROM feed f WHERE f.occurrence_id = i.occurrence_id AND f.sign = -1 AND f.event_ts <> x.closed_at) AS close_diff,
    (SELECT count(*) FROM feed f WHERE f.occurrence_id = i.occurrence_id AND f.conjunto <> x.conjunto) AS set_diff,
    (SELECT count(*) FROM feed f WHERE f.occurrence_id = i.occurrence_id AND x.occurrence_id IS NOT NULL
        AND f.ci IS DISTINCT FROM x.ci) AS ci_diff
  FROM ids i LEFT JOIN clean x ON i.occurrence_id = x.occurrence_id
),
issues AS (
  SELECT occurrence_id, list_sort(list_filter([
    CASE WHEN ci_diff > 0 THEN 'CI' END,
    CASE WHEN close_diff > 0 THEN 'CLOSE_TIME' END,
    CASE WHEN in_extract AND closed_x AND n_close = 0 THEN 'MISSING_CLOSING' END,
    CASE WHEN NOT in_extract THEN 'MISSING_IN_EXTRACT' END,
    CASE WHEN in_extract AND n_open = 0 THEN 'MISSING_OPENING' END,
    CASE WHEN open_diff > 0 THEN 'OPEN_TIME' END,
    CASE WHEN set_diff > 0 THEN 'SET' END,
    CASE WHEN in_extract AND NOT closed_x AND n_close > 0 THEN 'UNEXPECTED_CLOSING' END], lambda x: x IS NOT NULL)) AS issues
  FROM per
)
SELECT occurrence_id, issues FROM issues WHERE len(issues) > 0"""

RESTATE_PANORAMAS_SQL = with_ctes(CRITICAL_CTE) + f""",
feed AS (
  SELECT DISTINCT change_id, {set_name('conjunto')} AS conjunto, sign, coalesce(ci, 0) AS ci, event_ts, ingested_at
  FROM occurrence_changes
),
placed AS (
  SELECT t AS as_of, f.conjunto, f.sign, f.sign * f.ci AS ci, f.ingested_at <= t AS known
  FROM range({ts('2024-01-01 00:00:00')}, {ts('2024-07-01 00:00:01')}, INTERVAL 1 HOUR) ticks(t)
  JOIN feed f ON f.event_ts <= t
  WHERE f.conjunto IN (SELECT conjunto FROM critical)
)
SELECT as_of, conjunto, coalesce(sum(sign) FILTER (known), 0)::BIGINT AS known_open, sum(sign)::BIGINT AS actual_open,
       coalesce(sum(ci) FILTER (known), 0)::BIGINT AS known_ci, sum(ci)::BIGINT AS actual_ci
FROM placed GROUP BY as_of, conjunto HAVING known_open <> actual_open OR known_ci <> actual_ci"""

RECOVER_REJECTED_SQL = with_ctes(CLEAN_CTE) + f""",
alone AS (
  SELECT * FROM checked
  WHERE reason IS NOT NULL AND occurrence_id IN (SELECT occurrence_id FROM norm GROUP BY occurrence_id HAVING count(*) = 1)
),
feed AS (
  SELECT DISTINCT change_id, occurrence_id, {set_name('conjunto')} AS name, sign, event_ts FROM occurrence_changes
),
known AS (
  SELECT occurrence_id, max(event_ts) FILTER (sign = 1) AS opened, max(event_ts) FILTER (sign = -1) AS closed,
         CASE WHEN count(DISTINCT name) = 1 THEN max(name) END AS name
  FROM feed GROUP BY occurrence_id HAVING count_if(sign = 1) = 1 AND count_if(sign = -1) <= 1
),
fixed AS (
  SELECT a.*, k.closed, coalesce(a.conjunto, k.name) AS new_set, coalesce(a.opened_at, k.opened) AS new_open,
         a.closed_at_text IS NOT NULL AND (a.closed_at IS NULL OR a.closed_at < coalesce(a.opened_at, k.opened)) AS bad_close
  FROM alone a JOIN known k ON a.occurrence_id = k.occurrence_id
)
SELECT occurrence_id, new_set AS conjunto, regional, abrangencia, ci, new_open AS opened_at,
       (CASE WHEN bad_close THEN closed ELSE closed_at END)::TIMESTAMP AS new_close, sla_minutes,
       list_filter([CASE WHEN bad_close THEN 'closed_at' END, CASE WHEN conjunto IS NULL THEN 'conjunto' END,
                    CASE WHEN opened_at IS NULL THEN 'opened_at' END], lambda x: x IS NOT NULL) AS repaired
FROM fixed WHERE new_set IS NOT NULL AND new_open IS NOT NULL AND (new_close IS NULL OR new_close >= new_open)"""

BREACH_RISK_SQL = with_ctes(*_BASE, open_critical_cte(AT)) + f""",
past AS (
  SELECT abrangencia, {minutes('opened_at', 'closed_at')} AS took FROM clean WHERE closed_at <= {ts(AT)}
)
SELECT o.occurrence_id, o.conjunto, o.regional, o.abrangencia, o.ci, o.service_minutes, o.sla_remaining,
       count(p.took)::BIGINT AS n_similar,
       CASE WHEN count(p.took) > 0 THEN count_if(p.took > o.sla_minutes) / count(p.took) END AS breach_risk
FROM open_crit o LEFT JOIN past p ON o.abrangencia IS NOT DISTINCT FROM p.abrangencia AND p.took >= o.service_minutes
WHERE o.sla_remaining >= 0 GROUP BY o.occurrence_id, o.conjunto, o.regional, o.abrangencia, o.ci, o.service_minutes, o.sla_remaining, o.sla_minutes"""

# Cycles and state: a committed run's alerts are those of format_alerts for
# the delta with the previous good run.

RUN_CYCLE_SQL = FORMAT_ALERTS_SQL

RERUN_CYCLE_SQL = FORMAT_ALERTS_SQL

ALERT_OUTBOX_SQL = FORMAT_ALERTS_SQL

FIRST_RUN_CYCLE_SQL = (
    with_ctes(*_BASE, delta_cte(None, AT), breakdown_cte(AT), alerts_cte(RUN_ID)) + " SELECT * FROM alerts"
)

PANORAMA_ROUNDTRIP_SQL = PANORAMA_SQL

EXPORT_CRITICAL_OCCURRENCES_SQL = with_ctes(*_BASE, _CRIT_OCC) + f"""
SELECT occurrence_id, conjunto, regional, abrangencia, ci, opened_at, closed_at, sla_minutes, service_minutes,
       sla_minutes - service_minutes AS sla_remaining,
       CASE WHEN sla_minutes - service_minutes IS NULL THEN 'UNKNOWN'
            WHEN sla_minutes - service_minutes < 0 THEN 'BREACHED' ELSE 'WITHIN' END AS sla_status,
       opened_at::DATE AS opened_day
FROM (SELECT *, {service(CUT)} AS service_minutes FROM crit_occ)"""

INGEST_OCCURRENCES_SQL = "SELECT * FROM occurrences"

# The change feed, each change once.

_FEED = f"""
feed AS (
  SELECT DISTINCT change_id, occurrence_id, conjunto AS raw_conjunto, {set_name('conjunto')} AS conjunto, sign, ci,
         event_ts, ingested_at
  FROM occurrence_changes
)"""

MONITOR_STREAM_SQL = with_ctes(CRITICAL_CTE, _FEED) + """
SELECT conjunto, sum(sign)::BIGINT AS n_open, sum(sign * coalesce(ci, 0))::BIGINT AS ci_total
FROM feed WHERE conjunto IN (SELECT conjunto FROM critical)
GROUP BY conjunto HAVING sum(sign) > 0"""

STREAM_INGEST_CHANGES_SQL = with_ctes(_FEED) + """
SELECT change_id, occurrence_id, conjunto, sign, ci, event_ts, ingested_at FROM feed"""

_LATE_US = "(epoch_us(ingested_at) - epoch_us(event_ts))"

STREAM_LATE_CHANGES_SQL = with_ctes(_FEED) + f"""
SELECT change_id, occurrence_id, raw_conjunto AS conjunto, sign, ci, event_ts, ingested_at,
       ({_LATE_US} // 60000000)::BIGINT AS lateness_minutes
FROM feed WHERE {_LATE_US} > 21600000000"""

STREAM_HOURLY_COUNTS_SQL = with_ctes(_FEED) + f"""
SELECT date_trunc('hour', event_ts) AS window_start, count_if(sign = 1)::BIGINT AS n_openings,
       count_if(sign = -1)::BIGINT AS n_closings,
       sum(CASE WHEN sign = 1 THEN coalesce(ci, 0) ELSE 0 END)::BIGINT AS ci_opened
FROM feed WHERE {_LATE_US} <= 21600000000 GROUP BY window_start"""

_STATE = """
state AS (
  SELECT occurrence_id, max(conjunto) AS conjunto, max(ci) AS ci,
         max(event_ts) FILTER (WHERE sign = 1) AS opened_at, max(event_ts) FILTER (WHERE sign = -1) AS closed_at
  FROM feed GROUP BY occurrence_id
)"""

STREAM_OCCURRENCE_STATE_SQL = with_ctes(_FEED, _STATE) + """
SELECT occurrence_id, conjunto, ci, opened_at, closed_at, opened_at IS NOT NULL AND closed_at IS NULL AS is_open
FROM state"""

STREAM_SLA_TIMEOUTS_SQL = with_ctes(CLEAN_CTE, _FEED, _STATE) + """
SELECT s.occurrence_id, coalesce(s.conjunto, c.conjunto) AS conjunto, s.opened_at,
       s.opened_at + to_minutes(c.sla_minutes + 1) AS deadline, s.closed_at
FROM state s JOIN clean c ON s.occurrence_id = c.occurrence_id
WHERE s.opened_at IS NOT NULL AND c.sla_minutes IS NOT NULL
  AND ((s.closed_at IS NOT NULL AND s.closed_at >= s.opened_at + to_minutes(c.sla_minutes + 1))
       OR (s.closed_at IS NULL AND s.opened_at + to_minutes(c.sla_minutes + 1) <= (SELECT max(event_ts) FROM feed)))"""

STREAM_SET_SESSIONS_SQL = with_ctes(_FEED) + """,
ordered AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY conjunto ORDER BY event_ts, change_id) AS prev_ts
  FROM feed WHERE conjunto IS NOT NULL
),
marked AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) >= 1800000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY conjunto ORDER BY event_ts, change_id ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT conjunto, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS n_changes,
       count_if(sign = 1)::BIGINT AS n_openings
FROM marked GROUP BY conjunto, session HAVING count(*) >= 5"""

REGIONAL_OPEN_TIMELINE_SQL = with_ctes(*_BASE, _CRIT_OCC) + f""",
ticks AS (
  SELECT unnest(generate_series({ts('2024-01-01 12:00:00')}, {ts('2024-06-30 12:00:00')}, INTERVAL 12 HOUR)) AS t
)
SELECT t AS as_of, regional, count(*)::BIGINT AS n_open, sum(coalesce(ci, 0))::BIGINT AS ci_open
FROM ticks JOIN crit_occ ON opened_at <= t AND (closed_at IS NULL OR closed_at > t)
GROUP BY t, regional"""


MATRIX_REVIEW_SQL = with_ctes(*_BASE) + f""",
lost AS (
  SELECT conjunto, sum(CASE WHEN closed_at IS NULL THEN 0 ELSE coalesce(ci, 0) * {minutes('opened_at', 'closed_at')} END) AS lost
  FROM clean GROUP BY conjunto
),
sets AS (
  SELECT coalesce(l.conjunto, c.conjunto) AS conjunto, c.conjunto IS NOT NULL AS is_critical,
         coalesce(lost, 0)::BIGINT AS customer_minutes
  FROM lost l FULL JOIN critical c ON l.conjunto = c.conjunto
),
ranked AS (SELECT *, rank() OVER (ORDER BY customer_minutes DESC)::INT AS rank FROM sets)
SELECT *, CASE WHEN NOT is_critical AND rank <= (SELECT count(*) FROM critical) THEN 'ADD'
               WHEN is_critical AND rank > (SELECT count(*) FROM critical) THEN 'DROP' END AS proposal
FROM ranked"""

RESTORATION_CURVE_SQL = with_ctes(CLEAN_CTE) + f""",
timed AS (
  SELECT abrangencia, {service('2024-07-01 00:00:00')} AS minutes,
         coalesce(closed_at <= {ts('2024-07-01 00:00:00')}, false) AS restored
  FROM clean WHERE opened_at <= {ts('2024-07-01 00:00:00')}
),
points AS (
  SELECT abrangencia, minutes, count(*) AS n_restored FROM timed WHERE restored GROUP BY abrangencia, minutes
),
at_risk AS (
  SELECT p.abrangencia, p.minutes, any_value(p.n_restored) AS n_restored, count(*) AS n_at_risk
  FROM points p JOIN timed t ON t.abrangencia IS NOT DISTINCT FROM p.abrangencia AND t.minutes >= p.minutes
  GROUP BY p.abrangencia, p.minutes
)
SELECT abrangencia, minutes::BIGINT AS minutes, n_at_risk::BIGINT AS n_at_risk, n_restored::BIGINT AS n_restored,
       1 - product(1 - n_restored / n_at_risk) OVER (PARTITION BY abrangencia ORDER BY minutes) AS share_restored
FROM at_risk"""

# Sorts the starts and ends of each set's outages and looks at every stretch between two of them.
SETS_FAILING_TOGETHER_SQL = with_ctes(*_BASE, _CRIT_OCC) + """,
spans AS (
  SELECT regional, conjunto, opened_at AS low, closed_at AS high FROM crit_occ
  WHERE regional IS NOT NULL AND closed_at > opened_at
),
marked AS (
  SELECT *, CASE WHEN low <= max(high) OVER (PARTITION BY regional, conjunto ORDER BY low, high
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh
  FROM spans
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY regional, conjunto ORDER BY low, high ROWS UNBOUNDED PRECEDING) AS n FROM marked),
outages AS (
  SELECT regional, conjunto, min(epoch_us(low)) AS low, max(epoch_us(high)) AS high FROM numbered GROUP BY regional, conjunto, n
),
total AS (SELECT regional, conjunto, sum(high - low) AS total FROM outages GROUP BY regional, conjunto),
both_out AS (
  SELECT a.regional, a.conjunto AS set_a, b.conjunto AS set_b, count(*)::BIGINT AS n_overlaps,
         sum(least(a.high, b.high) - greatest(a.low, b.low)) AS us
  FROM outages a JOIN outages b ON a.regional = b.regional AND a.conjunto < b.conjunto AND a.low < b.high AND b.low < a.high
  GROUP BY a.regional, a.conjunto, b.conjunto
)
SELECT o.regional, set_a, set_b, n_overlaps, us / 60000000 AS minutes_together, us / (a.total + b.total - us) AS overlap_share
FROM both_out o JOIN total a ON a.regional = o.regional AND a.conjunto = set_a
JOIN total b ON b.regional = o.regional AND b.conjunto = set_b"""

UNUSUAL_LOAD_SQL = with_ctes(*_BASE, _CRIT_OCC) + f""",
hours AS (SELECT unnest(generate_series({ts('2024-01-01 00:00:00')}, {ts('2024-06-30 23:00:00')}, INTERVAL 1 HOUR)) AS as_of),
counts AS (
  SELECT s.conjunto, as_of, count(c.conjunto)::BIGINT AS n_open
  FROM (SELECT DISTINCT conjunto FROM crit_occ) s CROSS JOIN hours
  LEFT JOIN crit_occ c ON c.conjunto = s.conjunto AND opened_at <= as_of AND (closed_at IS NULL OR closed_at > as_of)
  GROUP BY s.conjunto, as_of
),
slots AS (SELECT *, isodow(as_of) * 24 + hour(as_of) AS slot FROM counts),
normals AS (SELECT *, median(n_open) OVER (PARTITION BY conjunto, slot) AS normal FROM slots),
spreads AS (SELECT *, median(abs(n_open - normal)) OVER (PARTITION BY conjunto, slot) AS spread FROM normals)
SELECT conjunto, as_of, n_open, normal, spread FROM spreads WHERE n_open - normal > 3 * greatest(spread, 1)"""

STREAM_RESTORATION_TIMES_SQL = with_ctes(_FEED, _STATE) + """,
timed AS (
  SELECT conjunto, opened_at::DATE AS day, closed_at, (epoch_us(closed_at) - epoch_us(opened_at)) / 60000000 AS minutes
  FROM state WHERE opened_at IS NOT NULL
)
SELECT conjunto, day, count(*)::BIGINT AS n_opened, count_if(closed_at IS NULL)::BIGINT AS n_open,
       avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM timed GROUP BY conjunto, day"""

STREAM_SLA_ALARMS_SQL = with_ctes(CLEAN_CTE, _FEED) + """,
openings AS (SELECT DISTINCT occurrence_id, event_ts, ingested_at FROM feed WHERE sign = 1),
closings AS (SELECT DISTINCT occurrence_id, event_ts, ingested_at FROM feed WHERE sign = -1),
timed AS (
  SELECT o.occurrence_id, c.conjunto, o.event_ts + to_minutes(c.sla_minutes + 1) AS deadline,
         greatest(o.event_ts + to_minutes(c.sla_minutes + 1), o.ingested_at) AS alarm_at
  FROM openings o JOIN clean c ON c.occurrence_id = o.occurrence_id WHERE c.sla_minutes IS NOT NULL
)
SELECT t.occurrence_id, t.conjunto, deadline, alarm_at, k.ingested_at AS withdrawn_at
FROM timed t LEFT JOIN closings k ON k.occurrence_id = t.occurrence_id AND k.event_ts < deadline
WHERE alarm_at <= (SELECT max(ingested_at) FROM feed) AND (k.ingested_at IS NULL OR k.ingested_at > alarm_at)"""
