"""DuckDB SQL fragments that restate the monitor's rules.

Reports that have an exact answer carry a SQL text built from these pieces;
the test suite runs it with DuckDB over the same Parquet tables and compares
the rows with the Spark result.  The SQL is a second, independent statement
of each rule, not a way of running the reports.
"""

from __future__ import annotations

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def set_name(x: str) -> str:
    return f"nullif(upper(trim(regexp_replace(nfc_normalize({x}), '{_WS}+', ' ', 'g'))), '')"


def trim_space(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def flag_text(x: str) -> str:
    return f"upper({trim_space(f'nfc_normalize({x})')})"


def escape(x: str) -> str:
    return f"regexp_replace({x}, '([_*\\[`\\\\])', '\\\\\\1', 'g')"


def ts(text: str) -> str:
    return f"TIMESTAMP '{text}'"


def minutes(start: str, end: str) -> str:
    """Whole minutes, truncated; DuckDB's date_diff counts boundaries instead."""
    return f"((epoch_us({end}) - epoch_us({start})) // 60000000)"


CLEAN_CTE = f"""
norm AS (
  SELECT DISTINCT occurrence_id, {set_name('conjunto')} AS conjunto, regional, abrangencia, ci,
         opened_at, nullif({trim_space('closed_at')}, '') AS closed_at_text, sla_minutes
  FROM occurrences
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(closed_at_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                 THEN try_strptime(closed_at_text, '%Y-%m-%d %H:%M:%S') END AS closed_at
  FROM norm
),
checked AS (
  SELECT *, CASE WHEN occurrence_id IS NULL THEN 'NO_ID'
                 WHEN conjunto IS NULL THEN 'NO_SET'
                 WHEN opened_at IS NULL THEN 'NO_OPEN_TIME'
                 WHEN closed_at_text IS NOT NULL AND (closed_at IS NULL OR closed_at < opened_at)
                   THEN 'BAD_CLOSE_TIME' END AS reason
  FROM parsed
),
usable AS (
  SELECT *, count(*) OVER (PARTITION BY occurrence_id) AS n_rows FROM checked WHERE reason IS NULL
),
clean AS (
  SELECT occurrence_id, conjunto, regional, abrangencia, ci, opened_at, closed_at::TIMESTAMP AS closed_at,
         sla_minutes
  FROM usable WHERE n_rows = 1
)"""

CRITICAL_CTE = f"""
critical AS (
  SELECT DISTINCT {set_name('conjunto')} AS conjunto FROM criticality
  WHERE {flag_text('critico')} IN ('SIM', 'S', 'TRUE', '1') AND {set_name('conjunto')} IS NOT NULL
)"""


def open_pred(at: str) -> str:
    return f"(opened_at <= {ts(at)} AND (closed_at IS NULL OR closed_at > {ts(at)}))"


def service(at: str) -> str:
    return f"CASE WHEN opened_at <= {ts(at)} THEN {minutes('opened_at', f'least(coalesce(closed_at, {ts(at)}), {ts(at)})')} END"


def open_critical_cte(at: str, name: str = "open_crit") -> str:
    return f"""
{name} AS (
  SELECT *, {service(at)} AS service_minutes,
         sla_minutes - {service(at)} AS sla_remaining
  FROM clean WHERE {open_pred(at)} AND conjunto IN (SELECT conjunto FROM critical)
)"""


def panorama_cte(at: str, name: str) -> str:
    return f"""{open_critical_cte(at, name + '_occ')},
{name} AS (
  SELECT conjunto, count(*)::BIGINT AS n_open, sum(coalesce(ci, 0))::BIGINT AS ci_total,
         count_if(sla_remaining < 0)::BIGINT AS n_breached, max(service_minutes)::BIGINT AS max_service_minutes
  FROM {name}_occ GROUP BY conjunto
)"""


def delta_cte(prev_at: str | None, at: str) -> str:
    """The delta between the panoramas at prev_at and at; with no prev_at,
    a first run's delta, where every set is new."""
    if prev_at is None:
        previous = """prev_pano AS (SELECT * FROM cur_pano WHERE false)"""
        return f"""{panorama_cte(at, 'cur_pano')},{previous},""" + _DELTA_BODY
    return f"""{panorama_cte(prev_at, 'prev_pano')},{panorama_cte(at, 'cur_pano')},""" + _DELTA_BODY


_DELTA_BODY = """
delta AS (
  SELECT coalesce(c.conjunto, p.conjunto) AS conjunto,
         coalesce(p.n_open, 0)::BIGINT AS prev_open, coalesce(c.n_open, 0)::BIGINT AS n_open,
         (coalesce(c.n_open, 0) - coalesce(p.n_open, 0))::BIGINT AS delta,
         CASE WHEN p.conjunto IS NULL THEN 'NEW' WHEN c.conjunto IS NULL THEN 'CLEARED'
              WHEN c.n_open > p.n_open THEN 'UP' WHEN c.n_open < p.n_open THEN 'DOWN' ELSE 'SAME' END AS trend,
         coalesce(c.ci_total, 0)::BIGINT AS ci_total, coalesce(c.n_breached, 0)::BIGINT AS n_breached,
         c.max_service_minutes
  FROM prev_pano p FULL OUTER JOIN cur_pano c ON p.conjunto = c.conjunto
)"""


def breakdown_cte(at: str) -> str:
    return f"""{open_critical_cte(at, 'bd_occ')},
breakdown AS (
  SELECT conjunto, regional, abrangencia, count(*)::BIGINT AS n_open, sum(coalesce(ci, 0))::BIGINT AS ci_total
  FROM bd_occ GROUP BY conjunto, regional, abrangencia
)"""


def alerts_cte(run_id: str) -> str:
    emoji = (
        "CASE trend WHEN 'NEW' THEN '🆕' WHEN 'UP' THEN '🔺' WHEN 'DOWN' THEN '🔻' "
        "WHEN 'SAME' THEN '➖' WHEN 'CLEARED' THEN '✅' END"
    )
    return f"""
lines AS (
  SELECT conjunto, string_agg(line, chr(10) ORDER BY r, a) AS lines FROM (
    SELECT conjunto, coalesce(regional, '?') AS r, coalesce(abrangencia, '?') AS a,
           '- ' || {escape("coalesce(regional, '?')")} || ' / ' || {escape("coalesce(abrangencia, '?')")}
           || ': ' || n_open || ' open, CI ' || ci_total AS line
    FROM breakdown) GROUP BY conjunto
),
alerts AS (
  SELECT sha256('{run_id}|PANORAMA|' || d.conjunto) AS alert_id, '{run_id}' AS run_id, 'PANORAMA' AS kind,
         d.conjunto,
         {emoji} || ' *' || trend || '* ' || {escape('d.conjunto')} || ': ' || n_open || ' open ('
         || CASE WHEN delta >= 0 THEN '+' ELSE '' END || delta || '), CI ' || ci_total
         || coalesce(chr(10) || l.lines, '') AS message
  FROM delta d LEFT JOIN lines l ON d.conjunto = l.conjunto
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes)
