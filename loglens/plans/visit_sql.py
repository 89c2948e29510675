"""Reference SQL (DuckDB dialect) for visits, broken links and the kept daily summaries."""

from loglens.plans.access_sql import PARSED_ACCESS_LOG_CTE

CLIENT_SESSIONS_SQL = PARSED_ACCESS_LOG_CTE + """
, marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM parsed WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
       count(DISTINCT url)::BIGINT AS urls, count(*) FILTER (status <> '200')::BIGINT AS failed
FROM numbered GROUP BY ip, session
"""

BROKEN_LINK_SOURCES_SQL = PARSED_ACCESS_LOG_CTE + """
, referred AS (
  SELECT replace(string_split(rtrim(value, ' '), ' ')[12], '"', '') AS referer, log_file, line_no, value FROM access_log
), once AS (SELECT DISTINCT log_file, line_no, ip, url, status FROM parsed)
SELECT referer, url, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS clients
FROM referred JOIN once USING (log_file, line_no)
WHERE status = '404' AND referer <> '' AND referer <> '-' GROUP BY referer, url
"""

_ONCE = PARSED_ACCESS_LOG_CTE + ", once AS (SELECT DISTINCT * FROM parsed)"
_KB = """(CASE WHEN sum(bytes) {0} >= 0 THEN (sum(bytes) {0}::HUGEINT + 5) // 10
       ELSE -((-sum(bytes) {0}::HUGEINT + 5) // 10) END) / 100.0"""

REPORTS_FOR_DAY_RANGE_SQL = _ONCE + f"""
SELECT day, url, count(*) FILTER (status = '200')::BIGINT AS views,
       CASE WHEN count(process_ms) FILTER (status = '200') > 0 THEN floor(
         (sum(process_ms) FILTER (status = '200'))::HUGEINT / count(process_ms) FILTER (status = '200'))::BIGINT END AS avg_ms,
       {_KB.format("FILTER (status = '200')")} AS kb,
       count(*) FILTER (status <> '200')::BIGINT AS failed
FROM once WHERE day BETWEEN DATE '2017-05-08' AND DATE '2017-05-14' GROUP BY day, url
"""

UPDATED_DAILY_SUMMARY_SQL = _ONCE + f"""
SELECT day, url, count(*)::BIGINT AS views,
       CASE WHEN count(process_ms) > 0 THEN floor(sum(process_ms)::HUGEINT / count(process_ms))::BIGINT END AS avg_ms,
       {_KB.format("")} AS kb
FROM once WHERE status = '200' AND coalesce(day, DATE '1900-01-01') IN (
  SELECT coalesce(day, DATE '1900-01-01') FROM parsed WHERE right(log_file, 13) >= '2017-05-31-00')
GROUP BY day, url
"""
