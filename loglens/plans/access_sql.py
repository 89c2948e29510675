"""Reference SQL (DuckDB dialect) for the access-log queries.

Each constant states, as plain SQL over the raw ``access_log`` table, what
the Spark job of the same name returns.  Tests run both and compare.  The
shared ``PARSED_ACCESS_LOG_CTE`` is the parse rules written in SQL: single
space split with trailing empty tokens dropped, strict stamp parsing, exact
byte and latency conversion, and cache-buster removal from URLs.
"""

PARSED_ACCESS_LOG_CTE = r"""
WITH tokenized AS (
  SELECT log_file, line_no, value,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tok
  FROM access_log
), fields AS (
  SELECT log_file, line_no,
         tok[1] AS ip,
         replace(tok[4], '[', '') AS request_time,
         replace(tok[5], ']', '') AS zone,
         replace(tok[6], '"', '') AS method,
         tok[7] AS url_raw,
         replace(tok[8], '"', '') AS protocol,
         tok[9] AS status,
         tok[10] AS bytes_raw,
         tok[11] AS seconds_raw
  FROM tokenized
  WHERE len(tok) >= 10
), url_parts AS (
  SELECT *, strpos(url_raw, '?') AS qpos, split_part(url_raw, '?', 1) AS base,
         regexp_replace('&' || regexp_replace(substr(url_raw, strpos(url_raw, '?') + 1), '&+$', ''),
                        '&[^&]*r=[^&]*', '', 'g') AS kept,
         regexp_replace(substr(url_raw, strpos(url_raw, '?') + 1), '&+$', '') AS q
  FROM fields
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(zone, '[+-][0-9]{4}')
              THEN try_strptime(request_time || ' ' || zone, '%d/%b/%Y:%H:%M:%S %z') END AS ts_tz,
         CASE WHEN bytes_raw = '-' THEN 0::BIGINT
              WHEN regexp_full_match(bytes_raw, '[+-]?[0-9]+') THEN TRY_CAST(bytes_raw AS BIGINT) END AS bytes,
         CASE WHEN regexp_full_match(seconds_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(seconds_raw AS DOUBLE) * 1000.0) AS BIGINT) END AS process_ms,
         CASE WHEN url_raw IS NULL THEN NULL
              WHEN qpos = 0 OR qpos = length(url_raw) THEN url_raw
              WHEN q = '' OR kept = '' THEN base
              ELSE base || '?' || substr(kept, 2) END AS url
  FROM url_parts
), parsed AS (
  SELECT log_file, line_no, ip, request_time, zone,
         timezone('UTC', ts_tz) AS ts,
         CAST(timezone('UTC', ts_tz) AS DATE) AS day,
         method, url, protocol, status, bytes, process_ms,
         CASE WHEN ts_tz IS NULL OR bytes IS NULL OR process_ms IS NULL
              THEN concat_ws(',', CASE WHEN ts_tz IS NULL THEN 'bad_time' END,
                                  CASE WHEN bytes IS NULL THEN 'bad_bytes' END,
                                  CASE WHEN process_ms IS NULL THEN 'no_latency' END) END AS parse_error
  FROM typed
)
"""

PARSE_ACCESS_LOG_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT log_file, line_no, ip, request_time, zone, ts, day, method, url, protocol, status, bytes, process_ms,
       parse_error
FROM parsed
"""

FAILED_REQUESTS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, count(*)::BIGINT AS hits FROM parsed WHERE status <> '200' GROUP BY url
"""

AJAX_REQUESTS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, count(*)::BIGINT AS hits FROM parsed
WHERE status = '200' AND (contains(url, '.action') OR contains(url, '.spr')) GROUP BY url
"""

POST_REQUESTS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, count(*)::BIGINT AS hits FROM parsed WHERE status = '200' AND method = 'POST' GROUP BY url
"""

GET_REQUESTS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, count(*)::BIGINT AS hits FROM parsed WHERE status = '200' AND method = 'GET' GROUP BY url
"""

URL_HITS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, count(*)::BIGINT AS hits FROM parsed GROUP BY url
"""

IP_HITS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT ip, count(*)::BIGINT AS hits FROM parsed GROUP BY ip
"""

FAILED_REQUESTS_BY_STATUS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, status, count(*)::BIGINT AS hits FROM parsed WHERE status <> '200' GROUP BY url, status
"""

DAILY_FAILED_REQUESTS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, url, count(*)::BIGINT AS hits FROM parsed WHERE status <> '200' GROUP BY day, url
"""

DAILY_IP_HITS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, ip, count(*)::BIGINT AS hits FROM parsed GROUP BY day, ip
"""

DAILY_PAGE_VIEWS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, url, count(*)::BIGINT AS views FROM parsed WHERE status = '200' GROUP BY day, url
"""

DAILY_LATENCY_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, url, count(*)::BIGINT AS views,
       CASE WHEN count(process_ms) > 0
            THEN floor(sum(process_ms)::HUGEINT / count(process_ms))::BIGINT END AS avg_ms
FROM parsed WHERE status = '200' GROUP BY day, url
"""

DAILY_DATA_USAGE_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, url, (CASE WHEN sum(bytes) >= 0 THEN (sum(bytes)::HUGEINT + 5) // 10
             ELSE -((-sum(bytes)::HUGEINT + 5) // 10) END) / 100.0 AS kb
FROM parsed WHERE status = '200' GROUP BY day, url
"""

DAILY_URL_SUMMARY_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, url, count(*)::BIGINT AS views,
       CASE WHEN count(process_ms) > 0
            THEN floor(sum(process_ms)::HUGEINT / count(process_ms))::BIGINT END AS avg_ms,
       (CASE WHEN sum(bytes) >= 0 THEN (sum(bytes)::HUGEINT + 5) // 10
             ELSE -((-sum(bytes)::HUGEINT + 5) // 10) END) / 100.0 AS kb
FROM parsed WHERE status = '200' GROUP BY day, url
"""

DAILY_UNIQUE_IPS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, count(DISTINCT ip)::BIGINT AS unique_ips, count(*)::BIGINT AS requests FROM parsed GROUP BY day
"""

TOP_FAILED_URLS_DAILY_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, rank, url, hits FROM (
  SELECT day, url, hits,
         row_number() OVER (PARTITION BY day ORDER BY hits DESC, url ASC)::INTEGER AS rank
  FROM (SELECT day, url, count(*)::BIGINT AS hits FROM parsed WHERE status <> '200' GROUP BY day, url)
) WHERE rank <= 10
"""

URL_LATENCY_QUANTILES_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url, max(n)::BIGINT AS requests,
       min(CASE WHEN rn >= ceil(0.5 * n) THEN process_ms END)::BIGINT AS p50_ms,
       min(CASE WHEN rn >= ceil(0.95 * n) THEN process_ms END)::BIGINT AS p95_ms,
       min(CASE WHEN rn >= ceil(0.99 * n) THEN process_ms END)::BIGINT AS p99_ms
FROM (
  SELECT url, process_ms,
         row_number() OVER (PARTITION BY url ORDER BY process_ms) AS rn,
         count(*) OVER (PARTITION BY url) AS n
  FROM parsed WHERE status = '200' AND process_ms IS NOT NULL
) GROUP BY url
"""

NORMALIZE_URLS_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT url_raw, any_value(url) AS url, count(*)::BIGINT AS lines
FROM typed GROUP BY url_raw
"""



TOKENIZED_LINES_CTE = r"""
WITH tokenized AS (
  SELECT log_file, line_no, value,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tok
  FROM access_log
)
"""

TOTAL_TOKENS_SQL = TOKENIZED_LINES_CTE + """
SELECT coalesce(sum(len(tok)), 0)::BIGINT AS tokens FROM tokenized
"""

IP_HITS_RAW_SQL = TOKENIZED_LINES_CTE + """
SELECT tok[1] AS ip, count(*)::BIGINT AS hits FROM tokenized WHERE len(tok) >= 23 GROUP BY tok[1]
"""

WORD_COUNT_SQL = TOKENIZED_LINES_CTE + """
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(tok) AS word FROM tokenized WHERE len(tok) >= 23)
GROUP BY word
"""

TOKENIZE_LINES_SQL = TOKENIZED_LINES_CTE + """
SELECT log_file, line_no, (pos - 1)::INTEGER AS pos, tok[pos] AS word
FROM (SELECT log_file, line_no, tok, unnest(range(1, len(tok) + 1)) AS pos FROM tokenized)
"""

LINES_WITH_MIN_TOKENS_SQL = TOKENIZED_LINES_CTE + """
SELECT log_file, line_no, value, len(tok)::INTEGER AS tokens FROM tokenized WHERE len(tok) >= 10
"""

PARSE_SERVER_LOG_SQL = TOKENIZED_LINES_CTE + """
SELECT log_file, line_no, tok[1] AS ip, substr(tok[4], 2) AS log_time,
       (tok[9] = '' OR (regexp_full_match(tok[9], '[+-]?[0-9]+') AND TRY_CAST(tok[9] AS INTEGER) IS NOT NULL)) AS is_valid
FROM tokenized WHERE len(tok) >= 9
"""

REQUEST_DAY_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT log_file, line_no, request_time, zone, ts, day FROM parsed
"""

DEDUP_SHIPPED_LINES_SQL = """
SELECT log_file, line_no, min(value) AS value, count(*)::BIGINT AS copies FROM access_log GROUP BY log_file, line_no
"""

LOG_FILE_INVENTORY_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT a.log_file,
       CASE WHEN starts_with(a.log_file, '/data/accesslog/')
            THEN regexp_extract(substr(a.log_file, 17), '^([^/]*)', 1) END AS host,
       CASE WHEN starts_with(regexp_extract(a.log_file, '([^/]*)$', 1), 'access') THEN 'access'
            WHEN starts_with(regexp_extract(a.log_file, '([^/]*)$', 1), 'error') THEN 'error' END AS kind,
       a.lines, a.max_line_no, a.text_bytes, t.min_ts, t.max_ts
FROM (SELECT log_file, count(*)::BIGINT AS lines, max(line_no) AS max_line_no,
             sum(octet_length(encode(value)))::BIGINT AS text_bytes
      FROM access_log GROUP BY log_file) a
LEFT JOIN (SELECT log_file, min(ts) AS min_ts, max(ts) AS max_ts FROM parsed GROUP BY log_file) t
  ON a.log_file = t.log_file
"""

PARSE_ERROR_SUMMARY_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT a.log_file, a.lines, a.short_lines,
       coalesce(p.bad_time, 0)::BIGINT AS bad_time, coalesce(p.bad_bytes, 0)::BIGINT AS bad_bytes,
       coalesce(p.no_latency, 0)::BIGINT AS no_latency, coalesce(p.clean, 0)::BIGINT AS clean
FROM (SELECT log_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE len(tok) < 10)::BIGINT AS short_lines
      FROM tokenized GROUP BY log_file) a
LEFT JOIN (SELECT log_file, count(*) FILTER (WHERE ts IS NULL) AS bad_time,
                  count(*) FILTER (WHERE bytes IS NULL) AS bad_bytes,
                  count(*) FILTER (WHERE process_ms IS NULL) AS no_latency,
                  count(*) FILTER (WHERE parse_error IS NULL) AS clean
           FROM parsed GROUP BY log_file) p ON a.log_file = p.log_file
"""

GREP_LOGS_SQL = r"""
SELECT log_file, line_no, value FROM access_log
WHERE contains(regexp_extract(log_file, '([^/]*)$', 1), 'error.log')
  AND regexp_full_match(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.*\[error\].*')
"""

FAILED_REPORT_LINES_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT row_number() OVER (ORDER BY hits DESC, url ASC)::BIGINT AS seq,
       'Failed request list: (' || url || ',' || hits || ')' AS line
FROM (SELECT url, count(*) AS hits FROM parsed WHERE status <> '200' GROUP BY url)
"""

FAILED_REQUEST_REPORT_JOB_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT row_number() OVER (ORDER BY hits DESC, url ASC)::BIGINT AS seq, url, hits
FROM (SELECT url, count(*)::BIGINT AS hits FROM parsed WHERE status <> '200' GROUP BY url)
"""

ACCESS_LOG_INGEST_SQL = PARSED_ACCESS_LOG_CTE.replace(
    "  FROM access_log\n), fields AS (",
    "  FROM (SELECT log_file, line_no, min(value) AS value FROM access_log GROUP BY log_file, line_no)\n), fields AS (",
) + """
SELECT log_file, line_no, ip, request_time, zone, ts, day, method, url, protocol, status, bytes, process_ms, parse_error
FROM parsed
"""

CONFIGURED_REPORTS_RUN_SQL = PARSED_ACCESS_LOG_CTE.replace(
    "\nWITH tokenized AS (",
    r"""
WITH jobs AS (
  SELECT job_id, topic, analysis, source_path,
         CASE WHEN row_number() OVER (PARTITION BY topic ORDER BY job_id) > 1 THEN 'duplicate_topic'
              WHEN analysis NOT IN ('ip_hits', 'access_reports') THEN 'unknown_analysis'
              ELSE 'ran' END AS status,
         CASE WHEN contains(source_path, '*')
              THEN '^' || replace(regexp_replace(source_path, '([.+?^$()\[\]{}|\\])', '\\\1', 'g'), '*', '[^/]*') || '$'
         END AS rx
  FROM report_jobs
), src AS (
  SELECT j.job_id, a.log_file, a.line_no, a.value
  FROM jobs j JOIN access_log a
    ON CASE WHEN j.rx IS NULL THEN starts_with(a.log_file, j.source_path) ELSE regexp_matches(a.log_file, j.rx) END
  WHERE j.status = 'ran'
), tokenized AS (""",
).replace(
    "  FROM access_log\n), fields AS (",
    "  FROM (SELECT job_id || '|' || log_file AS log_file, line_no, value FROM src)\n), fields AS (",
) + """
, per_job AS (
  SELECT CAST(split_part(log_file, '|', 1) AS BIGINT) AS job_id, ip, url, day, status, method FROM parsed
), counts AS (
  SELECT j.job_id,
         (SELECT count(*) FROM src s WHERE s.job_id = j.job_id) AS source_lines,
         CASE WHEN j.analysis = 'ip_hits'
              THEN (SELECT count(DISTINCT ip) FROM per_job p WHERE p.job_id = j.job_id)
              ELSE (SELECT count(DISTINCT url) FILTER (WHERE status <> '200')
                           + count(DISTINCT url) FILTER (WHERE status = '200'
                                                         AND (contains(url, '.action') OR contains(url, '.spr')))
                           + count(DISTINCT url) FILTER (WHERE status = '200' AND method = 'POST')
                           + count(DISTINCT url) FILTER (WHERE status = '200' AND method = 'GET')
                           + 2 * count(DISTINCT (day, url)) FILTER (WHERE status = '200')
                    FROM per_job p WHERE p.job_id = j.job_id)
         END AS report_rows
  FROM jobs j WHERE j.status = 'ran'
)
SELECT j.job_id, j.topic, j.analysis, j.status, c.source_lines::BIGINT AS source_lines,
       c.report_rows::BIGINT AS report_rows
FROM jobs j LEFT JOIN counts c USING (job_id)
"""

PARTITION_BY_HOST_SQL = PARSED_ACCESS_LOG_CTE + r"""
SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?:]*)', 1) AS host, count(*)::BIGINT AS rows,
       1::INTEGER AS partitions
FROM parsed WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
GROUP BY 1
"""

STATUS_CLASSES_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT day, CASE WHEN regexp_full_match(status, '[1-5][0-9]{2}') THEN substr(status, 1, 1) || 'xx' ELSE 'other' END
         AS status_class,
       count(*)::BIGINT AS requests
FROM parsed GROUP BY 1, 2
"""

DAILY_STATUS_CLASSES_SQL = STATUS_CLASSES_SQL

IP_ERROR_RATES_SQL = PARSED_ACCESS_LOG_CTE + """
SELECT ip, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status <> '200')::BIGINT AS failed,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9]{2}'))::BIGINT AS server_errors,
       count(*) FILTER (WHERE status <> '200') / count(*) AS failed_share
FROM parsed GROUP BY ip
"""

URL_HOST_HITS_SQL = PARSED_ACCESS_LOG_CTE + r"""
SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?:]*)', 1) AS host, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status <> '200')::BIGINT AS failed
FROM parsed WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
GROUP BY 1
"""
