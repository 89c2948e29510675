"""Reference SQL (DuckDB dialect) for the jobs that watch pages, servers, clients and devices."""

from loglens.plans.access_sql import PARSED_ACCESS_LOG_CTE

PAGE_FLOW_SQL = PARSED_ACCESS_LOG_CTE + """
, once AS (SELECT DISTINCT log_file, line_no, ip, ts, url FROM parsed WHERE status = '200' AND ts IS NOT NULL),
steps AS (
  SELECT ip, url AS from_url, lead(url) OVER w AS to_url, lead(ts) OVER w - ts AS apart
  FROM once WINDOW w AS (PARTITION BY ip ORDER BY ts, log_file, line_no)
)
SELECT from_url, to_url, count(*)::BIGINT AS steps, count(DISTINCT ip)::BIGINT AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM steps WHERE apart < INTERVAL 30 MINUTE GROUP BY from_url, to_url
"""

FAILED_REQUEST_RECOVERY_SQL = PARSED_ACCESS_LOG_CTE + """
, waits AS (
  SELECT f.ip, f.url, CASE WHEN s.ts - f.ts <= INTERVAL 10 MINUTE THEN epoch(s.ts) - epoch(f.ts) END AS wait
  FROM (SELECT * FROM parsed WHERE ts IS NOT NULL AND status <> '200') f
  ASOF LEFT JOIN (SELECT DISTINCT ip, url, ts FROM parsed WHERE ts IS NOT NULL AND status = '200') s
  ON f.ip = s.ip AND f.url = s.url AND f.ts <= s.ts
)
SELECT url, count(*)::BIGINT AS failed, count(wait)::BIGINT AS recovered,
       count(DISTINCT ip) FILTER (wait IS NULL)::BIGINT AS clients_left, avg(wait) AS mean_wait_s
FROM waits GROUP BY url
"""

PAGE_SLOWDOWNS_SQL = PARSED_ACCESS_LOG_CTE + """
, timed AS (SELECT day, url, process_ms FROM parsed WHERE status = '200' AND day IS NOT NULL AND process_ms IS NOT NULL),
daily AS (SELECT day, url, count(*) AS n, sum(process_ms) AS ms FROM timed GROUP BY day, url)
SELECT d.day, d.url, d.n::BIGINT AS requests, d.ms / d.n AS mean_ms, coalesce(sum(b.n), 0)::BIGINT AS before_requests,
       sum(b.ms) / sum(b.n) AS before_ms, (d.ms / d.n) / nullif(sum(b.ms) / sum(b.n), 0) AS ratio
FROM daily d LEFT JOIN daily b ON b.url = d.url AND b.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.day, d.url, d.n, d.ms
"""

SERVER_TRAFFIC_BASELINE_SQL = PARSED_ACCESS_LOG_CTE + """
, once AS (
  SELECT DISTINCT log_file, line_no, date_trunc('hour', ts) AS hour_start,
         CASE WHEN starts_with(log_file, '/data/accesslog/') THEN regexp_extract(substr(log_file, 17), '^([^/]*)', 1) END AS server
  FROM parsed WHERE day BETWEEN DATE '2017-05-01' AND DATE '2017-05-31'
), grid AS (
  SELECT server, hour_start FROM (SELECT DISTINCT server FROM once),
         (SELECT unnest(generate_series(TIMESTAMP '2017-05-01', TIMESTAMP '2017-05-31 23:00', INTERVAL 1 HOUR)) AS hour_start)
), counts AS (
  SELECT g.server, g.hour_start, count(o.line_no)::BIGINT AS requests
  FROM grid g LEFT JOIN once o ON o.server IS NOT DISTINCT FROM g.server AND o.hour_start = g.hour_start GROUP BY ALL
)
SELECT c.server, c.hour_start, c.requests, median(o.requests) AS usual
FROM counts c LEFT JOIN counts o ON o.server IS NOT DISTINCT FROM c.server AND o.hour_start <> c.hour_start
     AND hour(o.hour_start) = hour(c.hour_start)
GROUP BY c.server, c.hour_start, c.requests
"""

ERROR_LOG_REPORT_SQL = r"""
WITH once AS (
  SELECT DISTINCT log_file, line_no, value FROM access_log WHERE starts_with(regexp_extract(log_file, '([^/]*)$', 1), 'error.log')
), parts AS (
  SELECT log_file, regexp_extract(value,
    '(?s)^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) \[([^\]]*)\] [^ ]+: \*[0-9]+ (.*?), client: ([^,]*)(?:,.*)?$',
    ['stamp', 'level', 'message', 'client']) AS p
  FROM once
), timed AS (SELECT log_file, p, try_strptime(p.stamp, '%Y/%m/%d %H:%M:%S') AS seen_at FROM parts)
SELECT p.level AS level, p.message AS message, count(*)::BIGINT AS errors, count(DISTINCT p.client)::BIGINT AS clients,
       count(DISTINCT CASE WHEN starts_with(log_file, '/data/accesslog/') THEN regexp_extract(substr(log_file, 17), '^([^/]*)', 1) END)::BIGINT
         AS servers,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM timed WHERE seen_at IS NOT NULL GROUP BY 1, 2
"""

AUTOMATED_CLIENTS_SQL = PARSED_ACCESS_LOG_CTE + """
, per_url AS (SELECT ip, url, count(*) AS n FROM parsed GROUP BY ip, url),
top AS (SELECT ip, url, n FROM per_url QUALIFY row_number() OVER (PARTITION BY ip ORDER BY n DESC, url) = 1),
seen AS (SELECT ip, count(*) AS requests, count(DISTINCT url) AS urls, count(DISTINCT hour(ts)) AS hours FROM parsed GROUP BY ip)
SELECT ip, requests::BIGINT AS requests, urls::BIGINT AS urls, url AS top_url, n / requests AS top_share,
       hours::INT AS hours_of_day, requests >= 50 AND n / requests >= 0.9 AS automated
FROM seen JOIN top USING (ip)
"""

DEVICES_IN_SERVICE_SQL = r"""
WITH terms AS (
  SELECT regexp_replace(regexp_replace(lower(device_sn), '^0x([\s\S])', '\1'), '[^0-9a-f]', '', 'g') AS device,
         make_timestamp(start_ms * 1000) AS start_ts,
         make_timestamp(start_ms * 1000) + to_months(CASE WHEN term_type = 1 THEN 3 WHEN term_type = 2 THEN 6 ELSE 12 END) AS expires_at
  FROM device_terms WHERE start_ms IS NOT NULL
), days AS (
  SELECT unnest(generate_series(TIMESTAMP '2016-12-31', TIMESTAMP '2017-12-31', INTERVAL 1 DAY)) AS day
), present AS (
  SELECT DISTINCT day, device FROM days JOIN terms ON start_ts < day + INTERVAL 1 DAY AND expires_at > day WHERE length(device) = 12
), gained AS (
  SELECT p.day, count(*) AS in_service, count(*) FILTER (b.device IS NULL) AS gained
  FROM present p LEFT JOIN present b ON b.device = p.device AND b.day = p.day - INTERVAL 1 DAY GROUP BY p.day
), lapsed AS (
  SELECT b.day + INTERVAL 1 DAY AS day, count(*) AS lapsed
  FROM present b LEFT JOIN present p ON b.device = p.device AND b.day = p.day - INTERVAL 1 DAY WHERE p.device IS NULL GROUP BY b.day
)
SELECT day::DATE AS day, coalesce(in_service, 0)::BIGINT AS in_service, coalesce(gained, 0)::BIGINT AS gained,
       coalesce(lapsed, 0)::BIGINT AS lapsed
FROM days LEFT JOIN gained USING (day) LEFT JOIN lapsed USING (day) WHERE day >= TIMESTAMP '2017-01-01'
"""

SNAPSHOT_CHANGES_SQL = """
WITH counts AS (SELECT DISTINCT batch_id, word, n FROM count_snapshots),
batches AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS before FROM (SELECT DISTINCT batch_id FROM counts)),
older AS (SELECT b.batch_id, word, n FROM batches b JOIN counts c ON c.batch_id = b.before)
SELECT batch_id, word, CASE WHEN o.n IS NULL THEN 'added' WHEN c.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.n AS old_n, c.n AS new_n
FROM counts c FULL JOIN older o USING (batch_id, word) WHERE c.n IS DISTINCT FROM o.n
"""
