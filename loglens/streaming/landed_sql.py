"""Reference SQL (DuckDB dialect) for the jobs over landed messages."""

from loglens.plans.access_sql import PARSED_ACCESS_LOG_CTE

RESUMED_POSITIONS_SQL = """
WITH records AS (SELECT DISTINCT "partition", "offset" FROM landed_messages WHERE topic = 'access-lines'),
starts AS (
  SELECT "partition", max("offset") + 1 AS last, coalesce(max(next_offset), max("offset") + 1) AS from_offset
  FROM records LEFT JOIN (SELECT * FROM committed_offsets WHERE topic = 'access-lines' AND group_id = 'word-counter')
  USING ("partition") GROUP BY "partition"
)
SELECT "partition", from_offset, count(*) FILTER ("offset" >= from_offset)::BIGINT AS records,
       greatest(last, from_offset) AS next_offset
FROM records JOIN starts USING ("partition") GROUP BY "partition", from_offset, last
"""

FINAL_AND_DROPPED_WINDOWS_SQL = """
WITH messages AS (
  SELECT landing_no, epoch_us("timestamp") AS us, epoch_us("timestamp") // 30000000 * 30000000 AS start
  FROM landed_messages WHERE topic = 'access-lines'
), newest AS (SELECT landing_no, max(us) AS us FROM messages GROUP BY landing_no),
limits AS (
  SELECT landing_no, max(us) OVER (ORDER BY landing_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS before
  FROM newest
), judged AS (
  SELECT start, CASE WHEN start + 30000000 <= before THEN 'dropped' ELSE 'final' END AS output FROM messages JOIN limits USING (landing_no)
)
SELECT output, make_timestamp(start) AS window_start, make_timestamp(start + 30000000) AS window_end, count(*)::BIGINT AS records
FROM judged WHERE output = 'dropped' OR start + 30000000 <= (SELECT max(us) - 3600000000 FROM messages) GROUP BY output, start
"""

FAILING_PAGES_SQL = PARSED_ACCESS_LOG_CTE.replace("FROM access_log\n", """FROM (
    SELECT lpad("partition"::VARCHAR, 10, '0') AS log_file, "offset" AS line_no, arg_min(value, landing_no) AS value
    FROM landed_messages WHERE topic = 'access-lines' AND value IS NOT NULL GROUP BY ALL)
""") + """
, places AS (
  SELECT lpad("partition"::VARCHAR, 10, '0') AS log_file, "offset" AS line_no, min(landing_no) AS landing_no,
         timezone('UTC', min("timestamp")) AS came_at
  FROM landed_messages WHERE topic = 'access-lines' GROUP BY "partition", "offset"
), runs AS (
  SELECT url, status, came_at, row_number() OVER w AS place, count(*) FILTER (status = '200') OVER (
           PARTITION BY url ORDER BY landing_no, came_at, log_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM parsed JOIN places USING (log_file, line_no) WINDOW w AS (PARTITION BY url ORDER BY landing_no, came_at, log_file, line_no)
), found AS (
  SELECT url, run, count(*) FILTER (status <> '200') AS failed,
         list(came_at ORDER BY place) FILTER (status <> '200') AS times, max(came_at) FILTER (status = '200') AS recovered_at
  FROM runs GROUP BY url, run
)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY run) AS incident, failed::BIGINT AS failed, times[3] AS alerted_at, recovered_at
FROM found WHERE failed >= 3
"""
