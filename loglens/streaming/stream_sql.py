"""Reference SQL (DuckDB dialect) for the final results of the stream jobs.

A stream job's final result, once every record has been processed, equals
a batch query over the same records; these constants state that query.
"""

MESSAGE_TOKENS_CTE = """
WITH tokenized AS (
  SELECT topic, partition, "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN []::VARCHAR[]
              WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tok
  FROM log_messages
)
"""

STREAM_RUNNING_WORD_COUNT_SQL = MESSAGE_TOKENS_CTE + """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(tok) AS word FROM tokenized WHERE topic = 'device-notes')
GROUP BY word
"""

TOPIC_RUNNING_WORD_COUNT_JOB_SQL = MESSAGE_TOKENS_CTE + """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(tok) AS word
      FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM tokenized WHERE topic = 'device-notes'))
GROUP BY word
"""

STREAM_TOKEN_TOTAL_SQL = MESSAGE_TOKENS_CTE + """
SELECT coalesce(sum(len(tok)), 0)::BIGINT AS tokens FROM tokenized WHERE topic = 'device-notes'
"""

STREAM_WINDOW_COUNT_SQL = """
SELECT timezone('UTC', to_timestamp(floor(epoch("timestamp") / 30) * 30)) AS window_start,
       timezone('UTC', to_timestamp(floor(epoch("timestamp") / 30) * 30 + 30)) AS window_end,
       count(*)::BIGINT AS records
FROM log_messages WHERE topic = 'access-lines'
GROUP BY 1, 2
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset",
       timezone('UTC', "timestamp") AS "timestamp"
FROM log_messages
"""

ACCESS_MESSAGES_AS_LINES = """
  FROM (SELECT 'topic' AS log_file, 0::BIGINT AS line_no, value
        FROM (SELECT DISTINCT ON (topic, partition, "offset") value FROM log_messages
              WHERE topic = 'access-lines') WHERE value IS NOT NULL)
), fields AS ("""


def _from_access_messages(cte: str) -> str:
    return cte.replace("  FROM access_log\n), fields AS (", ACCESS_MESSAGES_AS_LINES)


def _parsed_messages_cte() -> str:
    from loglens.plans.access_sql import PARSED_ACCESS_LOG_CTE

    return _from_access_messages(PARSED_ACCESS_LOG_CTE)


STREAM_FAILED_REQUESTS_SQL = _parsed_messages_cte() + """
SELECT url, count(*)::BIGINT AS hits FROM parsed WHERE status <> '200' GROUP BY url
"""

STREAM_IP_HITS_SQL = _parsed_messages_cte() + """
SELECT ip, count(*)::BIGINT AS hits FROM parsed GROUP BY ip
"""

STREAM_HOURLY_PAGE_VIEWS_SQL = _parsed_messages_cte() + """
SELECT timezone('UTC', to_timestamp(floor(epoch(ts) / 3600) * 3600)) AS hour_start, url, count(*)::BIGINT AS views
FROM parsed WHERE status = '200' AND ts IS NOT NULL GROUP BY 1, 2
"""

