"""Reference SQL (DuckDB dialect) for the batch jobs over topic records and snapshots."""

LOAD_COUNT_SNAPSHOT_SQL = """
SELECT word, max(n)::BIGINT AS n FROM count_snapshots
WHERE batch_id = (SELECT max(batch_id) FROM count_snapshots)
GROUP BY word
"""

MERGE_WORD_COUNTS_SQL = """
WITH saved AS (""" + LOAD_COUNT_SNAPSHOT_SQL + """),
batch AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END) AS word
        FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM log_messages
              WHERE topic = 'device-notes'
                AND "timestamp" >= TIMESTAMPTZ '2017-05-31 00:00:00+00'
                AND "timestamp" < TIMESTAMPTZ '2017-06-01 00:00:00+00')
        WHERE value IS NOT NULL)
  GROUP BY word
)
SELECT coalesce(s.word, b.word) AS word, (coalesce(s.n, 0) + coalesce(b.n, 0))::BIGINT AS n
FROM saved s FULL OUTER JOIN batch b ON s.word = b.word
"""

LATE_MESSAGE_AUDIT_SQL = """
SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
       ((epoch_us(ahead) - epoch_us("timestamp")) // 1000000)::BIGINT AS lag_seconds
FROM (
  SELECT topic, partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM log_messages)
) WHERE "timestamp" < ahead
"""
