r"""Reference SQL (DuckDB dialect) for the device-term jobs.

Blank means NULL or only characters up to U+0020; patterns match whole
strings; amounts round in exact decimal arithmetic; wall-clock text is
read in UTC.
"""

CLEAN_MISSING_VALUES_SQL = r"""
SELECT term_id,
       CASE WHEN NOT regexp_full_match(device_sn, '[\x00-\x20]*') THEN device_sn END AS device_sn,
       term_type, start_ms,
       CASE WHEN NOT regexp_full_match(fee, '[\x00-\x20]*') THEN fee END AS fee,
       CASE WHEN NOT regexp_full_match(paid_time, '[\x00-\x20]*') THEN paid_time END AS paid_time,
       CASE WHEN NOT regexp_full_match(contact, '[\x00-\x20]*') THEN contact END AS contact,
       CASE WHEN NOT regexp_full_match(phone, '[\x00-\x20]*') THEN phone END AS phone,
       CASE WHEN NOT regexp_full_match(remark, '[\x00-\x20]*') THEN remark END AS remark
FROM device_terms
"""

FILL_MISSING_AS_EMPTY_SQL = """
SELECT coalesce(CAST(term_id AS VARCHAR), '') AS term_id, coalesce(device_sn, '') AS device_sn,
       coalesce(CAST(term_type AS VARCHAR), '') AS term_type, coalesce(CAST(start_ms AS VARCHAR), '') AS start_ms,
       coalesce(fee, '') AS fee, coalesce(paid_time, '') AS paid_time, coalesce(contact, '') AS contact,
       coalesce(phone, '') AS phone, coalesce(remark, '') AS remark
FROM device_terms
"""

NORMALIZE_HEX_IDS_SQL = r"""
SELECT regexp_replace(regexp_replace(lower(device_sn), '^0x([\s\S])', '\1'), '[^0-9a-f]', '', 'g') AS device_id,
       count(*)::BIGINT AS terms, count(DISTINCT device_sn)::BIGINT AS spellings
FROM device_terms GROUP BY 1
"""

PROFILE_TEXT_BYTES_SQL = """
WITH s AS (
  SELECT term_type,
         coalesce(octet_length(encode(device_sn)), 0) AS device_sn, coalesce(octet_length(encode(fee)), 0) AS fee,
         coalesce(octet_length(encode(paid_time)), 0) AS paid_time,
         coalesce(octet_length(encode(contact)), 0) AS contact,
         coalesce(octet_length(encode(phone)), 0) AS phone, coalesce(octet_length(encode(remark)), 0) AS remark
  FROM device_terms
)
SELECT term_type, column_name, count(*)::BIGINT AS rows, sum(b)::BIGINT AS total_bytes, max(b)::INTEGER AS max_bytes
FROM (UNPIVOT s ON device_sn, fee, paid_time, contact, phone, remark INTO NAME column_name VALUE b)
GROUP BY term_type, column_name
"""


STANDARDIZE_AMOUNTS_SQL = r"""
WITH v AS (
  SELECT term_id, fee,
         CASE WHEN regexp_full_match(fee, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(fee AS DECIMAL(38,18)) END AS x
  FROM device_terms
)
SELECT term_id, fee, TRY_CAST(round(x, 2) AS DECIMAL(20,2)) AS amount,
       CASE WHEN TRY_CAST(round(x, 2) AS DECIMAL(20,2)) IS NULL THEN ''
            ELSE CAST(TRY_CAST(round_even(x, 2) AS DECIMAL(20,2)) AS VARCHAR) END AS display
FROM v
"""

PAID_TS_EXPR = r"""CASE WHEN regexp_full_match(paid_time, '[0-9]{14}') THEN try_strptime(paid_time, '%Y%m%d%H%M%S')
            WHEN regexp_full_match(paid_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(paid_time, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(paid_time, '[0-9]{13}') THEN make_timestamp(CAST(paid_time AS BIGINT) * 1000) END"""

NORMALIZE_TIMESTAMPS_SQL = r"""
WITH t AS (
  SELECT term_id, """ + PAID_TS_EXPR + r""" AS paid_ts,
         make_timestamp(start_ms * 1000) AS start_ts, start_ms
  FROM device_terms
)
SELECT term_id, paid_ts,
       ((epoch_ms(paid_ts) + 500) // 1000)::BIGINT AS paid_epoch_s,
       strftime(paid_ts, '%Y%m%d%H%M%S') AS paid_compact,
       start_ts,
       ((start_ms + 500) // 1000)::BIGINT AS start_epoch_s,
       date_trunc('month', start_ts)::TIMESTAMP AS month_start
FROM t
"""

EXPIRY_SCHEDULE_SQL = """
SELECT term_id, make_timestamp(start_ms * 1000) AS start_ts,
       make_timestamp(start_ms * 1000)
         + to_months(CASE WHEN term_type = 1 THEN 3 WHEN term_type = 2 THEN 6 ELSE 12 END) AS expires_at
FROM device_terms
"""

VALIDATE_FORMATS_SQL = r"""
SELECT 'phone' AS column_name, '\d{11}' AS pattern, count(phone)::BIGINT AS checked,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '\d{11}'))::BIGINT AS failures
FROM device_terms
UNION ALL
SELECT 'paid_time', '\d{14}', count(paid_time)::BIGINT,
       count(*) FILTER (WHERE paid_time IS NOT NULL AND NOT regexp_full_match(paid_time, '\d{14}'))::BIGINT
FROM device_terms
UNION ALL
SELECT 'contact', '[^@\s]+@[^@\s]+', count(contact)::BIGINT,
       count(*) FILTER (WHERE contact IS NOT NULL AND NOT regexp_full_match(contact, '[^@\s]+@[^@\s]+'))::BIGINT
FROM device_terms
"""

CONFORM_DEVICE_TERMS_SQL = r"""
WITH c AS (""" + CLEAN_MISSING_VALUES_SQL + r"""), v AS (
  SELECT *,
         CASE WHEN regexp_full_match(fee, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(fee AS DECIMAL(38,18)) END AS x
  FROM c
)
SELECT term_id,
       regexp_replace(regexp_replace(lower(device_sn), '^0x([\s\S])', '\1'), '[^0-9a-f]', '', 'g') AS device_id,
       term_type,
       TRY_CAST(round(x, 2) AS DECIMAL(20,2)) AS amount,
       """ + PAID_TS_EXPR + r""" AS paid_ts,
       make_timestamp(start_ms * 1000) AS start_ts,
       make_timestamp(start_ms * 1000)
         + to_months(CASE WHEN term_type = 1 THEN 3 WHEN term_type = 2 THEN 6 ELSE 12 END) AS expires_at,
       contact, phone,
       (coalesce(regexp_full_match(phone, '\d{11}'), true)
        AND coalesce(regexp_full_match(paid_time, '\d{14}'), true)
        AND coalesce(regexp_full_match(contact, '[^@\s]+@[^@\s]+'), true)) AS valid
FROM v
"""

XML_EXPORT_SQL = """
SELECT CAST(term_id AS VARCHAR) AS term_id, device_sn, CAST(term_type AS VARCHAR) AS term_type,
       CAST(start_ms AS VARCHAR) AS start_ms, fee, paid_time, contact, phone, remark
FROM device_terms
"""
