-- Shared definitions for the line reports.  Lines come from two topics:
-- resolver_lines as they are, and wrapped_records whose collector envelope
-- holds a usable line.  Each gets one row per record, its positional
-- tokens, the counting job's verdict and, for accepted lines, the typed
-- event fields in UTC.  resolver_* and wrapped_* select one topic.
wrapped_json AS (
    SELECT DISTINCT src_partition, src_offset, ingest_time, value,
        CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM wrapped_records
),
wrapped_unwrapped AS (
    SELECT src_partition, src_offset, ingest_time, value,
        CASE
            WHEN NOT coalesce(json_type(doc) = 'OBJECT', false) THEN 'bad_json'
            WHEN json_extract(doc, '$."message"') IS NULL THEN 'missing_field'
            WHEN json_type(json_extract(doc, '$."message"')) <> 'VARCHAR' THEN 'wrong_type'
            ELSE 'ok'
        END AS envelope_status,
        json_extract(doc, '$."message"') ->> '$' AS line
    FROM wrapped_json
),
line_records AS (
    SELECT 'resolver_lines' AS source, src_partition, src_offset, ingest_time, value
    FROM (SELECT DISTINCT src_partition, src_offset, ingest_time, value FROM resolver_lines)
    UNION ALL
    SELECT 'wrapped_records', src_partition, src_offset, ingest_time, line
    FROM wrapped_unwrapped
    WHERE envelope_status = 'ok'
),
line_tokens AS (
    SELECT *, string_split(rtrim(coalesce(value, ''), ' '), ' ') AS t
    FROM line_records
),
line_fields AS (
    SELECT *,
        CASE WHEN length(t[1]) <= 2 THEN '' ELSE substr(t[1], 2, length(t[1]) - 2) END AS epoch_text,
        CASE WHEN length(t[3]) <= 1 THEN '' ELSE left(t[3], length(t[3]) - 1) END AS level,
        CASE WHEN length(t[5]) <= 1 THEN '' ELSE left(t[5], length(t[5]) - 1) END AS query_name
    FROM line_tokens
),
line_epochs AS (
    SELECT *,
        CASE WHEN regexp_full_match(epoch_text, '[0-9]+') THEN try_cast(epoch_text AS BIGINT) END AS epoch_value
    FROM line_fields
),
line_checked AS (
    SELECT *,
        coalesce(epoch_value <= 253402214399, false) AS epoch_ok,
        CASE
            WHEN len(t) < 3 THEN 'too_few_tokens'
            WHEN length(t[3]) = 0 OR level <> 'info' THEN 'not_info'
            WHEN len(t) < 6 THEN 'too_few_tokens'
            WHEN NOT coalesce(epoch_value <= 253402214399, false) THEN 'bad_epoch'
            WHEN length(t[5]) = 0 THEN 'empty_name'
            ELSE 'ok'
        END AS status
    FROM line_epochs
),
line_events AS (
    SELECT
        source,
        src_partition,
        src_offset,
        timezone('UTC', ingest_time) AS ingest_utc,
        epoch_text,
        epoch_value AS epoch_seconds,
        make_timestamp(epoch_value * 1000000) AS event_ts,
        strftime(make_timestamp(epoch_value * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time,
        strftime(make_timestamp(epoch_value * 1000000), '%Y-%m-%d') AS day,
        strftime(make_timestamp(epoch_value * 1000000), '%H_%M') AS hour_minute,
        level,
        t[4] AS client_ip,
        query_name,
        t[6] AS record_type,
        CASE WHEN t[6] = 'A' THEN 'ipv4' WHEN t[6] = 'AAAA' THEN 'ipv6' ELSE t[6] END AS ip_version,
        value AS message
    FROM line_checked
    WHERE status = 'ok'
),
resolver_checked AS (
    SELECT * EXCLUDE (source) FROM line_checked WHERE source = 'resolver_lines'
),
resolver_events AS (
    SELECT * EXCLUDE (source, epoch_text) FROM line_events WHERE source = 'resolver_lines'
),
wrapped_checked AS (
    SELECT * EXCLUDE (source) FROM line_checked WHERE source = 'wrapped_records'
),
wrapped_events AS (
    SELECT * EXCLUDE (source), epoch_text || '_' || client_ip || '_' || query_name || '_' || day || '_' || hour_minute AS row_key
    FROM line_events
    WHERE source = 'wrapped_records'
)
