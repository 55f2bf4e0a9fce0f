-- Shared definitions for the shipper reports: one row per record with the
-- shipper job's verdict and, for accepted records, the fields read from
-- the end of the message and the derived row key.
shipper_json AS (
    SELECT DISTINCT src_partition, src_offset, ingest_time, value,
        CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM shipper_records
),
shipper_fields AS (
    SELECT *,
        json_extract(doc, '$."@timestamp"') AS f_ts,
        json_extract(doc, '$."msgType"') AS f_type,
        json_extract(doc, '$."syslog_hostname"') AS f_host,
        json_extract(doc, '$."message"') AS f_msg
    FROM shipper_json
),
shipper_texts AS (
    SELECT *,
        CASE json_type(f_msg) WHEN 'VARCHAR' THEN f_msg ->> '$' WHEN 'NULL' THEN 'null'
             ELSE CAST(f_msg AS VARCHAR) END AS msg_text,
        CASE json_type(f_ts) WHEN 'VARCHAR' THEN f_ts ->> '$' WHEN 'NULL' THEN 'null'
             ELSE CAST(f_ts AS VARCHAR) END AS ts_text,
        CASE json_type(f_host) WHEN 'VARCHAR' THEN f_host ->> '$' WHEN 'NULL' THEN NULL
             ELSE CAST(f_host AS VARCHAR) END AS host,
        CASE json_type(f_type) WHEN 'VARCHAR' THEN f_type ->> '$' WHEN 'NULL' THEN NULL
             ELSE CAST(f_type AS VARCHAR) END AS msg_type
    FROM shipper_fields
),
shipper_checked AS (
    SELECT *,
        string_split(rtrim(coalesce(msg_text, ''), ' '), ' ') AS t,
        CASE
            WHEN NOT coalesce(json_type(doc) = 'OBJECT', false) THEN 'bad_json'
            WHEN f_ts IS NULL OR f_type IS NULL OR f_host IS NULL OR f_msg IS NULL THEN 'missing_field'
            WHEN len(string_split(rtrim(coalesce(msg_text, ''), ' '), ' ')) < 4 THEN 'too_few_tokens'
            ELSE 'ok'
        END AS status
    FROM shipper_texts
),
shipper_ok AS (
    SELECT src_partition, src_offset, ingest_time, ts_text AS shipped_at, msg_type, host,
        t[-4] AS client_ip, t[-3] AS query_name, t[-2] AS record_type, msg_text AS message,
        ts_text || '_' || t[-4] || '_' || t[-3] || '_' ||
            CASE WHEN t[-2] = 'A' THEN 'IPV4' WHEN t[-2] = 'AAAA' THEN 'IPV6' ELSE t[-2] END AS row_key
    FROM shipper_checked
    WHERE status = 'ok'
)
