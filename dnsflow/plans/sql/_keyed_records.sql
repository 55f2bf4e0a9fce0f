-- Shared definitions for the keyed JSON reports: one row per record with
-- the archive job's verdict and, for accepted records, the decoded key and
-- message.
keyed_distinct AS (
    SELECT DISTINCT src_partition, src_offset, ingest_time, value FROM keyed_records
),
keyed_json AS (
    SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
    FROM keyed_distinct
),
keyed_parsed AS (
    SELECT *,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        json_extract(doc, '$."rowKey"') AS rk,
        json_extract(doc, '$."message"') AS msg
    FROM keyed_json
),
keyed_checked AS (
    SELECT src_partition, src_offset, ingest_time, value,
        CASE
            WHEN NOT is_object THEN 'bad_json'
            WHEN rk IS NULL OR msg IS NULL THEN 'missing_field'
            WHEN json_type(rk) <> 'VARCHAR' OR json_type(msg) <> 'VARCHAR' THEN 'wrong_type'
            WHEN octet_length(encode(rk ->> '$')) = 0 OR octet_length(encode(rk ->> '$')) > 32767 THEN 'bad_key'
            ELSE 'ok'
        END AS status,
        rk ->> '$' AS row_key,
        msg ->> '$' AS message
    FROM keyed_parsed
)
