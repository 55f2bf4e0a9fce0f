-- Typed query and reply events of lookup_lines, one row per usable record.
lookup_tokens AS (
    SELECT src_partition, src_offset, string_split(rtrim(coalesce(value, ''), ' '), ' ') AS t
    FROM (SELECT DISTINCT src_partition, src_offset, ingest_time, value FROM lookup_lines)
),
lookup_epochs AS (
    SELECT *,
        CASE WHEN length(t[1]) > 2 AND regexp_full_match(substr(t[1], 2, length(t[1]) - 2), '[0-9]+')
             THEN try_cast(substr(t[1], 2, length(t[1]) - 2) AS BIGINT) END AS epoch_seconds
    FROM lookup_tokens
),
lookup_events AS (
    SELECT
        src_partition,
        src_offset,
        rtrim(t[3], ':') AS side,
        epoch_seconds,
        t[4] AS client_ip,
        left(t[5], length(t[5]) - 1) AS query_name,
        t[6] AS record_type,
        CASE WHEN t[3] = 'reply:' THEN t[8] END AS response_code,
        CASE WHEN t[3] = 'reply:' AND regexp_full_match(t[9], '[0-9]{1,9}(\.[0-9]{1,9})?') THEN CAST(t[9] AS DOUBLE) END AS latency_seconds,
        CASE WHEN t[3] = 'reply:' AND t[10] IN ('0', '1') THEN t[10] = '1' END AS from_cache,
        CASE WHEN t[3] = 'reply:' AND regexp_full_match(t[11], '[0-9]{1,9}') THEN CAST(t[11] AS BIGINT) END AS answer_bytes
    FROM lookup_epochs
    WHERE (t[3] = 'query:' AND len(t) >= 6 OR t[3] = 'reply:' AND len(t) >= 8)
      AND epoch_seconds <= 253402214399
      AND t[5] <> ''
)
