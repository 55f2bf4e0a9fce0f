SELECT 'resolver_lines' AS topic, status, CAST(count(*) AS BIGINT) AS n FROM resolver_checked GROUP BY status
UNION ALL
SELECT 'keyed_records', status, CAST(count(*) AS BIGINT) FROM keyed_checked GROUP BY status
UNION ALL
SELECT 'shipper_records', status, CAST(count(*) AS BIGINT) FROM shipper_checked GROUP BY status
UNION ALL
SELECT 'wrapped_records', status, CAST(count(*) AS BIGINT) FROM (
    SELECT envelope_status AS status FROM wrapped_unwrapped WHERE envelope_status <> 'ok'
    UNION ALL
    SELECT status FROM wrapped_checked
) GROUP BY status
