WITH lookups AS (
    SELECT epoch_seconds, client_ip, query_name, any_value(day) AS day,
           bool_or(record_type = 'A') AS has_a, bool_or(record_type = 'AAAA') AS has_aaaa
    FROM resolver_events
    WHERE record_type IN ('A', 'AAAA')
    GROUP BY epoch_seconds, client_ip, query_name
)
SELECT day,
       count(*) FILTER (WHERE has_a AND has_aaaa) AS n_dual,
       count(*) FILTER (WHERE has_a AND NOT has_aaaa) AS n_a_only,
       count(*) FILTER (WHERE has_aaaa AND NOT has_a) AS n_aaaa_only
FROM lookups
GROUP BY day
