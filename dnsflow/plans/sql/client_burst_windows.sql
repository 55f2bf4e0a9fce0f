-- Five-minute windows starting on every whole minute with at least ten lines of one client.
WITH starts AS (
    SELECT client_ip, (epoch_seconds // 60 - k) * 60 AS ws
    FROM resolver_events, range(0, 5) AS r(k)
)
SELECT client_ip,
       make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 300) * 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM starts
GROUP BY client_ip, ws
HAVING count(*) >= 10
