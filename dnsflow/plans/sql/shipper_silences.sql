WITH arrivals AS (
    SELECT DISTINCT msg_key AS host, timezone('UTC', ingest_time) AS arrived FROM shipper_records WHERE msg_key IS NOT NULL
),
pauses AS (
    SELECT host, lag(arrived) OVER (PARTITION BY host ORDER BY arrived) AS silent_from, arrived AS silent_to FROM arrivals
),
sent AS (
    SELECT DISTINCT r.src_partition, r.src_offset, r.msg_key AS host, timezone('UTC', r.ingest_time) AS arrived,
           CASE WHEN length(shipped_at) = 24 THEN try_strptime(shipped_at, '%Y-%m-%dT%H:%M:%S.%gZ') END AS stamp
    FROM shipper_records r JOIN shipper_ok USING (src_partition, src_offset)
)
SELECT p.host, silent_from, silent_to, count(stamp) AS n_caught_up
FROM pauses p LEFT JOIN sent s
    ON s.host = p.host AND stamp > silent_from AND stamp < silent_to AND arrived > stamp + INTERVAL 60 SECONDS
WHERE silent_to > silent_from + INTERVAL 3600 SECONDS
GROUP BY ALL
