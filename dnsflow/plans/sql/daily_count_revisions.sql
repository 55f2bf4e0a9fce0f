WITH counts AS (
    SELECT day AS event_day, strftime(ingest_utc, '%Y-%m-%d') AS arrival_day, count(*) AS n
    FROM resolver_events
    GROUP BY 1, 2
)
SELECT event_day, arrival_day, n,
       CAST(sum(n) OVER (PARTITION BY event_day ORDER BY arrival_day) AS BIGINT) AS running_n
FROM counts
