WITH times AS (
    SELECT DISTINCT client_ip, query_name, epoch_seconds FROM resolver_events
),
gaps AS (
    SELECT client_ip, query_name,
           epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY client_ip, query_name ORDER BY epoch_seconds) AS gap
    FROM times
)
SELECT client_ip, query_name, count(*) AS n_times, avg(gap) AS mean_gap, stddev_pop(gap) / avg(gap) AS gap_variation
FROM gaps
GROUP BY 1, 2
HAVING count(*) >= 3
