WITH looked AS (
    SELECT DISTINCT client_ip, epoch_seconds, query_name FROM resolver_events
)
SELECT a.query_name AS name_a, b.query_name AS name_b, count(DISTINCT a.client_ip) AS n_clients, count(*) AS n_meetings
FROM looked AS a
JOIN looked AS b
  ON a.client_ip = b.client_ip AND a.query_name < b.query_name AND abs(a.epoch_seconds - b.epoch_seconds) <= 10
GROUP BY 1, 2
