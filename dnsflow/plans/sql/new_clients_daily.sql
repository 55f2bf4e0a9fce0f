WITH firsts AS (
    SELECT client_ip, min(day) AS first_day FROM resolver_events GROUP BY client_ip
), active AS (
    SELECT DISTINCT day, client_ip FROM resolver_events
)
SELECT a.day, count(*) AS n_clients, count(*) FILTER (WHERE f.first_day = a.day) AS n_new
FROM active a JOIN firsts f ON a.client_ip = f.client_ip
GROUP BY a.day
