SELECT day, count(*) AS n_lines, count(DISTINCT client_ip) AS n_clients
FROM resolver_events
GROUP BY day
