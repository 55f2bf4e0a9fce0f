SELECT query_name, min(day) AS first_day, max(day) AS last_day,
       count(*) AS n_lines, count(DISTINCT client_ip) AS n_clients
FROM resolver_events
GROUP BY query_name
