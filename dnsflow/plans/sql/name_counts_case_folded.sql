SELECT lower(query_name) AS name, count(*) AS n_lines,
       count(DISTINCT query_name) AS n_spellings, count(DISTINCT client_ip) AS n_clients
FROM resolver_events
GROUP BY 1
