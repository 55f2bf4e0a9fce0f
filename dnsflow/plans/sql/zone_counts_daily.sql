WITH labelled AS (
    SELECT day, client_ip, list_filter(string_split(lower(query_name), '.'), lambda x: x <> '') AS labels
    FROM resolver_events
)
SELECT day,
       CASE WHEN len(labels) = 1 THEN labels[1] ELSE labels[-2] || '.' || labels[-1] END AS zone,
       count(*) AS n_lines,
       count(DISTINCT client_ip) AS n_clients
FROM labelled
WHERE len(labels) > 0
GROUP BY 1, 2
