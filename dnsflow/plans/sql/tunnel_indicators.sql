WITH labelled AS (
    SELECT client_ip, list_filter(string_split(lower(query_name), '.'), lambda x: x <> '') AS labels
    FROM resolver_events
),
subs AS (
    SELECT client_ip, labels[-2] || '.' || labels[-1] AS zone, array_to_string(labels[:-3], '.') AS sub, count(*) AS n
    FROM labelled
    WHERE len(labels) > 2
    GROUP BY 1, 2, 3
),
characters AS (
    SELECT client_ip, zone, unnest(regexp_extract_all(sub, '(?s).')) AS c FROM subs
),
entropies AS (
    SELECT client_ip, zone, entropy(c) AS entropy FROM characters GROUP BY 1, 2
)
SELECT client_ip, zone, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_subs,
       CAST(sum(strlen(sub)) AS BIGINT) AS sub_bytes, any_value(entropy) AS entropy
FROM subs
JOIN entropies USING (client_ip, zone)
GROUP BY 1, 2
