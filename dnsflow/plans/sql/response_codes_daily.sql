WITH labelled AS (
    SELECT strftime(make_timestamp(epoch_seconds * 1000000), '%Y-%m-%d') AS day, response_code,
           list_filter(string_split(lower(query_name), '.'), lambda x: x <> '') AS labels
    FROM lookup_events
    WHERE side = 'reply'
)
SELECT day,
       CASE WHEN len(labels) = 1 THEN labels[1] ELSE labels[-2] || '.' || labels[-1] END AS zone,
       count(*) AS n_replies,
       count(*) FILTER (response_code = 'NXDOMAIN') AS n_nxdomain,
       count(*) FILTER (response_code = 'SERVFAIL') AS n_servfail,
       n_nxdomain / n_replies AS nxdomain_share,
       n_servfail / n_replies AS servfail_share
FROM labelled
WHERE len(labels) > 0
GROUP BY 1, 2
